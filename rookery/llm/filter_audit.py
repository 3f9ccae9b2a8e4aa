"""How document filters interact: what every order of applying them removes.

A document's failures under k filters are a mask of k bits, so all that matters
of a part of the corpus is how many documents have each mask. These counts, at
most 2**k rows a part, become a decision diagram: one level per filter, nodes
that hold equal counts shared, each node weighted with the documents below it.
Following the "passes" edges from the root gives what each filter in turn
removes and keeps. Swapping two neighbouring levels changes the order of the
filters while touching only their nodes, and a run of such swaps visits every
order without reading the documents again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.llm.common import stored

#: All orders are visited: 7 filters have 5,040 of them.
MOST_FILTERS = 7


@dataclass(eq=False)
class Node:
    """Documents that agree on the filters above: those that pass this level's, and those that fail."""

    total: np.ndarray
    passed: Node | None = None
    failed: Node | None = None


def _shared(pairs: list[tuple[Node, Node]]) -> list[Node]:
    """A node for each pair of branches, the same one for equal pairs."""
    unique: dict[tuple[int, int], Node] = {}
    for p, f in pairs:
        if (id(p), id(f)) not in unique:
            unique[id(p), id(f)] = Node(p.total + f.total, p, f)
    return [unique[id(p), id(f)] for p, f in pairs]


class Diagram:
    """A count-weighted decision diagram over failure masks.

    ``counts`` has one row per mask, the first filter being the highest bit,
    and one column per measure.
    """

    def __init__(self, counts: np.ndarray):
        ends: dict[tuple, Node] = {}
        nodes = [ends.setdefault(tuple(row), Node(row)) for row in counts]
        self.levels: list[list[Node]] = []
        while len(nodes) > 1:
            nodes = _shared(list(zip(nodes[::2], nodes[1::2])))
            self.levels.insert(0, list(dict.fromkeys(nodes)))
        self.root = nodes[0]

    def swap(self, level: int) -> None:
        """Exchange the filters of a level and the next. The nodes above stay as they are."""
        nodes = self.levels[level]
        below = _shared([
            pair for n in nodes
            for pair in ((n.passed.passed, n.failed.passed), (n.passed.failed, n.failed.failed))
        ])
        for n, passed, failed in zip(nodes, below[::2], below[1::2]):
            n.passed, n.failed = passed, failed
        self.levels[level + 1] = list(dict.fromkeys(below))

    def steps(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """What each filter in turn keeps and removes of the documents that reach it."""
        node = self.root
        while node.passed is not None:
            yield node.passed.total, node.failed.total
            node = node.passed


def adjacent_swaps(n: int) -> Iterator[int]:
    """Positions to swap with their right neighbour, one after another, to run
    through all orders of ``n`` items: the last item wanders from end to end
    between the swaps of the others."""
    if n < 2:
        return
    others, leftwards = adjacent_swaps(n - 1), True
    while True:
        yield from reversed(range(n - 1)) if leftwards else range(n - 1)
        swap = next(others, None)
        if swap is None:
            return
        yield swap + leftwards
        leftwards = not leftwards


def _audit_part(counts: np.ndarray, names: Sequence[str]) -> pd.DataFrame:
    """Every order and step of one part; the first measure counts documents."""
    diagram, order, rows = Diagram(counts), list(names), []
    swaps = adjacent_swaps(len(names))
    while order:
        for step, (kept, removed) in enumerate(diagram.steps(), 1):
            rows.append(("".join(order), step, order[step - 1], kept[0], *removed))
        level = next(swaps, None)
        if level is None:
            break
        diagram.swap(level)
        order[level], order[level + 1] = order[level + 1], order[level]
    measures = [f"m{i}" for i in range(1, counts.shape[1])]
    out = pd.DataFrame(rows, columns=["filter_order", "step", "filter", "kept", "removed", *measures])
    by_filter = out.groupby("filter").removed
    # A filter removes most when first, and when last only what fails no other.
    out["redundant"] = by_filter.transform("max") - out.removed
    out["unique_fails"] = by_filter.transform("min")
    out["shapley"] = by_filter.transform("sum")
    return out


def repeated_texts(docs: DataFrame, id_col: str, digest_col: str) -> DataFrame:
    """``docs`` with a column ``repeated``: whether a smaller id has the same digest.

    Each text's smallest id is found by partial aggregation and joined back by
    id, so that a text with very many copies never meets in one task. Rows
    without an id count as repeated.
    """
    first = docs.groupBy(digest_col).agg(F.min(id_col).alias("_first")).withColumnRenamed(digest_col, "_digest")
    same = (F.col(id_col) == F.col("_first")) & (F.col(digest_col) == F.col("_digest"))
    return docs.join(first, same, "left").withColumn("repeated", F.col("_first").isNull()).drop("_first", "_digest")


def audit(docs: DataFrame, part: str, filters: dict[str, Column], losses: dict[str, Column]) -> DataFrame:
    """What each filter keeps and removes at each step of every order, per part.

    ``filters`` maps a one-letter name to a condition that a document fails by
    (null: it passes); ``losses`` maps output columns to conditions whose
    documents are counted when removed. Returns, per value of ``part`` (null
    is a value), order and step: ``filter_order``, ``step`` (from 1),
    ``filter``, ``kept`` and ``removed`` documents, one column per loss,
    ``redundant`` (failing this filter but removed earlier), ``unique_fails``
    (failing this filter only) and ``shapley`` (``removed`` by this filter,
    summed over all orders). An empty table gives no rows; repeated rows count
    again; other columns are ignored.
    """
    names, lost = list(filters), list(losses)
    if not 0 < len(names) <= MOST_FILTERS or any(len(n) != 1 for n in names):
        raise ValueError(f"name 1 to {MOST_FILTERS} filters by one letter each")
    bits = [F.when(fails, F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(reversed(list(filters.values())))]
    mask = sum(bits[1:], bits[0])
    measures = [F.lit(True), *losses.values()]
    marked = docs.select(F.col(part).alias("part"), mask.alias("mask"), *(m.alias(f"m{i}") for i, m in enumerate(measures)))
    counts = marked.groupBy("part", "mask").agg(*(F.count_if(f"m{i}").alias(f"m{i}") for i in range(len(measures))))
    columns = ["mask", *(f"m{i}" for i in range(len(measures)))]
    parts = counts.groupBy("part").agg(F.collect_list(F.array(*(F.col(c).cast("bigint") for c in columns))).alias("counts"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for value, rows in zip(frame.part, frame.counts):
                rows = np.array([list(r) for r in rows], np.int64)
                table = np.zeros((1 << len(names), 1 + len(lost)), np.int64)
                table[rows[:, 0]] = rows[:, 1:]
                found = _audit_part(table, names)
                found.insert(0, "part", pd.Series([value] * len(found), dtype=frame.part.dtype))
                yield found.rename(columns={f"m{i}": name for i, name in enumerate(lost, 1)})[out_names]

    longs = ["kept", "removed", "redundant", "unique_fails", *lost, "shapley"]
    out_names = ["part", "filter_order", "step", "filter", *longs]
    kind = dict(marked.dtypes)["part"]
    schema = f"part {kind}, filter_order string, step int, filter string, " + ", ".join(f"`{c}` bigint" for c in longs)
    return parts.mapInPandas(run, schema)


def filter_flags(text: Column) -> dict[str, Column]:
    """Four filters by the text alone: too short, repetitive, shouting, markup."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    n, distinct = F.size(words), F.size(F.array_distinct(words))
    return {
        "A": n < 50,
        "B": 100 * distinct < 65 * n,
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def audit_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit the filters of ``filter_flags`` and E, a repeat of a smaller id's text, per source.

    ``docs`` needs doc_id, text (null: empty) and source (null: ''), ``labels``
    doc_id, quality and toxic; documents without a label lose nothing. Of
    repeated labels, the greatest values count. Texts are read once; what
    follows handles a few bytes a document.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("source"), F.unhex(F.md5(text.cast("binary"))).alias("digest"),
        *(fails.alias(name) for name, fails in filter_flags(text).items()),
    )
    rows = repeated_texts(stored(rows, "filter-flags"), "doc_id", "digest")
    labels = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    filters = {name: F.col(name) for name in "ABCD"} | {"E": F.col("repeated")}
    losses = {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1}
    return audit(rows.join(labels, "doc_id", "left"), "source", filters, losses)
