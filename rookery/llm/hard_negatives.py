"""Hard negatives: rows of another label that score nearly as high as a positive.

The rows are cut into blocks of bounded size by a hash of their id, and each
block is indexed once as cover trees, one per label. Rows get one more
component that brings them all to the same length, so a tree's nodes are caps on
a sphere: a node's centre and the widest angle to its members bound the inner
product of any vector with all of them. A search descends the nodes in order of
their upper bound, skips those outside the wanted range of scores, and computes
the exact score of every row it reaches. Blocks of anchors meet blocks of the
index task by task, and only the best rows of each block leave it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookery.llm.common import stored

#: Rows of an index block, and anchors searched with it in one task.
BLOCK_ROWS = 4096
ANCHOR_ROWS = 4096
#: Angle between the centres of the first level; each level halves it.
TOP_ANGLE = np.pi / 3
#: Groups this small are not divided further.
LEAF_ROWS = 8
#: Squared lengths stay below this, so that every score and its multiples fit 64 bits.
MOST_SQUARED = 2.0**56
_STEP = 256


def quantised(vector: Column, scale: int = 256) -> Column:
    """Whole-number components ``floor(scale * x)``; null for a null vector, one
    with null or non-finite components, or one too long for exact scores."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    squared = F.aggregate(whole, F.lit(0.0), lambda total, x: total + x * x)
    return F.when(finite & (squared < MOST_SQUARED), whole.cast("array<int>"))


def _net(units: np.ndarray, members: np.ndarray, angle: float) -> Iterator[np.ndarray]:
    """Divide members among centres more than ``angle`` apart, each centre first in its group."""
    least = np.cos(angle)
    while len(members):
        lead = members[:_STEP]
        close = units[lead] @ units[members].T >= least
        free = np.ones(len(members), bool)
        for i in range(len(lead)):
            if free[i]:
                near = close[i] & free
                near[i] = True
                free &= ~near
                yield members[near]
        members = members[free]


def _cover_trees(block: pd.DataFrame) -> pd.DataFrame:
    """The nodes of a block's trees, level by level, so that siblings are adjacent.

    A node holds its centre's row, ``cap`` (the least cosine to a member) and
    the place and number of its children; one without children is the row itself.
    """
    block = block.sort_values("id", ignore_index=True)
    rows = np.stack(block.vector.to_numpy()).astype(np.float64)
    squared = (rows * rows).sum(1)
    norm = np.sqrt(squared.max())
    units = np.column_stack([rows, np.sqrt(squared.max() - squared)]) / max(norm, 1.0)
    nodes = [(group, TOP_ANGLE / 2) for same in block.groupby("label").indices.values() for group in _net(units, same, TOP_ANGLE)]
    n_top, found, at = len(nodes), [], 0
    while at < len(nodes):
        members, angle = nodes[at]
        cap, children = 1.0, []
        if len(members) > 1:
            cap = float((units[members] @ units[members[0]]).min())
            if len(members) > LEAF_ROWS and cap < 1 - 1e-10:
                while len(children) < 2:
                    children, angle = list(_net(units, members, angle)), angle / 2
            else:
                children = [members[i : i + 1] for i in range(len(members))]
        found.append((members[0], at, at < n_top, cap, len(nodes), len(children)))
        nodes += [(group, angle) for group in children]
        at += 1
    point, *rest = zip(*found)
    tree = block.iloc[list(point)].reset_index(drop=True)
    return tree.assign(**dict(zip(("at", "top", "cap", "first", "children"), rest)), norm=norm)


class _Index:
    """A block's trees, ready to be searched."""

    def __init__(self, nodes: pd.DataFrame, exact_floats: bool):
        nodes = nodes.sort_values("at")
        self.rows = np.stack(nodes.vector.to_numpy()).astype(np.float64 if exact_floats else np.int64)
        self.ids, self.first, self.children = (nodes[c].to_numpy() for c in ("id", "first", "children"))
        # angles carry a rounding error, which must only widen a cap
        self.cos = np.clip(nodes.cap.to_numpy() - 1e-9, -1, 1)
        self.sin = np.sqrt(1 - self.cos**2)
        self.norm = float(nodes.norm.iloc[0])
        self.top = np.flatnonzero(nodes.top.to_numpy())
        self.labels = nodes.label.to_numpy()[self.top]

    def bounds(self, at: np.ndarray, scores: np.ndarray, length: float) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest score that a member of each node can have."""
        most, cos = length * self.norm, self.cos[at]
        middle, spread = scores * cos, np.sqrt(np.maximum(most**2 - scores.astype(np.float64) ** 2, 0)) * self.sin[at]
        slack = 1e-9 * most
        low = np.where(scores <= -most * cos, -most, middle - spread)
        high = np.where(scores >= most * cos, most, middle + spread)
        return low - slack, high + slack

    def best(self, own: int, vector: np.ndarray, at: np.ndarray, scores: np.ndarray, low: int, high: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows under the nodes ``at`` that score
        from ``low`` to ``high``, ties by smaller id, without the row ``own``."""
        length = float(np.sqrt((vector.astype(np.float64) ** 2).sum()))
        ids, found, heap = np.zeros(0, np.int64), np.zeros(0, scores.dtype), []
        while True:
            row = (self.children[at] == 0) & (scores >= low) & (scores <= high) & (self.ids[at] != own)
            if row.any():
                ids, found = np.append(ids, self.ids[at[row]]), np.append(found, scores[row])
                if len(found) > k:
                    likely = found >= np.partition(found, -k)[-k]
                    ids, found = ids[likely], found[likely]
                    order = np.lexsort((ids, -found))[:k]
                    ids, found = ids[order], found[order]
                if len(found) == k:
                    low = max(low, found.min())
            inner = self.children[at] > 0
            if inner.any():
                nodes = at[inner]
                least, most = self.bounds(nodes, scores[inner], length)
                wanted = (most >= low) & (least <= high)
                for bound, node in zip(most[wanted].tolist(), nodes[wanted].tolist()):
                    heapq.heappush(heap, (-bound, node))
            if not heap or -heap[0][0] < low:
                return ids, found
            node = heapq.heappop(heap)[1]
            at = np.arange(self.first[node], self.first[node] + self.children[node])
            scores = self.rows[at[0] : at[-1] + 1] @ vector


def _search(same_label: bool, k: int):
    def run(anchors: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(anchors) and len(nodes):
            vectors = np.stack(anchors.vector.to_numpy()).astype(np.int64)
            longest = max(float(nodes.norm.iloc[0]) ** 2, float((vectors.astype(np.float64) ** 2).sum(1).max()))
            index = _Index(nodes, longest < 2.0**52)
            vectors, tops = vectors.astype(index.rows.dtype), index.rows[index.top]
            places = {}
            for start in range(0, len(anchors), _STEP):
                scores = vectors[start : start + _STEP] @ tops.T
                for i, anchor in enumerate(anchors.iloc[start : start + _STEP].itertuples()):
                    if anchor.label not in places:
                        places[anchor.label] = np.flatnonzero((index.labels == anchor.label) == same_label)
                    place = places[anchor.label]
                    for window, (low, high) in enumerate(zip(anchor.lows, anchor.highs)):
                        if low <= high and len(place):
                            ids, found = index.best(anchor.id, vectors[start + i], index.top[place], scores[i, place], low, high, k)
                            out.append(pd.DataFrame({"anchor": anchor.id, "window": window, "id": ids, "score": found.astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({"anchor": [], "window": [], "id": [], "score": []})

    return run


def build_index(points: DataFrame, n_rows: int) -> DataFrame:
    """Cover trees over ``id, label, vector`` (whole numbers), about ``n_rows`` rows, written once."""
    blocks = -(-n_rows // BLOCK_ROWS) or 1
    kind = dict(points.dtypes)["label"]
    schema = f"""id bigint, label {kind}, vector array<int>, size int, block int,
        at int, top boolean, cap double, first int, children int, norm double"""
    placed = points.select("id", "label", "vector", F.size("vector").alias("size"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))
    return stored(placed.groupBy("size", "block").applyInPandas(_cover_trees, schema), "cover-trees")


def search(index: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows of the same or of another label in each score range of each anchor.

    ``anchors`` holds ``id, label, vector`` and the ranges' ends in ``lows`` and
    ``highs``. Returns ``anchor, window`` (place of the range), ``rank, id,
    score``, highest score first, ties by smaller id.
    """
    groups = -(-anchors.count() // ANCHOR_ROWS) or 1
    blocks = F.broadcast(index.where("at = 0").groupBy("size").agg(F.collect_list("block").alias("blocks")))
    dealt = anchors.withColumn("size", F.size("vector")).join(blocks, "size")
    dealt = dealt.select("*", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("part"), F.explode("blocks").alias("block")).drop("blocks")
    copies = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    key = ("size", "block", "part")
    found = dealt.groupBy(*key).cogroup(copies.groupBy(*key)).applyInPandas(_search(same_label, k), "anchor bigint, window int, id bigint, score bigint")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that
    score from ``least_percent`` of the positive's score up to that score.

    ``vectors`` needs ``id`` (not null), ``label`` and ``vector`` (whole numbers, as
    ``quantised`` gives them); rows with a null label or vector take no part, and
    vectors of different lengths do not meet. Scores are inner products, ties go to the
    smaller id. Repeated rows are candidates more than once; an anchor is never
    its own positive. A negative positive score leaves no range and gives no
    rows. Other columns are ignored. Returns ``anchor_id, positive_id, rank``
    (from 1), ``negative_id, positive_score, negative_score``.
    """
    points = vectors.where("id is not null and label is not null and vector is not null")
    index = build_index(points, vectors.count())
    anchors = points.where(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    anchors = stored(anchors.select("id", "row.*"), "anchors")
    bound = F.lit(1 << 62)
    near = stored(search(index, anchors.select("*", F.array(-bound).alias("lows"), F.array(bound).alias("highs")), True, positives), "positives")
    own = near.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("found"))
    low = lambda p: F.call_function("div", p["score"] * least_percent + 99, F.lit(100))
    ranges = anchors.join(own, F.col("id") == F.col("anchor")).select(
        "id", "label", "vector", F.transform("found", low).alias("lows"), F.col("found.score").alias("highs")
    )
    hard = search(index, ranges, False, negatives).select("anchor", (F.col("window") + 1).alias("place"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    near = near.select("anchor", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(near, ["anchor", "place"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
