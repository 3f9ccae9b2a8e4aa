"""Language-model scores of texts: the likelihood over all subword segmentations.

A word's likelihood is the sum over all ways to cut it into pieces of an existing
subword vocabulary, of the product of the pieces' probabilities: one forward
recursion in log space. Words start with a space and no piece crosses them, so a
text's score is a sum over its words and one end. A word of the training
documents is also a piece as a whole, with its discounted share of all tokens;
what the discount frees goes to the cuts into smaller pieces. All words and the
end together have a probability of one.

The vocabulary is given and stays as it is. Its order of merges, commonest
first, gives the first piece scores; expectation-maximisation over the distinct
training words refits them.

Word counts and scores can be larger than a task's memory. Words above a share
of all tokens, of which there can only be so many, go to every task; the rest
are joined by their hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.llm.common import stored
from rookery.llm.words import words

#: At most so many words are sent to every task.
HEAD_WORDS = 1 << 18
#: Table cells a lattice may fill at a time.
_CELLS = 1 << 21
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Pieces:
    """The vocabulary's pieces that can occur in a lower-cased word, and their log probabilities."""

    def __init__(self, ranks: dict[bytes, int]):
        fits = lambda t: not any(65 <= b <= 90 or 9 <= b <= 13 or b == 32 for b in t.removeprefix(b" "))
        tokens = sorted((t for t in ranks if fits(t)), key=ranks.__getitem__)
        self.lengths = np.array([len(t) for t in tokens])
        self.longest = int(self.lengths.max())
        keys = np.array([_key(t) for t in tokens], np.uint64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.set_weights(1.0 / (np.array([ranks[t] for t in tokens]) + 100.0))

    def set_weights(self, weight: np.ndarray) -> None:
        self.log = np.append(np.log(weight / weight.sum()), -np.inf)  # last: no such piece

    def find(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], len(self.log) - 1)


def _key(token: bytes) -> int:
    value = 0
    for b in token:
        value = (value * int(_BASE) + b + 1) % (1 << 64)
    return value


def _log_sum(x: np.ndarray) -> np.ndarray:
    top = x.max(1)
    top[top == -np.inf] = 0
    with np.errstate(divide="ignore"):
        return top + np.log(np.exp(x - top[:, None]).sum(1))


def _ending(text: np.ndarray, pieces: Pieces, first: int, last: int, longest: int) -> np.ndarray:
    """The pieces that end at the places ``first`` + 1 to ``last`` of each row, by place, then length less 1."""
    start = max(0, first + 1 - longest)
    part = text[:, start:last].astype(np.uint64)
    width = last - start
    found = np.full((len(text), width + 1, longest), len(pieces.log) - 1, np.int32)
    key = np.zeros((len(text), width), np.uint64)
    for size in range(1, min(longest, width) + 1):
        key = key[:, : width - size + 1] * _BASE + part[:, size - 1 :] + np.uint64(1)
        found[:, size:, size - 1] = pieces.find(key)
    return found[:, first + 1 - start :]


def _lattice(text: np.ndarray, pieces: Pieces, fit: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """Log likelihood of each row of a byte table and, to fit, how often they use each piece.

    Pieces are looked up for a stretch of places at a time, so a very long word takes
    a few numbers a byte and not a table of all its pieces.
    """
    n, length = text.shape
    longest = min(length, pieces.longest)
    stretch = max(longest, _CELLS // (n * longest))
    forward = np.full((n, length + 1), -np.inf)
    forward[:, 0] = 0
    for a in range(0, length, stretch):
        b = min(length, a + stretch)
        found = _ending(text, pieces, a, b, longest)
        scores = pieces.log[found]
        for end in range(a + 1, b + 1):
            reach = min(end, longest)
            forward[:, end] = _log_sum(forward[:, end - reach : end][:, ::-1] + scores[:, end - a - 1, :reach])
    total = forward[:, length].copy()
    if not fit:
        return total, None
    backward = np.full((n, length + 1), -np.inf)
    backward[:, length] = 0
    sizes, used = np.arange(longest), np.zeros(len(pieces.log))
    for a in reversed(range(0, length, stretch)):
        b = min(length, a + stretch)
        if length > stretch:  # else the pieces are still at hand
            found = _ending(text, pieces, a, min(length, b + longest - 1), longest)
            scores = pieces.log[found]
        for start in range(b - 1, a - 1, -1):
            reach = sizes[: min(length - start, longest)]
            backward[:, start] = _log_sum(backward[:, start + 1 + reach] + scores[:, start - a + reach, reach])
        for size in range(1, longest + 1):
            stop = min(b, length - size + 1)
            if stop > a:
                at = np.s_[:, size - 1 : stop - a + size - 1, size - 1]
                share = np.exp(forward[:, a:stop] + scores[at] + backward[:, a + size : stop + size] - total[:, None])
                used += np.bincount(found[at].ravel(), share.ravel(), len(used))
    return total, used


def _score_words(column: pa.Array, pieces: Pieces, fit: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Log likelihoods of binary words (a space is put before each), and the pieces' use."""
    found = column.to_pylist()
    lengths = np.array([len(w) for w in found], np.int64)
    scores, used = np.zeros(len(found)), np.zeros(len(pieces.log))
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        step = max(1, _CELLS // int((length + 2) * min(length + 1, pieces.longest)))
        for first in range(0, len(rows), step):
            part = rows[first : first + step]
            text = np.frombuffer(b"".join(b" " + found[i] for i in part), np.uint8).reshape(len(part), -1)
            scores[part], use = _lattice(text, pieces, fit)
            used += 0 if use is None else use
    return scores, used


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        train = batch.column(2).to_numpy(zero_copy_only=False)
        for w in words(batch.column(1)):
            keys, first, place = np.unique(w.hashes, return_index=True, return_inverse=True)
            flags = np.repeat(train[w.first_row : w.first_row + w.rows], np.diff(w.bounds))
            counts = np.bincount(place, flags, len(keys)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array([w.text(i) for i in first], pa.binary()), pa.array(counts)], ["key", "word", "n"])


def _refit(table: DataFrame, pieces: Pieces) -> None:
    """One round of expectation-maximisation over the distinct training words."""
    shared = table.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = np.zeros(len(shared.value.log))
        for batch in batches:
            used += _score_words(batch.column(0), shared.value, fit=True)[1]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(used))), pa.array(used)], ["piece", "used"])

    found = table.where("n > 0").select("word").mapInArrow(run, "piece bigint, used double")
    found = found.groupBy("piece").agg(F.sum("used").alias("used")).toPandas()  # one row per piece
    used = np.zeros(len(pieces.log))
    used[found.piece] = found.used
    pieces.set_weights(used[:-1] + 0.01)


def text_scores(docs: DataFrame, ranks: dict[bytes, int], train: Column, id_col: str = "doc_id", text_col: str = "text", rounds: int = 2) -> DataFrame:
    """Scores of every whole text under models learned from the rows where ``train`` holds.

    Texts are lower-cased (A-Z) and their tokens are the words and one end.
    Returns the id column (bigint), ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under
    add-one smoothed token counts) and ``score`` (log10 probability over all
    segmentations). Null and empty texts are just an end. ``ranks`` must hold
    all single bytes. With nothing to learn from, the scores are those of the
    vocabulary's order. Repeated rows count and are scored each; other columns
    are ignored.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    counted = texts.mapInArrow(_count_words, "key bigint, word binary, n bigint").groupBy("key", "word").agg(F.sum("n").alias("n"))
    table = stored(counted, "word-counts")
    ends = texts.where("train").count()
    seen = table.agg(F.coalesce(F.sum("n"), F.lit(0)), *(F.count_if(c) for c in (F.col("n") > 0, F.col("n") == 1, F.col("n") == 2))).first()
    total, distinct = seen[0] + ends, seen[1] + (ends > 0)

    pieces = Pieces(ranks)
    for _ in range(rounds if seen[0] else 0):
        _refit(table, pieces)
    shared = context.broadcast(pieces)
    discount = min(max(seen[2] / max(seen[2] + 2 * seen[3], 1), 0.1), 0.9)
    # Without training tokens, a text is as likely to end as to go on.
    free, end = (discount * seen[1] / total, ends / total) if seen[0] else (0.5, 0.5)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts = _score_words(batch.column(1), shared.value)[0] + np.log(free)
            with np.errstate(divide="ignore"):
                whole = np.log(np.maximum(batch.column(2).to_numpy() - discount, 0) / max(total, 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(np.logaddexp(cuts, whole) / np.log(10))], ["key", "n", "score"])

    table = stored(table.mapInArrow(score, "key bigint, n bigint, score double"), "word-scores")

    # Counts in steps of an eighth of a doubling: a few hundred groups at most.
    level = F.floor(8 * F.log2(F.col("n") + 1))
    at_level = table.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    least, held = float("inf"), 0
    for row in at_level:
        held += row["count"]
        if held > HEAD_WORDS:
            break
        least = row.level
    common = table.where(level >= least).toPandas().sort_values("key")
    head = context.broadcast((common.key.to_numpy(np.int64), np.log10(common.n.to_numpy(float) + 1), common.n.to_numpy() > 0, common.score.to_numpy(float)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, logs, known, scores = head.value
        for batch in batches:
            for w in words(batch.column(1)):
                own = w.hashes.view(np.int64)
                at = np.minimum(np.searchsorted(keys, own), max(0, len(keys) - 1))
                hit = keys[at] == own if len(keys) else np.zeros(len(own), bool)
                row = np.repeat(np.arange(w.rows), np.diff(w.bounds))
                sums = [np.bincount(row[hit], x[at[hit]], w.rows).astype(float) for x in (known, logs, scores)]
                rest = np.bincount(row[~hit], minlength=w.rows)
                offsets = np.concatenate([[0], np.cumsum(rest)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(w.first_row, w.rows),
                        pa.array(np.diff(w.bounds).astype(np.int64)),
                        pa.array(sums[0].astype(np.int64)),
                        pa.array(sums[1]),
                        pa.array(sums[2]),
                        pa.ListArray.from_arrays(offsets, pa.array(own[~hit])),
                    ],
                    ["id", "words", "known", "logs", "score", "rest"],
                )

    summed = texts.select("id", "text").mapInArrow(look_up, "id bigint, words bigint, known bigint, logs double, score double, rest array<bigint>")
    summed = stored(summed.withColumn("row", F.monotonically_increasing_id()), "text-sums")
    rare = summed.select("row", F.explode("rest").alias("key")).join(table, "key")
    rare = rare.groupBy("row").agg(F.count_if(F.col("n") > 0).alias("r_known"), F.sum(F.log10(F.col("n") + 1)).alias("r_logs"), F.sum("score").alias("r_score"))
    out = summed.drop("rest").join(rare, "row", "left").na.fill(0, ["r_known", "r_logs", "r_score"])
    tokens = F.col("words") + 1
    base = F.col("logs") + F.col("r_logs") + float(np.log10(ends + 1)) - tokens * float(np.log10(total + distinct + 1))
    return out.select(
        F.col("id").alias(id_col),
        tokens.alias("n_tokens"),
        (F.col("known") + F.col("r_known") + int(ends > 0)).alias("n_known"),
        F.lit(int(total)).cast("bigint").alias("train_tokens"),
        base.alias("base_score"),
        (F.col("score") + F.col("r_score") + float(np.log10(end))).alias("score"),
    )
