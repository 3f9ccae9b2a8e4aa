"""A text quality classifier: a generalised additive model with pairwise terms.

Each feature of a text is cut into bins. Boosting goes round the features again
and again; each visit fits a shallow tree on that one feature to the current
residuals and adds a small part of it to the feature's table. The same is then
done for the pairs of features that explain most of what is left. The model is
just these tables, and a score is a sum of one entry from each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.llm.words import words

#: Labelled rows that a model is fitted on at most.
FIT_ROWS = 20_000
BINS = 32
FEATURES = ("log_words", "word_length", "distinct_share", "repeat_share", "upper_share", "digit_share", "mark_share", "symbol_share", "line_length")

_CLASSES = np.zeros((4, 256), np.float32)
_CLASSES[0, 65:91] = 1  # upper-case letters
_CLASSES[1, 48:58] = 1  # digits
_CLASSES[2, [33, 34, 39, 40, 41, 44, 45, 46, 58, 59, 63]] = 1  # punctuation
_CLASSES[3, [35, 36, 37, 38, 42, 43, 47, 60, 61, 62, 64, *range(91, 97), *range(123, 127)]] = 1  # other signs


def text_features(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Rows of ``FEATURES`` for runs of whole texts, with the first row's place."""
    for w in words(column, lower=False):
        counts, size = np.diff(w.bounds), np.diff(w.offsets)
        out = np.zeros((w.rows, len(FEATURES)))
        some = np.maximum(counts, 1)
        out[:, 0] = np.log1p(counts)
        sums = np.concatenate([[0], np.cumsum(w.ends - w.starts)])
        inked = sums[w.bounds[1:]] - sums[w.bounds[:-1]]
        out[:, 1] = inked / some
        out[:, 2] = [len(np.unique(w.hashes[a:b])) for a, b in zip(w.bounds[:-1], w.bounds[1:])] / some
        same = np.concatenate([[0], np.cumsum(np.append(False, w.hashes[1:] == w.hashes[:-1])[: len(w.hashes)])])
        out[:, 3] = (same[w.bounds[1:]] - same[np.minimum(w.bounds[:-1] + 1, w.bounds[1:])]) / some
        for k, members in enumerate(_CLASSES):
            sums = np.concatenate([[0], np.cumsum(members[w.data], dtype=np.float64)])
            out[:, 4 + k] = (sums[w.offsets[1:]] - sums[w.offsets[:-1]]) / np.maximum(inked, 1)
        sums = np.concatenate([[0], np.cumsum(w.data == 10)])
        out[:, 8] = np.log1p(size / (1 + sums[w.offsets[1:]] - sums[w.offsets[:-1]]))
        yield w.first_row, out


@dataclass
class AdditiveModel:
    """Tables of log-odds per feature bin and per pair of bins."""

    intercept: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, f], "right") for f, e in enumerate(self.edges)]) if self.edges else np.zeros((len(x), 0), int)

    def predict(self, x: np.ndarray) -> np.ndarray:
        b = self.bins(x)
        total = np.full(len(x), self.intercept)
        for f, table in enumerate(self.tables):
            total += table[b[:, f]]
        for (f, g), table in self.pairs.items():
            total += table[b[:, f], b[:, g]]
        return 1 / (1 + np.exp(-total))


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + 1.0)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """A tree over ordered bins: the fitted value of each bin."""
    g, h = np.cumsum(gradient), np.cumsum(weight)
    gain = g * _leaf(g, h) + (g[-1] - g) * _leaf(g[-1] - g, h[-1] - h)
    cut = int(np.argmax(gain)) + 1
    if depth == 0 or cut == len(gradient):
        return np.full(len(gradient), _leaf(g[-1], h[-1]))
    return np.concatenate([_tree(gradient[:cut], weight[:cut], depth - 1), _tree(gradient[cut:], weight[cut:], depth - 1)])


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a pair's bins into four fields: its gain and fitted values."""
    g, h = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    parts = lambda t: (t, t[:, -1:] - t, t[-1:] - t, t[-1, -1] - t[:, -1:] - t[-1:] + t)
    gain = sum(a * _leaf(a, b) for a, b in zip(parts(g), parts(h)))
    i, j = np.unravel_index(np.argmax(gain), gain.shape)
    values = [_leaf(a[i, j], b[i, j]) for a, b in zip(parts(g), parts(h))]
    out = np.empty_like(gradient)
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = values
    return float(gain[i, j]), out


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.1, pairs: int = 3) -> AdditiveModel:
    """Fit the tables by cyclic boosting. With one class or no rows, a constant."""
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    if len(y) == 0 or y.min() == y.max():
        return model
    model.edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(x.shape[1])]
    b = model.bins(x)
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    total = np.full(len(y), model.intercept)

    def residuals() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for f, table in enumerate(model.tables):
            g, h = (np.bincount(b[:, f], r, len(table)) for r in residuals())
            step = rate * _tree(g, h, depth=2)
            table += step
            total += step[b[:, f]]

    def grid(f: int, g: int) -> tuple[float, np.ndarray]:
        shape = len(model.tables[f]), len(model.tables[g])
        place = b[:, f] * shape[1] + b[:, g]
        return _quadrants(*(np.bincount(place, r, shape[0] * shape[1]).reshape(shape) for r in residuals()))

    chosen = sorted(combinations(range(x.shape[1]), 2), key=lambda p: -grid(*p)[0])[:pairs]
    model.pairs = {(f, g): np.zeros((len(model.tables[f]), len(model.tables[g]))) for f, g in chosen}
    for _ in range(rounds // 3):
        for (f, g), table in model.pairs.items():
            step = rate * grid(f, g)[1]
            table += step
            total += step[b[:, f], b[:, g]]
    return model


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", max_rows: int = FIT_ROWS) -> AdditiveModel:
    """Fit on at most ``max_rows`` labels of ``docs``, chosen by a hash of their id.

    Labels that are null or of no document are left out; repeated rows count again.
    The bound keeps the fit on one machine; scoring has none. The labels are
    chosen by ids alone and then broadcast, so texts are read but never shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, x in text_features(batch.column(0)):
                yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in x.T), batch.column(1).slice(row, len(x))], [*FEATURES, "label"])

    given = labels.where(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).cast("double").alias("label"))
    known = given.join(docs.select(id_col), id_col, "left_semi")
    chosen = known.orderBy(F.xxhash64(id_col), id_col, "label").limit(max_rows)
    rows = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col).select("text", "label")
    data = rows.mapInArrow(run, ", ".join(f"{c} double" for c in (*FEATURES, "label"))).toPandas().sort_values([*FEATURES, "label"])
    return fit(data[list(FEATURES)].to_numpy(), data.label.to_numpy())


def score(docs: DataFrame, model: AdditiveModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column (bigint) and ``score`` (0 to 1, higher is better) of every text.

    Null texts count as empty. Repeated rows and other columns do not matter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, x in text_features(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(x)), pa.array(shared.value.predict(x))], ["id", "score"])

    return docs.select(F.col(id_col).cast("bigint"), text_col).mapInArrow(run, "id bigint, score double").withColumnRenamed("id", id_col)
