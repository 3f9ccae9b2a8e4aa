import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rookery.llm import filter_audit, hard_negatives, queries
from rookery.llm.common import read
from tests.llm.brute import words


def _mined(rows):
    """All rows against all anchors: ``rows`` maps ids to (label, whole-number vector)."""
    out = set()
    for a, (label, vector) in rows.items():
        if a % 100:
            continue
        scores = sorted((-int(np.dot(vector, v)), i, l == label) for i, (l, v) in rows.items() if i != a and len(v) == len(vector))
        for p, positive, _ in [s for s in scores if s[2]][:5]:
            hard = [(i, -s) for s, i, same in scores if not same and 80 * -p <= 100 * -s <= 100 * -p][:5]
            out |= {(a, positive, rank, i, -p, s) for rank, (i, s) in enumerate(hard, 1)}
    return out


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_mined_negatives_match_a_full_search(spark, folder, request):
    path = request.getfixturevalue(folder)
    rows = {}
    for r in read(spark, path, "embeddings").collect():
        if r.label is not None and r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding):
            rows[r.vec_id] = ((r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, np.array([math.floor(256 * x) for x in r.embedding], np.int64))
    found = queries.mined_negatives(spark, path)
    assert {tuple(r) for r in found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()} == _mined(rows)


@pytest.mark.parametrize("scale", [40, 20_000_000])
def test_clusters_copies_and_long_vectors_in_several_blocks(spark, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 4)
    # made-up clusters of vectors, some equal, of different norms; whole numbers up to what 64 bits can score
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 6))
    rows = {i: (i % 5, np.int64(scale * rng.choice([0.2, 1.0]) * (centres[i % 12] + 0.1 * (i % 3) * rng.normal(size=6)))) for i in range(900)}
    rows |= {1000: (1, np.zeros(6, np.int64)), 1001: (1, np.zeros(3, np.int64)), 1100: (9, np.ones(3, np.int64)), 1102: (9, np.ones(3, np.int64))}
    df = spark.createDataFrame([(i, l, v.tolist(), "x") for i, (l, v) in rows.items()], "id long, label int, vector array<int>, anchor string")
    found = hard_negatives.hard_negatives(df, F.col("id") % 100 == 0).collect()
    assert {tuple(r) for r in found} == _mined(rows) and len(found) > 100
    assert hard_negatives.hard_negatives(df.limit(0), F.lit(True)).count() == 0


def test_cover_trees_prune_clustered_rows(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16)) * 100
    import pandas as pd

    block = pd.DataFrame({"id": range(2000), "label": 0, "vector": [np.int64(centres[i % 40] + rng.normal(size=16)) for i in range(2000)]})
    index = hard_negatives._Index(hard_negatives._cover_trees(block), True)
    assert len(index.top) < 60  # a search that starts there opens few of the others


def _audit(docs, labels):
    """Apply the filters one after another in every order."""
    first, parts = {}, {}
    for i, text, source in sorted(docs):
        text = text or ""
        found = words(text)
        fails = {
            "A": len(found) < 50,
            "B": 100 * len(set(found)) < 65 * len(found),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": first.setdefault(text, i) != i,
        }
        parts.setdefault(source or "", []).append(({f for f in fails if fails[f]}, *labels.get(i, (None, None))))
    out = set()
    for part, rows in parts.items():
        steps = []
        for order in itertools.permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[0]]
                left = [r for r in left if f not in r[0]]
                failing = sum(f in r[0] for r in rows)
                steps.append(("".join(order), step, f, len(left), len(gone), failing - len(gone), sum(r[0] == {f} for r in rows),
                              sum(r[1] == 1 for r in gone), sum(r[2] == 1 for r in gone)))
        total = {f: sum(s[4] for s in steps if s[2] == f) for f in "ABCDE"}
        out |= {(part, *s, total[s[2]]) for s in steps}
    return out


@pytest.mark.parametrize("folder", ["small_tables", "odd_tables"])
def test_filter_orders_match_filters_applied_in_turn(spark, folder, request):
    path = request.getfixturevalue(folder)
    docs = [tuple(r) for r in read(spark, path, "documents").select("doc_id", "text", "source").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in read(spark, path, "labels").collect()}
    found = queries.filter_orders(spark, path).collect()
    assert len(found) == 600 * len({s or "" for _, _, s in docs})
    assert {tuple(r) for r in found} == _audit(docs, labels)


def test_audit_of_no_rows_null_conditions_and_other_columns(spark):
    df = spark.createDataFrame([(None, True, None), (None, None, True), ("a", False, False)], "step string, x boolean, y boolean")
    found = filter_audit.audit(df, "step", {"X": F.col("x"), "Y": F.col("y")}, {})
    rows = {tuple(r) for r in found.collect()}
    assert (None, "XY", 1, "X", 1, 1, 0, 1, 2) in rows and ("a", "YX", 2, "X", 1, 0, 0, 0, 0) in rows and len(rows) == 8
    assert filter_audit.audit(df.limit(0), "step", {"X": F.col("x")}, {}).count() == 0
    orders = ["ABCD"]
    for at in filter_audit.adjacent_swaps(4):
        last = orders[-1]
        orders.append(last[:at] + last[at + 1] + last[at] + last[at + 2 :])
    assert len(orders) == len(set(orders)) == 24
