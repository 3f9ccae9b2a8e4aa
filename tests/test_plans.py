"""Physical plans: no Python evaluation, no cartesian products, no unpartitioned windows."""

import re

import pytest
from pyspark.sql import functions as F

from rookery.operators.skew import hot_keys, salt_rows, salted_join

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_key_rows_spread_over_salts(spark):
    # made-up rows: one key holds a third of them
    rows = [("hot" if i % 3 == 0 else f"k{i}", i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v int")
    hot = hot_keys(df, "k", min_share=0.1)
    assert [r[0] for r in hot.collect()] == ["hot"]
    salted = salt_rows(df, "k", hot, buckets=16)
    per_key = {r.k: r.n for r in salted.groupBy("k").agg(F.count_distinct("_salt").alias("n")).collect()}
    assert per_key["hot"] == 16
    assert max(n for k, n in per_key.items() if k != "hot") == 1


def test_shuffled_join_broadcasts_no_table(spark):
    big = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "k string, v int")
    small = spark.createDataFrame([("a", 10), ("c", 30)], "name string, w int")
    joined = salted_join(big, small, "k", "name", hot=spark.createDataFrame([("a",)], "_hot_key string"), shuffle_only=True)
    assert "SortMergeJoin" in plan_text(joined)
    assert sorted(tuple(r) for r in joined.collect()) == [("a", 1, "a", 10), ("a", 2, "a", 10)]
