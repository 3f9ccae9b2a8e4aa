"""Approximate summaries: distinct counts, quantiles and frequent openings.

Quantiles use Greenwald-Khanna summaries: partial summaries are merged after
the shuffle, so no group's values are ever gathered in one place. Distinct
counts use HyperLogLog sketches. Frequent openings are counted exactly with a
grouped aggregate that combines map-side, as there are few of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.plans.analyses import load_graph
from rookery.plans.sql import EDGES_CTE

# The exact distinct counts, which the estimates come close to.
APPROX_DISTINCT_OPPONENTS_SQL = f"""WITH {EDGES_CTE}
SELECT src AS id, count(DISTINCT dst) AS opponents FROM edges
WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src"""

APPROX_DISTINCT_PLAYERS_SQL = f"""WITH {EDGES_CTE}
SELECT (SELECT count(DISTINCT src) FROM edges) AS whites, (SELECT count(DISTINCT dst) FROM edges) AS blacks,
       (SELECT count(*) FROM (SELECT src FROM edges WHERE src IS NOT NULL UNION SELECT dst FROM edges WHERE dst IS NOT NULL)) AS players"""

APPROX_TOP_OPENINGS_SQL = f"""WITH {EDGES_CTE}
SELECT eco, count(*) AS count FROM edges WHERE eco IS NOT NULL GROUP BY eco
HAVING count(*) >= 0.01 * (SELECT count(*) FROM edges)"""

# Sketches of 2 ** bits registers: standard errors of about 0.8% and 0.4%.
OPPONENT_SKETCH_BITS, PLAYER_SKETCH_BITS = 14, 16
# Quantile summaries keep the rank error below n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_opponents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct Black opponents per White account.

    One sketch per account and task goes through the shuffle, never the names
    that it has seen. Sketches of accounts with few opponents are small and as
    good as exact.
    """
    e = load_graph(spark, tables_dir).edges
    e = e.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    sketch = F.hll_sketch_agg("dst", F.lit(OPPONENT_SKETCH_BITS))
    return e.groupBy(F.col("src").alias("id")).agg(F.hll_sketch_estimate(sketch).alias("opponents"))


def approx_follower_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of followers per country code."""
    v = load_graph(spark, tables_dir).vertices.where(F.col("followers").isNotNull())
    q = F.percentile_approx("followers", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = v.groupBy("country").agg(q.alias("q"), F.count(F.lit(1)).alias("n"))
    return out.select(
        "country",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
        "n",
    )


def approx_top_openings(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Openings played in at least ``min_share`` of all games, with their counts.

    The counts are exact: a grouped count is combined map-side, so its shuffle
    carries one row per opening and partition, and an exact count satisfies any
    error bound. The total is a scalar subquery in the same plan.
    """
    e = load_graph(spark, tables_dir).edges.select("eco")
    total = e.select(F.count(F.lit(1))).scalar()
    counts = e.where(F.col("eco").isNotNull()).groupBy("eco").agg(F.count(F.lit(1)).alias("count"))
    return counts.where(F.col("count") >= total * F.lit(min_share))


def approx_distinct_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated numbers of distinct accounts as White, as Black and overall.

    One sketch per colour and task is all that leaves the scan; the two colours'
    sketches together give the overall number.
    """
    e = load_graph(spark, tables_dir).edges
    sketches = e.agg(*(F.hll_sketch_agg(c, F.lit(PLAYER_SKETCH_BITS)).alias(c) for c in ("src", "dst")))
    return sketches.select(
        F.hll_sketch_estimate("src").alias("whites"),
        F.hll_sketch_estimate("dst").alias("blacks"),
        F.hll_sketch_estimate(F.hll_union("src", "dst")).alias("players"),
    )
