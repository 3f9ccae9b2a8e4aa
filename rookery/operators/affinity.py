"""Openings an account is likely to take up, from what similar accounts play."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookery.operators.graph import _checkpoint

#: Settings of the factorisation: hidden traits, penalty, weight of one more game, passes.
RANK, PENALTY, GAME_WEIGHT, PASSES = 8, 0.3, 1.0, 10


def _numbered(df: DataFrame, column: str, number: str) -> DataFrame:
    """The distinct values of a column with whole numbers, which factorisation needs.

    Numbers are ranks within value ranges plus the sizes of the ranges before,
    so no task sees all values.
    """
    values = _checkpoint(df.select(column).distinct().repartitionByRange(column).select(column, F.spark_partition_id().alias("_part")))
    sizes = values.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = F.broadcast(sizes.select("_part", before.alias("_start")))  # one row a partition
    rank = F.row_number().over(Window.partitionBy("_part").orderBy(column))
    return _checkpoint(values.withColumn("_rank", rank).join(starts, "_part").select(column, (F.col("_start") + F.col("_rank") - 1).cast("int").alias(number)))


def likely_next(played: DataFrame, n: int = 5) -> DataFrame:
    """``name, rank, eco``: up to ``n`` openings each account hasn't played, likeliest first.

    ``played`` holds one row per account and opening with its number of ``games``.
    The table of accounts by openings is factorised into a few hidden traits of each (alternating least
    squares on implicit counts), and unplayed openings are
    ranked by how well their traits fit the account's.
    """
    played = _checkpoint(played.select("name", "eco", "games"))
    if played.isEmpty():
        return played.select("name", F.lit(0).alias("rank"), "eco").limit(0)
    names, openings = _numbered(played, "name", "user"), _numbered(played, "eco", "item")
    counts = played.join(names, "name").join(F.broadcast(openings) if openings.count() <= 100_000 else openings, "eco")
    counts = _checkpoint(counts.select("user", "item", F.log1p("games").cast("float").alias("rating")))
    model = ALS(rank=RANK, regParam=PENALTY, alpha=GAME_WEIGHT, maxIter=PASSES, implicitPrefs=True, seed=1).setParams(userCol="user", itemCol="item", ratingCol="rating").fit(counts)
    # An account's best n unplayed openings are among its best n + (openings it has played).
    most = counts.groupBy("user").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0]
    ranked = model.recommendForAllUsers(n + most).select("user", F.posexplode("recommendations").alias("place", "r"))
    new = ranked.select("user", "place", "r.item").join(counts, ["user", "item"], "left_anti")
    best = new.withColumn("rank", F.row_number().over(Window.partitionBy("user").orderBy("place"))).where(F.col("rank") <= n)
    return best.join(names, "user").join(openings, "item").select("name", "rank", "eco")
