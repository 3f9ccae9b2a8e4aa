"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A key and the number of shards decide a row's shard, with no table of a ring.
When a shard is appended, rows move only into it, and only its fair share.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookery.llm.common import stored

#: Rows that are numbered together, about.
RUN_ROWS = 50_000


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each unsigned 64-bit key; about ln(shards) steps."""
    key, at = keys.astype(np.uint64), np.zeros(len(keys), np.int64)
    jump, moving = np.zeros(len(keys), np.int64), np.arange(len(keys))
    while len(moving):
        at[moving] = jump[moving]
        key[moving] = key[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        jump[moving] = ((at[moving] + 1) * (float(1 << 31) / ((key[moving] >> np.uint64(33)).astype(float) + 1))).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return at


def shard_of(key: Column, shards: int) -> Column:
    """The shard, from 0, of a key of any type. Null is a key like others."""
    if shards < 1:
        raise ValueError("there must be a shard")

    @F.pandas_udf("int")
    def jump(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(np.int64).view(np.uint64), shards))

    return jump(F.xxhash64(key))


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """All rows with ``shard``, ``slot`` (from 0 without gaps in each shard) and
    ``grown_shard``, the shard that the row would have with one more.

    Rows are numbered in runs of bounded size whose starts are sums of the runs
    before, so no task holds a whole shard. Rows with equal keys share a shard,
    and their order there is that of their other columns. Columns named like
    the new ones are replaced.
    """
    rows = rows.drop("shard", "slot", "grown_shard")
    placed = rows.withColumn("shard", shard_of(F.col(key), shards)).withColumn("grown_shard", shard_of(F.col(key), shards + 1))
    runs = 1 + rows.select(key).count() // (RUN_ROWS * shards)
    spread = [c for c, kind in rows.dtypes if not kind.startswith(("map", "variant"))]
    placed = stored(placed.withColumn("_run", F.pmod(F.xxhash64(F.lit(1), *spread), F.lit(runs))), "shards")
    sizes = placed.groupBy("shard", "_run").count()
    before = Window.partitionBy("shard").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "_run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("shard", "_run").orderBy(key, *(c for c in spread if c != key))
    numbered = placed.withColumn("_row", F.row_number().over(within)).join(starts, ["shard", "_run"])
    return numbered.select(*rows.columns, "shard", (F.col("_start") + F.col("_row") - 1).alias("slot"), "grown_shard")


def write_shards(rows: DataFrame, path: str) -> None:
    """Write sharded rows as Parquet, a folder per shard; the target must be new."""
    rows.write.partitionBy("shard").parquet(path)
