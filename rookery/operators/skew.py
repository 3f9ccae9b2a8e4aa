"""Joins that stay balanced when one key holds a large share of the rows.

A single account can play White in a large fraction of all games, so a plain
shuffle join on the White name sends that fraction of the edges to one task.
``salted_join`` finds such hot keys with one partially-aggregated pass, spreads
the big side's rows of each hot key over ``buckets`` salts and copies the small
side's rows of that key once per salt. Cold keys join as usual, with one copy.

The hot-key list is broadcast: each hot key holds at least ``min_share`` of the
rows, so there are at most ``1 / min_share`` of them. Salts come from a hash of
the row's own columns, so a recomputed task sends every row to the same place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEY = "_hot_key"
_HOT = HOT_KEY
_SALT = "_salt"


def hot_keys(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Values of ``key`` held by at least ``min_share`` of the non-null rows.

    At most ``1 / min_share`` rows, so safe to broadcast. The threshold is a
    scalar subquery evaluated by Spark, not collected by the caller.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be in (0, 1]")
    keyed = df.select(F.col(key).alias(_HOT)).where(F.col(_HOT).isNotNull())
    total = keyed.select(F.count(F.lit(1))).scalar()
    threshold = F.greatest(F.lit(2), F.ceil(total * F.lit(min_share)))
    return keyed.groupBy(_HOT).count().where(F.col("count") >= threshold).select(_HOT)


def salt_rows(df: DataFrame, key: str, hot: DataFrame, buckets: int, spread: list[str] | None = None) -> DataFrame:
    """Add a salt column: a hash bucket for hot-key rows, 0 for the rest."""
    spread = spread or [c for c in df.columns if c != key] or [key]
    marked = df.join(F.broadcast(hot.withColumn("_is_hot", F.lit(True))), F.col(key) == F.col(_HOT), "left")
    salt = F.when(F.col("_is_hot"), F.pmod(F.xxhash64(*spread), F.lit(buckets))).otherwise(F.lit(0))
    return marked.withColumn(_SALT, salt.cast("int")).drop(_HOT, "_is_hot")


def replicate_rows(df: DataFrame, key: str, hot: DataFrame, buckets: int) -> DataFrame:
    """Copy each hot-key row once per salt; other rows get salt 0."""
    marked = df.join(F.broadcast(hot.withColumn("_is_hot", F.lit(True))), F.col(key) == F.col(_HOT), "left")
    salts = F.when(F.col("_is_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    return marked.withColumn(_SALT, F.explode(salts)).drop(_HOT, "_is_hot")


def salted_join(
    big: DataFrame,
    small: DataFrame,
    big_key: str,
    small_key: str,
    how: str = "inner",
    min_share: float = 0.01,
    buckets: int = 32,
    hot: DataFrame | None = None,
    shuffle_only: bool = False,
) -> DataFrame:
    """Equi-join ``big[big_key] == small[small_key]`` with hot keys spread out.

    ``how`` is any join type that keeps the big side on the left ('inner',
    'left', 'left_semi', 'left_anti'). Column names of the two sides must not
    clash, except through the keys when they are equal. Pass ``hot`` to reuse a
    hot-key list across several joins of the same big side. With ``shuffle_only``
    Spark never broadcasts the small side: for jobs of very many joins, whose broadcasts,
    each small enough, would add up in the driver.
    """
    hot = hot if hot is not None else hot_keys(big, big_key, min_share)
    left = salt_rows(big, big_key, hot, buckets)
    right = replicate_rows(small, small_key, hot, buckets).withColumnRenamed(_SALT, "_salt_r")
    if shuffle_only:
        left, right = left.hint("merge"), right.hint("merge")
    if big_key == small_key:
        right = right.withColumnRenamed(small_key, "_key_r")
        cond = (left[big_key] == right["_key_r"]) & (left[_SALT] == right["_salt_r"])
        out = left.join(right, cond, how)
        if how in ("left_semi", "left_anti"):
            return out.drop(_SALT)
        return out.drop(_SALT, "_salt_r", "_key_r")
    cond = (left[big_key] == right[small_key]) & (left[_SALT] == right["_salt_r"])
    out = left.join(right, cond, how)
    return out.drop(_SALT, "_salt_r")


def join_presalted(
    salted_big: DataFrame, small: DataFrame, big_key: str, small_key: str, hot: DataFrame, buckets: int = 32,
    how: str = "inner",
) -> DataFrame:
    """The join of ``salted_join`` when the big side was already salted with
    ``salt_rows`` (for instance once, before an iterative job reuses it)."""
    right = replicate_rows(small, small_key, hot, buckets).withColumnRenamed(_SALT, "_salt_r")
    cond = (salted_big[big_key] == right[small_key]) & (salted_big[_SALT] == right["_salt_r"])
    return salted_big.join(right, cond, how).drop(_SALT, "_salt_r")


# Largest number of rows a join side may have to be broadcast. A vertex row
# is well under 200 bytes, so this keeps a broadcast table near 200 MB.
MAX_BROADCAST_ROWS = 1_000_000


def counted_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame | None:
    """``df`` marked for broadcast if its counted rows are at most ``max_rows``,
    else None. The count is an action over ``df``; pass a small side only."""
    return F.broadcast(df) if df.count() <= max_rows else None


def balanced_join(
    big: DataFrame,
    small: DataFrame,
    big_key: str,
    small_key: str,
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    min_share: float = 0.01,
) -> DataFrame:
    """Equi-join that never sends a hot key's rows to one task.

    The small side is counted: within ``max_broadcast_rows`` it is broadcast
    and the big side is not shuffled at all; beyond it, ``salted_join``
    shuffles both sides with hot keys spread. Key names must differ.
    """
    if big_key == small_key:
        raise ValueError("rename one side's key; the two key names must differ")
    b = counted_broadcast(small, max_broadcast_rows)
    if b is not None:
        return big.join(b, big[big_key] == b[small_key], how)
    return salted_join(big, small, big_key, small_key, how, min_share)
