"""Profile table operators: identity, validation and merging of refetches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Profile fields that must be present; ``title`` may be null.
REQUIRED_PROFILE_FIELDS = ("player_id", "username", "status", "country", "followers", "is_streamer", "joined")


def followers_order(columns: list[str], followers: str = "followers", key: str = "player_id") -> Column:
    """Ordering key: most followers first (null below every number), then the
    other columns, each with null lowest, so ties resolve the same way whatever
    order or batches the rows arrive in."""
    rest = [F.col(c) for c in columns if c not in (followers, key)]
    return F.struct(F.col(followers).isNotNull().alias("_known"), F.col(followers).alias("_n"), *rest)


def dedupe_profiles(profiles: DataFrame, key: str = "player_id") -> DataFrame:
    """One row per non-null key: the row with the most followers.

    Ties on followers go to the greatest remaining row (see ``followers_order``).
    A grouped ``max_by`` keeps only the winning row per key in each partial
    aggregate, so a key fetched many times never gathers its rows in one task.
    """
    cols = profiles.columns
    best = F.max_by(F.struct(*cols), followers_order(cols, key=key))
    return (
        profiles.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(best.alias("row"))
        .select([F.col(f"row.{c}").alias(c) for c in cols])
    )


def invalid_profiles(profiles: DataFrame) -> DataFrame:
    """Rows breaking a required-field rule, with the first failing column as ``reason``."""
    reason = F.lit(None).cast("string")
    for field in reversed(REQUIRED_PROFILE_FIELDS):
        reason = F.when(F.col(field).isNull(), F.lit(field)).otherwise(reason)
    return profiles.withColumn("reason", reason).where(F.col("reason").isNotNull())


def valid_profiles(profiles: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for field in REQUIRED_PROFILE_FIELDS:
        cond = cond & F.col(field).isNotNull()
    return profiles.where(cond)


def refetch_changes(profiles: DataFrame) -> DataFrame:
    """Accounts fetched more than once: fetches, distinct versions, follower range."""
    rows = F.struct(*profiles.columns)
    return (
        profiles.where(F.col("player_id").isNotNull())
        .groupBy("player_id")
        .agg(
            F.count(F.lit(1)).alias("fetches"),
            F.count_distinct(rows).alias("versions"),
            F.min("followers").alias("min_followers"),
            F.max("followers").alias("max_followers"),
        )
        .where(F.col("fetches") >= 2)
    )
