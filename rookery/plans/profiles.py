"""Jobs over the profiles table: identity, validation, refetches and merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rookery import schemas
from rookery.operators.profiles import (
    REQUIRED_PROFILE_FIELDS,
    dedupe_profiles as dedupe_profile_rows,
    invalid_profiles,
    refetch_changes,
    valid_profiles,
)
from rookery.sources.tables import TableSource
from rookery.sources.workspace import batch_paths, work_dir, write_batch_once

_COLS = ", ".join(f.name for f in schemas.PLAYERS.fields)

DEDUPE_PROFILES_SQL = f"""SELECT {_COLS} FROM (
    SELECT *, row_number() OVER (
        PARTITION BY player_id
        ORDER BY followers DESC NULLS LAST, username DESC NULLS LAST, title DESC NULLS LAST,
                 status DESC NULLS LAST, country DESC NULLS LAST, is_streamer DESC NULLS LAST,
                 joined DESC NULLS LAST) AS rn
    FROM players WHERE player_id IS NOT NULL)
WHERE rn = 1"""


def dedupe_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile per account id: the fetch with the most followers."""
    return dedupe_profile_rows(TableSource(spark, tables_dir).players())


PROFILE_REFETCH_CHANGES_SQL = """WITH f AS (
    SELECT player_id, count(*) AS fetches, min(followers) AS min_followers, max(followers) AS max_followers
    FROM players WHERE player_id IS NOT NULL GROUP BY player_id HAVING count(*) >= 2),
v AS (SELECT player_id, count(*) AS versions
      FROM (SELECT DISTINCT * FROM players WHERE player_id IS NOT NULL) GROUP BY player_id)
SELECT f.player_id, f.fetches, v.versions, f.min_followers, f.max_followers
FROM f JOIN v ON f.player_id = v.player_id"""


def profile_refetch_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts fetched at least twice and how their follower counts moved."""
    return refetch_changes(TableSource(spark, tables_dir).players())


_REASON_SQL = "CASE " + " ".join(
    f"WHEN {f} IS NULL THEN '{f}'" for f in REQUIRED_PROFILE_FIELDS
) + " END"

PROFILE_FIELD_VALIDATION_SQL = f"""SELECT player_id, username, {_REASON_SQL} AS reason
FROM players WHERE {" OR ".join(f"{f} IS NULL" for f in REQUIRED_PROFILE_FIELDS)}"""


def split_profiles(profiles: DataFrame, clean_dir: str, quarantine_dir: str) -> DataFrame:
    """Write good rows to ``clean_dir`` and bad rows with their reason to
    ``quarantine_dir`` (new Parquet folders); return the bad rows' ids and reasons."""
    valid_profiles(profiles).write.mode("errorifexists").parquet(clean_dir)
    bad = invalid_profiles(profiles)
    bad.write.mode("errorifexists").parquet(quarantine_dir)
    return bad.select("player_id", "username", "reason")


def profile_field_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles breaking a required-field rule, each with the first failing field.

    Writes the clean profiles and the quarantined rows under a fresh folder of
    the shared checkpoint folder, then returns the quarantine as read back.
    """
    out = work_dir(spark, "profile-validation")
    split_profiles(TableSource(spark, tables_dir).players(), f"{out}/clean", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine").select("player_id", "username", "reason")


# --- Merging profile fetches into a keyed table --------------------------------------------


def merge_profiles(batch: DataFrame, table_dir: str, batch_id: int) -> None:
    """Merge a batch of profile fetches into the profiles table at ``table_dir``.

    The table is keyed by ``player_id`` and keeps, per id, the fetch with the
    most followers. Rows with a null id are rejected. Each batch is stored under
    its own id and counts once, so replaying a batch changes nothing;
    ``read_profiles_table`` resolves the current row per id. Because "most followers wins" is associative and commutative, the
    result does not depend on how fetches were split into batches or their order.
    """
    if batch_id < 0:
        raise ValueError("batch_id must be non-negative")
    accepted = dedupe_profile_rows(batch.select(*[f.name for f in schemas.PLAYERS.fields]))
    write_batch_once(accepted, f"{table_dir}/batch={batch_id:09d}")


def read_profiles_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current rows of a profiles table written by ``merge_profiles``."""
    paths = batch_paths(spark, table_dir)
    if not paths:
        return spark.createDataFrame([], schemas.PLAYERS)
    stored = spark.read.schema(schemas.PLAYERS).parquet(*paths)
    return dedupe_profile_rows(stored.select(*[f.name for f in schemas.PLAYERS.fields]))


def compact_profiles_table(spark: SparkSession, table_dir: str, target_dir: str) -> DataFrame:
    """Rewrite a profiles table as one batch (batch 0) under ``target_dir``."""
    current = read_profiles_table(spark, table_dir)
    write_batch_once(current, f"{target_dir}/batch={0:09d}")
    return read_profiles_table(spark, target_dir)


UPSERT_PLAYER_PROFILES_SQL = DEDUPE_PROFILES_SQL


def upsert_player_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the stored profile fetches into a fresh keyed profiles table.

    The players table arrives as one batch (the merge gives the same table for
    any split, see ``merge_profiles``); the table is then read back as its
    current state.
    """
    table_dir = work_dir(spark, "profiles-table")
    merge_profiles(TableSource(spark, tables_dir).players(), table_dir, 0)
    return read_profiles_table(spark, table_dir)
