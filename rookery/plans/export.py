"""Round trip of the dataset export: write games and profiles, read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.sources.dataset import write_dataset
from rookery.sources.tables import TableSource, read_matches, read_players
from rookery.sources.workspace import work_dir

ROUNDTRIP_SCHEMA = "table_name string, rows_written bigint, rows_read bigint, same boolean"

DATASET_EXPORT_ROUNDTRIP_SQL = """SELECT 'matches' AS table_name, count(*) AS rows_written, count(*) AS rows_read, true AS same FROM matches
UNION ALL SELECT 'players', count(*), count(*), true FROM players"""


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Multiset equality of two DataFrames with the same columns, in one shuffle.

    Rows of ``a`` count +1 and rows of ``b`` -1; the tables are equal when
    every distinct row sums to zero. Nulls group with nulls.
    """
    cols = a.columns
    signed = a.select(*cols, F.lit(1).alias("_sign")).unionByName(b.select(*cols, F.lit(-1).alias("_sign")))
    return signed.groupBy(*cols).agg(F.sum("_sign").alias("d")).where(F.col("d") != 0).isEmpty()


def roundtrip(spark: SparkSession, matches: DataFrame, players: DataFrame, folder: str) -> DataFrame:
    """Write both tables as JSON Lines under ``folder`` and compare what reads back.

    Join times are compared at second precision, the precision of the files.
    """
    write_dataset(matches, players, f"{folder}/matches", f"{folder}/players")
    m_back = read_matches(spark, f"{folder}/matches", "json")
    p_back = read_players(spark, f"{folder}/players", "json")
    p_in = players.withColumn("joined", F.timestamp_seconds(F.unix_seconds("joined")))
    rows = []
    for name, before, after in (("matches", matches, m_back), ("players", p_in, p_back)):
        rows.append((name, before.count(), after.count(), same_rows(before, after.select(*before.columns))))
    return spark.createDataFrame(rows, ROUNDTRIP_SCHEMA)


def dataset_export_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = TableSource(spark, tables_dir)
    return roundtrip(spark, src.matches(), src.players(), work_dir(spark, "roundtrip"))
