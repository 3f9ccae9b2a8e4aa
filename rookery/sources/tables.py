"""Input tables, always read with their declared schemas.

A table is addressed by a folder and a name. Parquet (``{name}.parquet``, a file
or a folder of part files) and JSON Lines (``{name}.json`` or ``{name}.jsonl``)
are both accepted; JSON is what the crawl's export writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rookery import schemas
from rookery.sources.results import versions
from rookery.sources.workspace import path_exists, path_is_directory


#: New files that a stream reads at a time, in parallel.
FILES_PER_BATCH = 1000


def read_table(spark: SparkSession, path: str, schema, fmt: str | None = None) -> DataFrame:
    """Read one table with a declared schema.

    ``fmt`` is 'parquet' or 'json'; by default it follows the file extension.
    JSON is read PERMISSIVE without a corrupt-record column, so an unreadable
    line becomes an all-null row. Of a replaced export, the current version is read.
    """
    fmt = fmt or ("parquet" if path.rstrip("/").endswith(".parquet") else "json")
    reader = spark.read.schema(schema)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json((versions(spark, path) or [path])[-1])
    return reader.parquet(path)


def read_matches(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Games file: white and black (username, result), eco, pgn."""
    return read_table(spark, path, schemas.MATCHES, fmt)


def read_players(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Profiles file. In JSON, ``joined`` is whole epoch seconds."""
    fmt = fmt or ("parquet" if path.rstrip("/").endswith(".parquet") else "json")
    if fmt == "json":
        from pyspark.sql import functions as F

        raw = read_table(spark, path, schemas.PLAYERS_ON_DISK, "json")
        return raw.withColumn("joined", F.timestamp_seconds("joined"))
    return read_table(spark, path, schemas.PLAYERS, fmt)


def stream_table(spark: SparkSession, path: str, schema, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Read a Parquet table as a file stream: each new file is new input.

    A folder is watched as it is; a single file is watched through its parent
    folder, filtered to that file name.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if path_is_directory(spark, path):
        return reader.parquet(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(parent or "/")


class TableSource:
    """The tables of one folder: ``matches``, ``players``, ``responses``, ``titles``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        for ext in (".parquet", ".json", ".jsonl"):
            candidate = f"{self.folder}/{name}{ext}"
            if path_exists(self.spark, candidate):
                return candidate
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name == "players":
            return read_players(self.spark, self.path(name))
        return read_table(self.spark, self.path(name), schemas.TABLES[name])

    def matches(self) -> DataFrame:
        return self.table("matches")

    def players(self) -> DataFrame:
        return self.table("players")

    def responses(self) -> DataFrame:
        return self.table("responses")

    def titles(self) -> DataFrame:
        return self.table("titles")

    def stream(self, name: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
        return stream_table(self.spark, self.path(name), schemas.TABLES[name], max_files_per_trigger)
