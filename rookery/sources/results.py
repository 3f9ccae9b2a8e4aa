"""Result folders of JSON Lines, as the report job writes and the chart job reads.

A replaced result keeps its folder: each replacing write goes to a new version
below it, and readers take the newest version that was written to its end. A
run that fails midway so leaves the last good result in place, and nothing is
deleted.
"""

from __future__ import annotations

import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from rookery.sources.workspace import checkpoint_root, is_complete, list_dirs


def versions(spark: SparkSession, folder: str) -> list[str]:
    """The complete versions of a folder, oldest first."""
    found = [f"{folder}/{name}" for name in list_dirs(spark, folder) if name.startswith("version=")]
    return [path for path in found if is_complete(spark, path)]


def write_target(spark: SparkSession, folder: str, mode: str) -> tuple[str, str]:
    """Where a write of a mode goes, and Spark's own mode for it.

    'replace' starts a new version, 'append' adds to the current one, and other
    modes write to the folder itself.
    """
    if mode == "replace":
        return f"{folder}/version={time.time_ns():020d}", "errorifexists"
    current = versions(spark, folder) if mode == "append" else []
    return (current[-1] if current else folder), mode


def write_result(df: DataFrame, folder: str, mode: str = "errorifexists", single_file: bool = True) -> None:
    """Write a result as JSON Lines.

    ``single_file`` collapses the final stage to one task so the file keeps the
    DataFrame's sort order; use it for sorted reports. Large unsorted results
    should pass ``single_file=False`` and keep the write parallel. ``mode`` is
    'errorifexists' (a new folder), 'replace' or 'append' (add files to the
    current result).
    """
    path, mode = write_target(df.sparkSession, folder, mode)
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).json(path)


def read_result(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Read every JSON file of a result folder's current version, with a schema.

    A folder whose versions all failed midway reads as empty.
    """
    complete = versions(spark, folder)
    if not complete and any(name.startswith("version=") for name in list_dirs(spark, folder)):
        return spark.createDataFrame([], schema)
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .json((complete or [folder])[-1])
    )


def publish(df: DataFrame, name: str, results_dir: str | None = None, mode: str = "replace", single_file: bool = True) -> DataFrame:
    """Compute a result once, write it to the result folder ``name`` and return it.

    Results lie under ``results_dir``, by default ``rookery-results`` in the
    session's checkpoint folder, where the next run replaces them.
    """
    root = checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        result = cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
    write_result(result, f"{results_dir or root + '/rookery-results'}/{name}", mode, single_file)
    return result
