"""Shared working folders for jobs that write files.

Jobs that write results, checkpoints or streaming state put them under the
folder the cluster names in ``spark.checkpoint.dir`` (or the SparkContext's
checkpoint directory), which every executor can reach. A machine-local
temporary folder would be lost with its executor.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


_fallback_root: str | None = None


def use_fallback_root(path: str) -> None:
    """Name a folder for sessions that set no checkpoint folder of their own.

    Meant for single-machine runs and tests; a cluster names its shared
    folder in ``spark.checkpoint.dir``, which always takes precedence, and
    never falls back to this one.
    """
    global _fallback_root
    _fallback_root = path


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises when none is set."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        one_machine = master == "local" or master.startswith("local[")
        root = spark.conf.get("spark.checkpoint.dir", None) or (_fallback_root if one_machine else None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "iterative and writing jobs keep their state there"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/rookery-{name}-{uuid.uuid4().hex[:12]}"


def path_is_directory(spark: SparkSession, path: str) -> bool:
    """Whether a path on any Hadoop file system is a directory."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of a folder (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to a folder reached its end, as its success marker says.

    Where the session writes no markers, every folder counts as complete.
    """
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return not conf.getBoolean("mapreduce.fileoutputcommitter.marksuccessfuljobs", True) or path_exists(spark, f"{path}/_SUCCESS")


def write_batch_once(df, folder: str) -> bool:
    """Write a batch as Parquet unless a committed write of it is there.

    Each attempt has a folder of its own, and readers take the last complete one
    (``batch_paths``). A batch replayed after a crash so replaces its earlier
    attempt, and nothing is deleted. Returns whether rows were written.
    """
    spark = df.sparkSession
    attempts = list_dirs(spark, folder)
    if attempts and path_exists(spark, f"{folder}/{attempts[-1]}/_SUCCESS"):
        return False
    df.write.parquet(f"{folder}/attempt={time.time_ns():020d}")
    return True


def batch_paths(spark: SparkSession, path: str) -> list[str]:
    """The last complete attempt of every batch folder under ``path``."""
    out = []
    for batch in list_dirs(spark, path):
        attempts = (f"{path}/{batch}/{name}" for name in reversed(list_dirs(spark, f"{path}/{batch}")))
        out += next(([a] for a in attempts if is_complete(spark, a)), [])
    return out
