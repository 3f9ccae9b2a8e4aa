"""Row normalisation for comparing Spark results with DuckDB or hand-worked rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import Row

TABLES = ("matches", "players", "responses", "titles")


def norm(value):
    if isinstance(value, Row):
        return tuple(sorted((k, norm(v)) for k, v in value.asDict().items()))
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if hasattr(value, "__int__") and not isinstance(value, (bool, int, str)):
        return int(value)
    return value


def norm_rows(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.sql(sql).fetchall()


def assert_same_rows(spark_rows, expected_rows):
    got, want = norm_rows(spark_rows), norm_rows(expected_rows)
    if got != want:
        missing = list((want - got).elements())[:5]
        extra = list((got - want).elements())[:5]
        raise AssertionError(
            f"rows differ: {sum(got.values())} got, {sum(want.values())} expected\n"
            f"missing: {missing}\nunexpected: {extra}"
        )
