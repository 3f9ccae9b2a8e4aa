"""Thinking times and missing opening names over hand-worked games."""

import pytest
from pyspark.sql import functions as F

from rookery.plans.moves import (
    MISSING_OPENINGS_SQL, THINKING_TIME_SQL, line_digest, longest_shared, missing_openings, move_clocks, name_by_moves, thinking_time, time_per_move,
)
from tests.compare import assert_same_rows, duckdb_rows

MATCHES = "eco string, pgn string"


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
@pytest.mark.parametrize("job, sql", [(thinking_time, THINKING_TIME_SQL), (missing_openings, MISSING_OPENINGS_SQL)], ids=["thinking_time", "missing_openings"])
def test_job_matches_reference_sql(spark, folder, job, sql, request):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path).collect(), duckdb_rows(path, sql))


def test_the_last_clock_before_the_next_move_counts(spark):
    texts = [
        "{[%clk 0:09:00]} 1. e4 {[%clk 0:01:00] or [%clk 0:00:59.5] { so} {well} 1... e5 2. Nf3 {a}{[%clk 1:00:01]}{b} Nc6 {[%clk 0:00:07]} 1-0 {[%clk 0:00:05]}",
        "e4 {[%clk 0:01:00]",  # the comment never ends
        "",
        None,
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, pgn string")
    found = {r.i: r.clocks for r in rows.select("i", move_clocks(F.col("pgn")).alias("clocks")).collect()}
    assert found == {0: [59.5, None, 3601.0, 5.0], 1: [None] * 3, 2: [], 3: None}


def test_times_add_the_increment_and_need_both_clocks(spark):
    clocks = lambda *left: " ".join(f"m{i} {{[%clk 0:00:{s}]}}" if s else f"m{i}" for i, s in enumerate(left))
    games = [
        (None, '[TimeControl "60+2"]\n[TimeControl "9"]\n\n' + clocks(50, 50, 45, 52, None, 40)),
        (None, '[TimeControl "60+2"]\n\n' + clocks(50, 50, 41)),
        (None, "\n" + clocks(50, None, 55)),
    ]
    rows = {tuple(r) for r in time_per_move(spark.createDataFrame(games, MATCHES)).collect()}
    assert rows == {("60+2", "white", 2, 2, 9.0, 11.0), ("60+2", "black", 2, 1, 0.0, 0.0), ("60+2", "black", 3, 1, 14.0, 14.0), (None, "white", 2, 1, -5.0, -5.0)}


def test_names_come_from_the_longest_shared_start(spark):
    long = [f"m{i}" for i in range(40)]
    line = lambda n, *more: " ".join([*long[:n], *more])
    games = [("x/B-1", line(1)), ("x/B-1", line(1)), ("x/A-1", line(20, "a")), ("x/C-", line(20, "c")), ("x/D-", line(40))]
    games += [(None, line(20, "z")), (None, line(20, "z")), ("x/1", line(40)), (None, line(1, "q")), (None, "other"), (None, "1-0"), (None, None)]
    found = {tuple(r) for r in name_by_moves(spark.createDataFrame(games, MATCHES)).collect()}
    assert found == {(line(20, "z"), 2, 20, "A-"), (line(40), 1, 40, "D-"), (line(1, "q"), 1, 1, "B-"), ("other", 1, 0, None)}
    assert name_by_moves(spark.createDataFrame([], MATCHES)).count() == 0


def test_equal_lines_are_compared_once_whatever_their_names(spark):
    rows = [("a", "e4 e5 Nf3", 3), ("b", "d4", 1), ("c", "c4 c5", 2)]
    asked = spark.createDataFrame(rows, "id string, line string, length int")
    known = spark.createDataFrame([("x", "e4 e5 Bc4", 3), ("y", "e4 c5", 2), ("z", "c4 c5 g3", 3)], asked.schema)
    found = {r.id: (r.ply, r.start) for r in longest_shared(asked, known).collect()}
    same = spark.createDataFrame([("e4 e5",), ("c4 c5",)], "line string").select("line", line_digest(F.col("line")).alias("d")).collect()
    digest = {r.line: r.d for r in same}
    assert found == {"a": (2, digest["e4 e5"]), "c": (2, digest["c4 c5"])}
