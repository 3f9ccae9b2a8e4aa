"""Readers and writers: declared schemas, result folders, the export round trip."""

import pytest
from pyspark.sql import functions as F

from rookery import schemas
from rookery.plans import analyses
from rookery.plans.explore import game_moves
from rookery.plans.export import roundtrip, same_rows
from rookery.sources.dataset import write_dataset
from rookery.sources.results import read_result, write_result
from rookery.sources.tables import TableSource, read_matches, read_players


def test_roundtrip_of_odd_tables(spark, odd_tables, tmp_path):
    src = TableSource(spark, odd_tables)
    got = {r.table_name: r for r in roundtrip(spark, src.matches(), src.players(), str(tmp_path)).collect()}
    for name in ("matches", "players"):
        assert got[name].same and got[name].rows_written == got[name].rows_read


def test_same_rows_sees_a_missing_copy(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, v string")
    b = spark.createDataFrame([(1, None), (2, "x")], "k int, v string")
    assert same_rows(a, a) and not same_rows(a, b) and not same_rows(b, a)


def test_result_folder_reads_every_file(spark, tmp_path):
    folder = str(tmp_path / "q5")
    first = spark.createDataFrame([("a", 2)], "id string, inDegree int")
    second = spark.createDataFrame([("b", 3)], "id string, outDegree int")
    write_result(first, folder)
    write_result(second, folder, mode="append")
    both = read_result(spark, folder, "id string, inDegree int, outDegree int").collect()
    assert sorted((r.id, r.inDegree, r.outDegree) for r in both) == [("a", 2, None), ("b", None, 3)]
    with pytest.raises(Exception):
        write_result(first, folder)


def test_unreadable_lines_are_all_null_rows(spark, tmp_path):
    path = tmp_path / "m.json"
    # made-up lines: one good game, one cut-off line
    path.write_text('{"white":{"username":"a","result":"win"},"black":{"username":"b","result":"resigned"},"pgn":"1. e4 1-0"}\n{"white": {"userna\n')
    rows = read_matches(spark, str(path)).collect()
    assert len(rows) == 2
    assert rows[1].white is None and rows[1].pgn is None


def test_parquet_is_read_with_the_declared_schema(spark, tables):
    m = TableSource(spark, tables).matches()
    assert m.schema == schemas.MATCHES
    assert m.where(F.col("white").isNull()).count() >= 0


def test_a_failed_rerun_leaves_the_last_good_result(spark, tmp_path):
    folder = str(tmp_path / "q1")
    good = spark.createDataFrame([("a", 1)], "eco string, count bigint")
    write_result(good, folder, mode="replace")
    failing = good.select(F.raise_error(F.lit("stopped midway")).alias("eco"), "count")
    with pytest.raises(Exception, match="stopped midway"):
        write_result(failing, folder, mode="replace")
    assert read_result(spark, folder, good.schema).collect() == good.collect()
    write_result(good.union(good), folder, mode="replace")
    assert read_result(spark, folder, good.schema).count() == 2
    with pytest.raises(Exception, match="stopped midway"):
        write_result(failing, str(tmp_path / "new"), mode="replace")
    assert read_result(spark, str(tmp_path / "new"), good.schema).count() == 0


def test_a_second_export_replaces_the_first(spark, small_tables, tmp_path):
    src = TableSource(spark, small_tables)
    games, profiles = str(tmp_path / "games"), str(tmp_path / "players")
    write_dataset(src.matches(), src.players(), games, profiles)
    write_dataset(src.matches().limit(7), src.players().limit(3), games, profiles)
    assert (read_matches(spark, games).count(), read_players(spark, profiles).count()) == (7, 3)


def test_single_analyses_write_and_replace_their_result(spark, small_tables, tmp_path):
    for _ in range(2):
        openings = analyses.sicilian_opening_counts(spark, small_tables, str(tmp_path)).collect()
        black = analyses.black_game_ranking(spark, small_tables, str(tmp_path)).count()
        white = analyses.white_game_ranking(spark, small_tables, str(tmp_path)).count()
    assert read_result(spark, f"{tmp_path}/q1", schemas.OPENING_COUNTS).collect() == openings
    both = read_result(spark, f"{tmp_path}/q5", "id string, inDegree int, outDegree int")
    assert (both.where("inDegree is not null").count(), both.where("outDegree is not null").count()) == (black, white)


def test_a_game_text_may_start_with_any_number_of_tags(spark):
    text = '[Note "made up"]\n' * 20_000 + "\n1. e4 e5 2. Nf3 1-0"
    assert spark.createDataFrame([(text,)], "pgn string").select(game_moves(F.col("pgn"))).first()[0] == ["e4", "e5", "Nf3"]
