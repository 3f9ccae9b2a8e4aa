"""The keyed profiles table: any split and order of batches gives one result."""

from pyspark.sql import functions as F

from rookery.operators.profiles import dedupe_profiles, invalid_profiles
from rookery.plans.profiles import merge_profiles, read_profiles_table, split_profiles
from rookery.sources.tables import TableSource
from tests.compare import assert_same_rows


def players(spark, folder):
    return TableSource(spark, folder).players()


def test_batches_in_any_split_and_order(spark, odd_tables, tmp_path):
    p = players(spark, odd_tables)
    want = dedupe_profiles(p).collect()
    part = F.pmod(F.xxhash64(*p.columns), F.lit(3))
    batches = [p.where(part == i) for i in range(3)]
    for name, order in (("forward", [0, 1, 2]), ("backward", [2, 1, 0])):
        table = str(tmp_path / name)
        for batch_id, i in enumerate(order):
            merge_profiles(batches[i], table, batch_id)
        assert_same_rows(read_profiles_table(spark, table).collect(), want)


def test_replaying_a_batch_changes_nothing(spark, odd_tables, tmp_path):
    p = players(spark, odd_tables)
    table = str(tmp_path / "t")
    merge_profiles(p, table, 0)
    before = read_profiles_table(spark, table).collect()
    merge_profiles(p, table, 0)
    merge_profiles(p, table, 1)
    assert_same_rows(read_profiles_table(spark, table).collect(), before)


def test_null_ids_are_rejected(spark, odd_tables, tmp_path):
    table = str(tmp_path / "t")
    merge_profiles(players(spark, odd_tables), table, 0)
    assert read_profiles_table(spark, table).where(F.col("player_id").isNull()).count() == 0


def test_empty_table_reads_empty(spark, tmp_path):
    assert read_profiles_table(spark, str(tmp_path / "none")).count() == 0


def test_validation_splits_every_row_once(spark, odd_tables, tmp_path):
    p = players(spark, odd_tables)
    bad = split_profiles(p, str(tmp_path / "clean"), str(tmp_path / "quarantine"))
    clean = spark.read.parquet(str(tmp_path / "clean"))
    assert clean.count() + bad.count() == p.count()
    assert invalid_profiles(clean).count() == 0
    all_null = [r for r in bad.collect() if r.player_id is None and r.username is None]
    assert all(r.reason == "player_id" for r in all_null)
