"""Sources and sinks: landing folders, stored watchlist, described tables, audits."""

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F
from gamepulse.plans.monitoring import bronze_row_counts
from gamepulse.sources import bronze
from gamepulse.sources.bronze import read_table
from gamepulse.sources.tables import replace_table, save_view
from gamepulse.sources.watchlist_store import read_watchlist, write_watchlist


def test_watchlist_round_trip_keeps_order(spark, tmp_path):
    positions = spark.createDataFrame([(30, 1), (10, 2), (40, 3), (20, 4)], "appid bigint, position bigint")
    path = str(tmp_path / "watchlist")
    write_watchlist(positions, path)
    write_watchlist(positions.where("appid <> 40"), path)
    got = [(r.appid, r.position) for r in read_watchlist(spark, path).orderBy("position").collect()]
    assert got == [(30, 1), (10, 2), (20, 3)]


def test_replaced_table_keeps_descriptions(spark, tmp_path):
    df = spark.createDataFrame([(1, "a")], "appid bigint, name string")
    path = str(tmp_path / "dim")
    replace_table(df, path, "One row per app.", {"name": "Store name."})
    replace_table(df, path, "One row per app.", {"name": "Store name."})
    stored = spark.read.parquet(path)
    assert stored.count() == 1
    assert stored.schema["name"].metadata.get("comment") == "Store name."
    assert spark.read.json(path + "_description").first().description == "One row per app."
    save_view(stored, "dim_view")
    assert spark.table("dim_view").count() == 1


def test_bronze_audit_reports_missing_tables(spark, tmp_path):
    spark.createDataFrame([(1,), (1,), (None,)], "appid bigint").write.parquet(str(tmp_path / "player_readings.parquet"))
    got = {r.table_name: (r.present, r.row_count) for r in bronze_row_counts(spark, str(tmp_path)).collect()}
    assert got == {"steam_player_counts": (True, 3), "steam_app_list": (False, None),
                   "steam_review_summary": (False, None), "igdb_games": (False, None)}


def test_tables_are_scanned_in_small_tasks(spark, tmp_path):
    """Eight files of 3 MB don't end up in one task, however few cores there are."""
    noise = spark.range(8 * 400_000, numPartitions=8).select(F.rand(1).alias("x"))
    noise.write.parquet(str(tmp_path / "noise.parquet"))
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert read_table(spark, str(tmp_path), "noise").rdd.getNumPartitions() >= 3
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_shuffled_rows_are_read_in_small_tasks(spark, tmp_path):
    """Some 30 MB of shuffled rows don't end up in one task, however few cores there are."""
    spark.range(8 * 400_000, numPartitions=8).select(F.rand(1).alias("x")).write.parquet(str(tmp_path / "noise.parquet"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionNum", "1")
    try:
        assert read_table(spark, str(tmp_path), "noise").groupBy("x").count().rdd.getNumPartitions() >= 2
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.minPartitionNum")


def test_large_tables_are_shuffled_into_more_tasks(spark, tmp_path, monkeypatch):
    """Tasks stay small even where the session's own number of shuffle partitions is too low for the table."""
    monkeypatch.setattr(bronze, "SHUFFLE_BYTES", 1 << 20)
    spark.range(8 * 400_000, numPartitions=8).select(F.rand(1).alias("x")).write.parquet(str(tmp_path / "noise.parquet"))
    own = int(spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        assert read_table(spark, str(tmp_path), "noise").groupBy("x").count().rdd.getNumPartitions() > own
    finally:
        spark.conf.unset(bronze.SHUFFLE_TASKS_CONF)
