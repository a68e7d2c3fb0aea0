"""Incremental file loads and the reading stream: reruns, late files, new columns, restarts."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from gamepulse.plans import silver
from gamepulse.streaming.bronze_load import file_stream, ingest_all, read_bronze
from gamepulse.streaming.readings import run_readings_stream
from tests.compare import _key, rows_of_spark

READINGS = "appid bigint, player_count bigint, result bigint, _ingested_at string"


def _land(spark, root, dataset, dt, hour, rows, ddl=READINGS):
    (spark.createDataFrame(rows, ddl).coalesce(1).write.mode("append")
          .parquet(f"{root}/{dataset}/dt={dt}/hour={hour:02d}"))


def test_bronze_load_is_incremental_and_adopts_new_columns(spark, tmp_path):
    landing, bronze, ckpt = str(tmp_path / "landing"), str(tmp_path / "bronze"), str(tmp_path / "ckpt")
    _land(spark, landing, "steam_player_counts", "2025-06-01", 1, [(1, 10, 1, "2025-06-01T00:05:00+00:00")])
    _land(spark, landing, "steam_player_counts", "2025-06-01", 2, [(1, 11, 1, "2025-06-01T01:05:00+00:00"),
                                                                   (1, 11, 1, "2025-06-01T01:05:00+00:00")])
    status = {r.dataset: (r.status, r.row_count) for r in ingest_all(spark, landing, bronze, ckpt).collect()}
    assert status["steam_player_counts"] == ("loaded", 3) and status["steam_app_list"] == ("skipped", None)
    assert read_bronze(spark, bronze, "steam_player_counts").count() == 3

    ingest_all(spark, landing, bronze, ckpt)
    assert read_bronze(spark, bronze, "steam_player_counts").count() == 3

    _land(spark, landing, "igdb_games", "2025-06-18", 5, [(1, 7, "Old")], "steam_appid bigint, igdb_id bigint, name string")
    ingest_all(spark, landing, bronze, ckpt)
    _land(spark, landing, "igdb_games", "2025-06-19", 5, [(1, 7, "New", "text")],
          "steam_appid bigint, igdb_id bigint, name string, summary string")
    _land(spark, landing, "steam_player_counts", "2025-06-01", 3, [(2, 5, 1, "2025-06-01T02:05:00+00:00")])
    ingest_all(spark, landing, bronze, ckpt)
    meta = {r.name: r.summary for r in read_bronze(spark, bronze, "igdb_games").collect()}
    assert meta == {"Old": None, "New": "text"}
    loaded = read_bronze(spark, bronze, "steam_player_counts")
    assert loaded.count() == 4
    row = loaded.where(F.col("appid") == 2).first()
    assert row.hour == 3 and "hour=03" in row._source_file and row._loaded_at is not None


def _bronze_file(spark, path, part, rows):
    ddl = READINGS + ", _source_file string, _loaded_at timestamp"
    spark.createDataFrame(rows, ddl).coalesce(1).write.mode("append").parquet(f"{path}/part={part}")


def test_stream_restart_gives_the_same_result(spark, tmp_path):
    t = datetime(2025, 6, 2)
    # Made-up polls: a retry in a later batch and a late older reading.
    first = [(1, 10, 1, "2025-06-01T00:05:00+00:00", "a", t), (2, 3, 1, "2025-06-01T00:10:00+00:00", "a", t)]
    second = [(1, 12, 1, "2025-06-01T00:40:00+00:00", "b", t), (1, 9, 1, "2025-06-01T00:01:00+00:00", "b", t),
              (2, 4, 42, "2025-06-01T00:50:00+00:00", "b", t)]
    src = str(tmp_path / "src")
    _bronze_file(spark, src, 0, first)
    schema = spark.read.parquet(src).schema
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    run_readings_stream(spark, file_stream(spark, src, schema, 1), out, ckpt)
    _bronze_file(spark, src, 1, second)
    tables = run_readings_stream(spark, file_stream(spark, src, schema, 1), out, ckpt)
    got = sorted(rows_of_spark(tables.hourly.read().select(*silver.HOURLY_READINGS_KEY, "player_count")), key=_key)
    all_rows = spark.read.parquet(src).drop("part")
    expected = sorted(rows_of_spark(silver.hourly_readings(all_rows)
                                    .select(*silver.HOURLY_READINGS_KEY, "player_count")), key=_key)
    assert got == expected
    totals = tables.totals.read().collect()
    assert [(r.apps, r.total_players) for r in totals] == [(2, 15)]


def test_coverage_windows_without_rows_are_zero(spark):
    from gamepulse.streaming.readings import coverage_over, trailing_coverage
    hourly = spark.createDataFrame([(1, datetime(2025, 6, 2, 5)), (2, datetime(2025, 6, 2, 5)),
                                    (1, datetime(2025, 6, 2, 6))], "appid bigint, measured_at_hour timestamp")
    windows = trailing_coverage(hourly)
    got = {r.window_end.hour: (r.hours_loaded, r.games, r.passed)
           for r in coverage_over(spark, windows, datetime(2025, 6, 2, 4), datetime(2025, 6, 2, 8)).collect()}
    assert got == {4: (0, 0, False), 5: (0, 0, False), 6: (1, 2, False), 7: (2, 2, False), 8: (2, 2, False)}


def test_coverage_matches_counting_each_window(spark):
    import random
    from gamepulse.streaming.readings import trailing_coverage

    dice, start = random.Random(5), datetime(2025, 6, 1)
    rows = {(app, dice.choice([0, 3, 24, 25, 48, 49, 50, 73, 120, 121])) for app in range(12) for _ in range(4)}
    hourly = spark.createDataFrame([(app, start + timedelta(hours=h)) for app, h in rows], "appid long, measured_at_hour timestamp")
    expected = {}
    for end in range(1, 146):
        seen = [(app, h) for app, h in rows if end - 24 <= h < end]
        if seen:
            expected[start + timedelta(hours=end)] = len({h for _, h in seen}), len({app for app, _ in seen})
    assert {r["window_end"]: (r["hours_loaded"], r["games"]) for r in trailing_coverage(hourly).collect()} == expected
