"""Small exact cases built by the tests, including odd rows."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gamepulse.functions import epoch_to_date, parse_int_id, percent, surrogate_key
from gamepulse.operators.quality import coverage, freshness
from gamepulse.plans import gold, silver

READINGS_DDL = ("appid bigint, player_count bigint, result bigint, _ingested_at string, "
                "_source_file string, _loaded_at timestamp")


def _readings(spark, rows):
    loaded = datetime(2024, 1, 9)
    return spark.createDataFrame([(a, c, r, t, "f1", loaded) for a, c, r, t in rows], READINGS_DDL)


@pytest.fixture(scope="module")
def trend_case(spark):
    rows = [
        (10, 100, 1, "2024-01-07T00:05:00.000001+00:00"),   # replaced by the retry
        (10, 120, 1, "2024-01-07T00:40:00+00:00"),          # wins its hour, no fraction
        (10, 999, 42, "2024-01-07T00:50:00.5+00:00"),       # newer, but invalid
        (10, 0, 1, "2024-01-07T01:05:00+00:00"),            # zero is valid
        (10, 30, 1, "2024-01-07T02:05:00+00:00"),           # growth from zero
        (10, None, 1, "2024-01-07T03:05:00+00:00"),         # dropped
        (10, 120, 1, "2024-01-07T05:05:00+00:00"),          # after a gap; ties the peak
        (10, 120, 1, "2024-01-07T05:05:00+00:00"),          # exact repeat
        (10, 40, 1, "2024-01-08T00:05:00+00:00"),           # windows cross midnight
        (None, 5, 1, "2024-01-07T00:05:00+00:00"),          # NULL app
        (99, 7, 1, "2024-01-07T00:05:00+00:00"),            # not in the catalog
    ]
    readings = silver.hourly_readings(_readings(spark, rows))
    catalog = spark.createDataFrame([(10, "Game", "2024-01-01T00:00:00+00:00", datetime(2024, 1, 1))],
                                    "appid bigint, name string, _ingested_at string, _loaded_at timestamp")
    empty_meta = spark.createDataFrame([], "appid bigint, game_name string, igdb_id bigint, release_date date, "
                                           "igdb_rating double, igdb_rating_count bigint, genres array<string>, "
                                           "developers array<string>, publishers array<string>")
    empty_rev = spark.createDataFrame([], "appid bigint, review_score_desc string, total_reviews bigint, "
                                          "positive_ratio decimal(27,2)")
    dim = gold.game_dimension(silver.current_apps(catalog), empty_meta, empty_rev)
    hourly = gold.hourly_activity(readings, dim)
    return readings, hourly, gold.daily_activity(hourly)


def test_hourly_readings_keep_last_valid_per_hour(trend_case):
    readings = trend_case[0]
    got = {(r.appid, r.measured_at_hour.hour, r.measured_at_hour.day): r.player_count for r in readings.collect()}
    assert got == {(10, 0, 7): 120, (10, 1, 7): 0, (10, 2, 7): 30, (10, 5, 7): 120, (10, 0, 8): 40, (99, 0, 7): 7}


def test_hourly_trends(trend_case):
    rows = trend_case[1].orderBy("measured_at_hour").collect()
    assert [r.day_of_week for r in rows] == [1, 1, 1, 1, 2]
    assert [r.player_count_prev_hour for r in rows] == [None, 120, 0, 30, 120]
    assert [r.player_delta_hour for r in rows] == [None, -120, 30, 90, -80]
    assert [r.player_count_ma_24h for r in rows] == [120.0, 60.0, 50.0, 67.5, 62.0]
    assert [r.player_growth_pct_hour for r in rows] == [None, Decimal("-100.00"), None, Decimal("300.00"),
                                                        Decimal("-66.67")]


def test_daily_summary(trend_case):
    rows = trend_case[2].orderBy("measured_date").collect()
    assert [(r.hours_observed, r.peak_players, r.trough_players, r.avg_players, r.peak_hour_utc) for r in rows] == \
        [(4, 120, 0, 68.0, 0), (1, 40, 40, 40.0, 0)]


def test_current_apps_blank_newest_name_drops_app(spark):
    catalog = spark.createDataFrame([
        (1, "Old", "2024-01-01T00:00:00+00:00"), (1, "  New  ", "2024-01-02T00:00:00+00:00"),
        (2, "Old", "2024-01-01T00:00:00+00:00"), (2, "   ", "2024-01-02T00:00:00+00:00"),
        (3, "\tTabbed", "2024-01-01T00:00:00+00:00"), (None, "x", "2024-01-01T00:00:00+00:00"),
    ], "appid bigint, name string, _ingested_at string").withColumn("_loaded_at", F.current_timestamp())
    got = {r.appid: r.app_name for r in silver.current_apps(catalog).collect()}
    assert got == {1: "New", 3: "\tTabbed"}


def test_dimension_without_metadata_and_with_blank_name(spark):
    apps = spark.createDataFrame([(1, "Store One", None), (2, "Store Two", None)],
                                 "appid bigint, app_name string, catalog_updated_at timestamp")
    meta = spark.createDataFrame([(2, None, 77, None, None, None, None, None, None)],
                                 "appid bigint, game_name string, igdb_id bigint, release_date date, igdb_rating double, "
                                 "igdb_rating_count bigint, genres array<string>, developers array<string>, "
                                 "publishers array<string>")
    rev = spark.createDataFrame([], "appid bigint, review_score_desc string, total_reviews bigint, "
                                    "positive_ratio decimal(27,2)")
    got = {r.appid: r for r in gold.game_dimension(apps, meta, rev).collect()}
    assert got[1].game_name == "Store One" and got[1].has_igdb_match is False and got[1].genres is None
    assert got[2].game_name == "Store Two" and got[2].has_igdb_match is True
    assert got[1].game_key == "c4ca4238a0b923820dcc509a6f75849b"


def test_scalar_functions(spark):
    row = spark.range(1).select(
        surrogate_key(F.lit(10)).alias("key"), epoch_to_date(F.lit(1577836800)).alias("day"),
        epoch_to_date(F.lit(-1)).alias("before_epoch"),
        percent(F.lit(201), F.lit(20000)).alias("p1"), percent(F.lit(0), F.lit(0)).alias("p2"),
        percent(F.lit(1), F.lit(8)).alias("p3"),
        parse_int_id(F.lit(" 30 ")).alias("u1"), parse_int_id(F.lit("")).alias("u2"),
        parse_int_id(F.lit("x")).alias("u3"), parse_int_id(F.lit("1.5")).alias("u4")).first()
    assert row.key == "d3d9446802a44259755d38e6d163e820"
    assert row.day == date(2020, 1, 1) and row.before_epoch == date(1969, 12, 31)
    assert row.p1 == Decimal("1.01") and row.p2 is None and row.p3 == Decimal("12.50")
    assert (row.u1, row.u2, row.u3, row.u4) == (30, None, None, None)


def test_freshness_grades(spark):
    as_of = datetime(2024, 1, 10, 12, 0, 0)
    for hours, expected in [(3, "pass"), (4, "warn"), (13, "error")]:
        df = spark.createDataFrame([(as_of - timedelta(hours=hours),)], "_loaded_at timestamp")
        row = freshness(df, "s", "_loaded_at", 3 * 3600, 12 * 3600, as_of).first()
        assert row.status == expected, (hours, row)
    empty = spark.createDataFrame([], "_loaded_at timestamp")
    assert freshness(empty, "s", "_loaded_at", 1, 2, as_of).first().status == "error"


def test_coverage_gate(spark):
    as_of = datetime(2024, 1, 2, 0, 0, 0)
    for n, passed in [(20, True), (19, False)]:
        rows = [(datetime(2024, 1, 1, h, 0, 0), 1) for h in range(24 - n, 24)]
        df = spark.createDataFrame(rows, "measured_at_hour timestamp, appid bigint")
        row = coverage(df, "measured_at_hour", "appid", as_of).first()
        assert (row.hours_loaded, row.passed) == (n, passed)
