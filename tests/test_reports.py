"""Reports worked out by hand on a few rows."""

from datetime import date

from gamepulse.plans import reports


def _daily(spark, rows):
    return spark.createDataFrame([(a, date(2024, 1, d), p) for a, d, p in rows], "appid bigint, measured_date date, avg_players double")


def test_share_of_the_day(spark):
    found = reports.daily_player_share(_daily(spark, [(1, 1, 30.0), (2, 1, 10.0), (1, 2, 0.0)])).collect()
    assert {(r.appid, r.measured_date.day): r.share for r in found} == {(1, 1): 0.75, (2, 1): 0.25, (1, 2): None}


def test_momentum_compares_whole_weeks_only(spark):
    """Days from Sunday 7 to Monday 22 January 2024: only the weeks of the 8th and 15th are whole."""
    days = [("k", date(2024, 1, d), 100 if d < 15 else 150) for d in range(7, 23)]
    daily = spark.createDataFrame(days, "game_key string, measured_date date, peak_players bigint")
    dimension = spark.createDataFrame([("k", ["P"])], "game_key string, publishers array<string>")
    found = reports.publisher_weekly_momentum(daily, dimension).orderBy("week_start").collect()
    assert [(r.week_start.day, r.peak_sum, r.change_pct and float(r.change_pct)) for r in found] == \
        [(1, 100, None), (8, 700, None), (15, 1050, 50.0), (22, 150, None)]


def test_young_cohorts_have_no_retention_yet(spark):
    rows = [(1, 1, 1.0), (1, 9, 1.0), (2, 2, 1.0), (3, 8, 1.0), (3, 9, 1.0)]
    found = {r.cohort_week.day: r for r in reports.game_retention_cohorts(_daily(spark, rows)).collect()}
    assert (found[1].games, found[1].active_after_1d, found[1].active_after_7d, found[1].active_after_14d) == (2, 1, 1, None)
    assert (found[8].games, found[8].active_after_1d, found[8].active_after_7d) == (1, 1, None)
