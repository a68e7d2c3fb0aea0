"""Histories and lookups by time, worked out by hand. All rows are made up."""

from datetime import date, datetime, timedelta

from gamepulse.plans import timelines

T0 = datetime(2024, 1, 1)


def test_names_open_a_version_only_when_they_change(spark):
    names = ["Old", " Old ", "old", None, " ", "New"]
    rows = [(1, n, f"2024-01-0{d}T00:00:00+00:00", T0 + timedelta(days=d), f"f{d}") for d, n in enumerate(names, 1)]
    rows.append((1, "Zwei", "2024-01-06T00:00:00+00:00", T0 + timedelta(days=6), "f6"))
    catalog = spark.createDataFrame(rows, "appid bigint, name string, _ingested_at string, _loaded_at timestamp, _source_file string")
    found = timelines.catalog_name_history(catalog).orderBy("version").collect()
    assert [(r.version, r.name, r.valid_from.day, r.valid_to and r.valid_to.day, r.source_file) for r in found] == \
        [(1, "Old", 1, 3, "f1"), (2, "old", 3, 4, "f3"), (3, None, 4, 6, "f4"), (4, "Zwei", 6, None, "f6")]


def test_weeks_around_a_change_leave_out_its_day(spark):
    daily = spark.createDataFrame([(1, date(2024, 1, d), 10.0 * d) for d in (1, 2, 3, 9, 10, 11, 17, 18)],
                                  "appid bigint, measured_date date, avg_players double")
    changes = spark.createDataFrame([(1, datetime(2024, 1, 10, 12), "Good", None), (1, datetime(2024, 1, 3), None, "Good"),
                                     (2, datetime(2024, 1, 3), "a", "b")],
                                    "appid bigint, changed_at timestamp, old_label string, new_label string")
    found = {(r.appid, r.changed_at.day): tuple(r)[4:] for r in timelines.label_change_impact(changes, daily).collect()}
    assert found == {(1, 10): (2, 2, 60.0, 140.0, 80.0 * 100 / 60), (1, 3): (2, 2, 15.0, 95.0, 80.0 * 100 / 15), (2, 3): (0, 0, None, None, None)}


def test_hours_count_under_the_label_of_their_time(spark):
    hourly = spark.createDataFrame([(1, T0 + timedelta(hours=h), T0.date(), 10) for h in range(4)] + [(2, T0, T0.date(), 60)],
                                   "appid bigint, measured_at_hour timestamp, measured_date date, player_count bigint")
    versions = spark.createDataFrame([(1, "Good", T0 + timedelta(hours=1), T0 + timedelta(hours=2)), (1, None, T0 + timedelta(hours=2), None)],
                                     "appid bigint, review_score_desc string, valid_from timestamp, valid_to timestamp")
    found = {r.label: tuple(r)[2:] for r in timelines.players_by_reputation(hourly, versions).collect()}
    assert found == {"Good": (1, 1, 10, 0.1), "(none)": (2, 4, 90, 0.9)}


def test_shares_compare_whole_weeks(spark):
    days = [("a", date(2024, 1, d), 10.0) for d in range(1, 22)] + [("b", date(2024, 1, d), 30.0) for d in range(8, 15)]
    daily = spark.createDataFrame(days, "game_key string, measured_date date, avg_players double")
    games = spark.createDataFrame([("a", ["X", "X", None]), ("b", None)], "game_key string, genres array<string>")
    found = {(r.week_start.day, r.genre): (r.share, r.share_change) for r in timelines.genre_weekly_share(daily, games).collect()}
    assert found == {(1, "X"): (1.0, None), (8, "X"): (0.25, -0.75), (8, "(none)"): (0.75, 0.75), (15, "X"): (1.0, 0.75)}


def test_a_delay_of_exactly_a_day_is_not_late(spark):
    rows = [("2024-01-01T00:00:00+00:00", T0 + timedelta(hours=h)) for h in (24, 25, 49)]
    table = spark.createDataFrame(rows, "_ingested_at string, _loaded_at timestamp")
    found = {r.load_date.day: tuple(r)[2:] for r in timelines.late_load_health({"t": table}).collect()}
    assert found == {2: (2, 1, 0, 0.5, 0.0), 3: (1, 1, 1, 1.0, 1.0)}
