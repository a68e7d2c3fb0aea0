"""Type 2 history over a hand-worked sequence of runs."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gamepulse.operators.history import snapshot
from gamepulse.sources.tables import VersionedTable

DDL = ("appid bigint, review_score int, review_score_desc string, total_positive bigint, "
       "total_negative bigint, total_reviews bigint")
TRACKED = ["review_score", "review_score_desc", "total_reviews"]


def test_history_runs(spark, tmp_path):
    runs = {
        datetime(2024, 1, 1): [(10, 5, "Mixed", 50, 50, 100), (30, 8, "Positive", 90, 10, 100)],
        datetime(2024, 1, 2): [(10, 5, "Mixed", 51, 50, 100), (30, 8, "Positive", 90, 10, 100)],
        datetime(2024, 1, 3): [(10, 6, "Mostly Positive", 70, 30, 100)],
        datetime(2024, 1, 4): [(10, None, "Mostly Positive", 70, 30, 100), (30, 8, "Positive", 90, 10, 100)],
        datetime(2024, 1, 5): [(10, None, "Mostly Positive", 70, 30, 100), (30, 8, "Positive", 90, 10, 100)],
    }
    table = VersionedTable(spark, str(tmp_path / "history"))
    for at, rows in runs.items():
        table.write(snapshot(table.current(), spark.createDataFrame(rows, DDL), "appid", TRACKED, at), at)
    versions = table.current().orderBy("appid", "valid_from").collect()
    assert len(versions) == 5
    assert sum(1 for v in versions if v.valid_to is None) == 2
    app10 = [(v.valid_from.day, v.valid_to.day if v.valid_to else None, v.total_positive)
             for v in versions if v.appid == 10]
    assert app10 == [(1, 3, 50), (3, 4, 70), (4, None, 70)]
    app30 = [(v.valid_from.day, v.valid_to.day if v.valid_to else None) for v in versions if v.appid == 30]
    assert app30 == [(1, 3), (4, None)]
    assert len({v.scd_id for v in versions}) == 5
    with pytest.raises(ValueError):
        table.write(table.current(), datetime(2024, 1, 2))


def test_repeated_run_replaces_its_first_try(spark, tmp_path):
    """A run repeated with changed input leaves one version per app and start."""
    table = VersionedTable(spark, str(tmp_path / "repeated"))
    for day, score in [(1, 1), (2, 2), (2, 3)]:
        at = datetime(2024, 2, day)
        cur = spark.createDataFrame([(1, score, "x", 1, 1, 2)], DDL)
        table.write(snapshot(table.before(at), cur, "appid", TRACKED, at), at)
    rows = table.current().orderBy("valid_from").collect()
    assert [(r.valid_from.day, r.review_score, r.valid_to is None) for r in rows] == [(1, 1, False), (2, 3, True)]


def test_versions_never_overlap(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "h2"))
    for day, score in [(1, 1), (2, 2), (3, 2), (4, 3)]:
        at = datetime(2024, 2, day)
        cur = spark.createDataFrame([(1, score, "x", 1, 1, 2)], DDL)
        table.write(snapshot(table.current(), cur, "appid", TRACKED, at), at)
    rows = table.current().orderBy("valid_from").collect()
    for a, b in zip(rows, rows[1:]):
        assert a.valid_to == b.valid_from
    assert table.current().where(F.col("valid_to").isNull()).count() == 1


def test_a_run_joins_the_history_once(spark):
    """Kept, closed and new versions come from one pass over the open versions."""
    rows = spark.createDataFrame([(1, "Good"), (2, "Bad")], "appid bigint, label string")
    first = snapshot(None, rows, "appid", ["label"], datetime(2024, 1, 1))
    changed = spark.createDataFrame([(1, "Good"), (3, "New")], "appid bigint, label string")
    second = snapshot(first, changed, "appid", ["label"], datetime(2024, 1, 2))
    assert second._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1
    assert {(r.appid, r.valid_from.day, r.valid_to and r.valid_to.day) for r in second.collect()} == {(1, 1, None), (2, 1, 2), (3, 2, None)}
