"""Scheduled runs over lasting tables end equal to a full rebuild. All readings are made up."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from gamepulse.plans import gold, lasting
from gamepulse.plans.model import Model
from gamepulse.sources.lock import RunLock
from gamepulse.sources.table_set import TableSet
from tests.compare import _key, rows_of_spark

T0 = datetime(2024, 3, 1)
LINEAGE = "_ingested_at string, dt date, hour int, _source_file string, _loaded_at timestamp"


class Bronze:
    """Four bronze tables held as DataFrames."""

    def __init__(self, spark, readings, names, metadata=(), reviews=()):
        def table(rows, columns):
            full = [(*row[:-2], row[-2].strftime("%Y-%m-%dT%H:%M:%S+00:00"), row[-1].date(), row[-1].hour, f"f{row[-1]}", row[-1])
                    for row in rows]
            df = spark.createDataFrame(full, f"{columns}, {LINEAGE}")
            return lambda: df

        self.readings = table([(a, n, 1, at, at2) for a, n, at, at2 in readings], "appid bigint, player_count bigint, result bigint")
        self.catalog = table(names, "appid bigint, name string")
        self.metadata = table(metadata, "steam_appid bigint, igdb_id bigint, name string, slug string, first_release_date bigint, "
                              "total_rating double, total_rating_count bigint, genres array<string>, developers array<string>, "
                              "publishers array<string>")
        self.reviews = table(reviews, "appid bigint, review_score bigint, review_score_desc string, total_positive bigint, "
                             "total_negative bigint, total_reviews bigint")

    def model(self, until):
        seen = [t().where(F.col("_loaded_at") < until) for t in (self.readings, self.catalog, self.reviews, self.metadata)]
        return Model(*seen, until)


def made_up(spark):
    at = lambda h, m=5: T0 + timedelta(hours=h, minutes=m)
    readings = [(app, 100 * app + h % 7 * 10, at(h), at(h, 30)) for app in (1, 2, 4) for h in range(0, 200, app)]
    readings += [(3, 7, at(2), at(150))]                                   # a whole app that arrives late
    readings += [(1, 999, at(40, 50), at(120)), (2, 5, at(60, 1), at(121))]  # a late retry that wins, one that loses
    readings += [(1, 1, at(199, 59), at(199, 59))]
    names = [(1, "One", at(0), at(0)), (2, "Two", at(0), at(0)), (3, "Three", at(0), at(0)),
             (2, " ", at(100), at(101)), (4, "Four", at(100), at(101)), (1, "One!", at(130), at(131))]
    reviews = [(1, 8, "Good", 9, 1, 10, at(90), at(91))]
    metadata = [(4, 44, "IV", "iv", 0, 80.0, 3, ["A"], ["D"], [], at(110), at(111))]
    return Bronze(spark, readings, names, metadata, reviews)


def same_as_rebuild(store, model):
    for name in lasting.REPORTED:
        stored, full = store.read(name), getattr(model, name)
        columns = [c for c in full.columns if c != "updated_at"]
        assert sorted(rows_of_spark(stored.select(columns)), key=_key) == sorted(rows_of_spark(full.select(columns)), key=_key), name


def test_runs_of_any_length_equal_a_rebuild(spark, tmp_path):
    bronze = made_up(spark)
    for steps in ([25, 102, 122, 201], [201]):
        store = TableSet(spark, str(tmp_path / f"s{len(steps)}"))
        for hours in steps:
            before = {name: store.read(name).count() if name in store.schemas else 0 for name in lasting.REPORTED}
            run_at = T0 + timedelta(hours=hours)
            report = lasting.scheduled_run(store, bronze, run_at, least_hours=0).collect()
            for row in report:
                assert row.rows_before == before[row.table_name]
                assert row.rows_after == row.rows_before + row.inserted - row.removed == store.read(row.table_name).count()
            if hours > 100:
                same_as_rebuild(TableSet(spark, store.root), bronze.model(run_at))


def test_a_stopped_run_leaves_the_tables_and_can_be_repeated(spark, tmp_path, monkeypatch):
    bronze, last = made_up(spark), T0 + timedelta(hours=201)
    store = TableSet(spark, str(tmp_path / "s"))
    lasting.scheduled_run(store, bronze, T0 + timedelta(hours=120), least_hours=0)
    for stopped in ("update_dimension", "update_activity"):
        with monkeypatch.context() as patched:
            patched.setattr(lasting, stopped, lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                lasting.scheduled_run(store, bronze, last, least_hours=0)
        same_as_rebuild(TableSet(spark, store.root), bronze.model(T0 + timedelta(hours=120)))
    lasting.scheduled_run(store, bronze, last, least_hours=0)
    same_as_rebuild(TableSet(spark, store.root), bronze.model(last))


def test_one_writer_at_a_time(spark, tmp_path):
    root = str(tmp_path / "locked")
    with RunLock(spark, root):
        with pytest.raises(RuntimeError):
            RunLock(spark, root).__enter__()
    with RunLock(spark, root):
        pass
    # A run that died counts until its lease has passed.
    for age, free in ((timedelta(hours=1), False), (timedelta(hours=13), True)):
        dead = RunLock(spark, f"{root}-{free}")
        spark.createDataFrame([("dead", "start", datetime.now() - age)], "run_id string, event string, at timestamp").write.parquet(dead.path)
        assert (dead.holder() is None) == free


def test_first_rows_of_a_table_are_written_without_a_comparison(spark, tmp_path):
    store = TableSet(spark, str(tmp_path / "first"))
    rows = spark.createDataFrame([(1, "2024-01-01"), (2, "2024-01-02")], "k int, d string").select("k", F.to_date("d").alias("measured_date"))
    change = store.update("t", rows, ["k"], [])
    assert (change.inserted, len(change.dates), change.keys.where("change = 'inserted'").count(), store.rows("t")) == (2, 2, 2, 2)
    assert not (tmp_path / "first" / "_changes").exists()
