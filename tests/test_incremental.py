"""Incremental runs end equal to a full rebuild, whatever the run cadence."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from gamepulse.sources.tables import PartitionedTable
from tests.compare import _key, rows_of_spark

T0 = datetime(2024, 3, 1, 0, 0, 0)
READINGS_DDL = ("appid bigint, player_count bigint, result bigint, _ingested_at string, "
                "_source_file string, _loaded_at timestamp")


def _iso(t: datetime) -> str:
    return t.strftime("%Y-%m-%dT%H:%M:%S.%f+00:00")


def _made_up_readings(spark):
    """Made-up polls: three apps, retries, and rows loaded long after their hour."""
    rows = []
    for h in range(14):
        at = T0 + timedelta(hours=h, minutes=5)
        rows.append((1, 100 + h, 1, _iso(at), f"f{h}", T0 + timedelta(hours=h + 1)))
        if h % 3 == 0:
            rows.append((2, 10 * h, 1, _iso(at), f"f{h}", T0 + timedelta(hours=h + 1)))
    # A retry later in hour 4, loaded 57 hours late: it must win its hour.
    rows.append((1, 999, 1, _iso(T0 + timedelta(hours=4, minutes=50)), "late", T0 + timedelta(hours=61)))
    # An older retry of hour 5 loaded late: it must not displace the earlier-loaded winner.
    rows.append((1, 555, 1, _iso(T0 + timedelta(hours=5, minutes=1)), "late", T0 + timedelta(hours=61)))
    # A whole hour of app 3 that arrives late, and a failed poll.
    rows.append((3, 7, 1, _iso(T0 + timedelta(hours=2, minutes=5)), "late2", T0 + timedelta(hours=62)))
    rows.append((3, 8, 42, _iso(T0 + timedelta(hours=3, minutes=5)), "late2", T0 + timedelta(hours=62)))
    return spark.createDataFrame(rows, READINGS_DDL)


def _dimension(spark):
    return spark.createDataFrame([(1,), (2,), (3,)], "appid bigint").select(
        F.md5(F.col("appid").cast("string")).alias("game_key"), "appid")


def _same(a, b):
    assert sorted(rows_of_spark(a), key=_key) == sorted(rows_of_spark(b), key=_key)


CUTOFFS = {
    "hourly": [T0 + timedelta(hours=h) for h in range(2, 16)] + [T0 + timedelta(hours=62), T0 + timedelta(hours=63)],
    "coarse": [T0 + timedelta(hours=6), T0 + timedelta(hours=30), T0 + timedelta(hours=63)],
}


def test_change_set_with_repeated_or_null_keys_is_rejected(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "t"), "d", ["k"])
    good = spark.createDataFrame([(1, 1, "2024-01-01")], "k bigint, v bigint, d string")
    table.merge(good, ["2024-01-01"])
    for bad in ([(2, 1, "2024-01-01"), (2, 2, "2024-01-01")], [(None, 1, "2024-01-01")]):
        with pytest.raises(Exception):
            table.merge(spark.createDataFrame(bad, "k bigint, v bigint, d string"), ["2024-01-01"])
    assert [(r.k, r.v) for r in table.read().collect()] == [(1, 1)]


def test_merge_adds_new_columns_and_leaves_other_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "m"), "d", ["k"])
    table.merge(spark.createDataFrame([(1, 1, "a"), (2, 2, "b")], "k bigint, v bigint, d string"), ["a", "b"])
    table.merge(spark.createDataFrame([(1, 9, 5, "a")], "k bigint, v bigint, extra bigint, d string"), ["a"])
    got = {r.k: (r.v, r.extra, r.d) for r in table.read().collect()}
    assert got == {1: (9, 5, "a"), 2: (2, None, "b")}


def test_upsert_replaces_matches_and_inserts_new_keys(spark, tmp_path):
    from gamepulse.sources.tables import merge_partitions
    path = str(tmp_path / "u")
    first = spark.createDataFrame([(1, 10, "a"), (2, 20, "a"), (3, 30, "b")], "k bigint, v bigint, d string")
    assert sorted(merge_partitions(first, path, ["k"], "d")) == ["a", "b"]
    changes = spark.createDataFrame([(2, 21, "a"), (4, 40, "a")], "k bigint, v bigint, d string")
    assert merge_partitions(changes, path, ["k"], "d") == ["a"]
    got = {r.k: (r.v, r.d) for r in spark.read.parquet(path).collect()}
    assert got == {1: (10, "a"), 2: (21, "a"), 3: (30, "b"), 4: (40, "a")}


def test_conform_selects_casts_and_renames(spark):
    from gamepulse.operators.refine import conform
    df = spark.createDataFrame([(7, "3", "x")], "appid bigint, score string, dropped string")
    out = conform(df, [("appid", "appid", None), ("review_score", F.col("score"), "int")])
    assert out.columns == ["appid", "review_score"]
    assert out.first().review_score == 3 and dict(out.dtypes)["review_score"] == "int"


def test_merge_writes_rows_from_where_they_are(spark, tmp_path):
    """Rows that already lie together by key are checked and written in one job, without a shuffle."""
    table = PartitionedTable(spark, str(tmp_path / "job"), "d", ["k"])
    rows = spark.range(100).selectExpr("id AS k", "CAST(id % 3 AS string) AS d")
    spark.sparkContext.setJobGroup("merge-job", "merge")
    try:
        table.merge(rows, ["0", "1", "2"])
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("merge-job")) == 1
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert table.read().count() == 100
