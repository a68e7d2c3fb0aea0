"""Merging small files keeps every row once, whatever happens between runs."""

from collections import Counter
from datetime import date, datetime

import pytest

from gamepulse.sources.compaction import CompactedTable

SCHEMA = "appid long, name string, dt date"
DAYS = [date(2025, 6, 1), date(2025, 6, 2), date(2025, 6, 3)]


def append(spark, path, rows, schema=SCHEMA):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").partitionBy("dt").parquet(path)


def held(table):
    return Counter(tuple(sorted(row.asDict().items(), key=lambda x: x[0])) for row in table.read().collect())


@pytest.fixture
def table(spark, tmp_path):
    source = f"{tmp_path}/bronze table"
    for load in range(5):
        append(spark, source, [(k, None if k == 1 else f"game {load % 2}", DAYS[0]) for k in range(3)])
    append(spark, source, [(None, "only file", DAYS[1])])
    return CompactedTable(spark, source, f"{tmp_path}/merged files")


def test_rows_stay_and_files_merge(spark, table):
    before = held(table)
    assert sum(before.values()) == 16
    report = sorted(map(tuple, table.compact(datetime(2025, 7, 1), max_rows=4).collect()))
    assert report == [(DAYS[0], 15, 5, 4), (DAYS[1], 1, 1, 1)]
    assert held(table) == before
    sizes = table._rows().groupBy("dt", "_file_path").count().collect()
    assert sorted((row["dt"], row["count"]) for row in sizes) == [(DAYS[0], 3), *[(DAYS[0], 4)] * 3, (DAYS[1], 1)]


def test_second_run_rewrites_nothing(spark, table):
    table.compact(datetime(2025, 7, 1), max_rows=4).collect()
    version = table.versions.last_run()
    report = sorted(map(tuple, table.compact(datetime(2025, 7, 2), max_rows=4).collect()))
    assert report == [(DAYS[0], 15, 4, 4), (DAYS[1], 1, 1, 1)]
    assert CompactedTable(spark, table.source, table.root).versions.last_run() == version


def test_later_loads_and_new_columns_join(spark, table):
    table.compact(datetime(2025, 7, 1)).collect()
    append(spark, table.source, [(9, "late", DAYS[0], "new"), (9, "late", DAYS[2], None)], "appid long, name string, dt date, summary string")
    before = held(table)
    assert sum(before.values()) == 18
    report = sorted(map(tuple, table.compact(datetime(2025, 7, 2)).collect()))
    assert report == [(DAYS[0], 16, 2, 1), (DAYS[1], 1, 1, 1), (DAYS[2], 1, 1, 1)]
    assert held(table) == before


def test_stopped_run_can_be_repeated(spark, table, monkeypatch):
    before = held(table)
    with monkeypatch.context() as broken:
        broken.setattr(table, "_publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.compact(datetime(2025, 7, 1))
    assert held(table) == before
    table.compact(datetime(2025, 7, 1)).collect()
    assert held(table) == before


def test_each_merged_file_has_a_task_of_its_own(spark, tmp_path):
    """Tasks stay as small as one file, also where there are fewer shuffle partitions than files."""
    source = f"{tmp_path}/many"
    for load in range(9):
        append(spark, source, [(k, f"game {load}", day) for k in range(4) for day in DAYS[:2]])
    table = CompactedTable(spark, source, f"{tmp_path}/merged")
    before = held(table)
    table.compact(datetime(2025, 7, 1), max_rows=9).collect()
    assert held(table) == before
    files = table.read().inputFiles()
    tasks = {path.rsplit("/part-", 1)[1].split("-")[0] for path in files}
    assert len(files) == len(tasks) == 8
