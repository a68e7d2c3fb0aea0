"""Landed files whose columns hold only NULLs, new columns, and changed types. All rows are made up."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import DataStreamWriter

from gamepulse.streaming import bronze_load
from gamepulse.streaming.bronze_load import SourceTypeError, ingest_all, read_bronze

DATASET = "igdb_games"


def land(root, hour, rows, name="a"):
    """Write a file as a collector does, with types inferred from its own rows."""
    folder = f"{root}/landing/{DATASET}/dt=2025-06-01/hour={hour:02d}"
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows), f"{folder}/{name}.parquet")


def load(spark, root):
    ingest_all(spark, f"{root}/landing", f"{root}/bronze", f"{root}/checkpoints", [DATASET])
    return {r.steam_appid: r for r in read_bronze(spark, f"{root}/bronze", DATASET).collect()}


def row(appid, **values):
    return {"steam_appid": appid, "igdb_id": appid, "name": "n", "slug": None, "genres": [], **values}


def test_columns_of_nulls_load_and_new_ones_wait_for_a_value(spark, tmp_path):
    root = str(tmp_path)
    land(root, 1, [row(1, name=None, summary=None)])
    land(root, 2, [row(2, slug="s", genres=["g"])])
    found = load(spark, root)
    assert (found[1].name, found[1].slug, found[1].genres) == (None, None, [])
    assert (found[2].name, found[2].slug, found[2].genres) == ("n", "s", ["g"]) and "summary" not in found[2].asDict()
    land(root, 3, [row(3, summary="text")])
    found = load(spark, root)
    assert [found[i].summary for i in (1, 2, 3)] == [None, None, "text"]
    land(root, 4, [row(4, summary=None)])
    assert load(spark, root)[4].summary is None and len(load(spark, root)) == 4


def test_only_new_files_are_looked_at(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    land(root, 1, [row(1)])
    os.utime(f"{root}/landing/{DATASET}/dt=2025-06-01/hour=01/a.parquet", (1.7e9, 1.7e9))
    load(spark, root)
    looked = []
    look_at = bronze_load.look_at
    monkeypatch.setattr(bronze_load, "look_at", lambda s, known, files: (looked.extend(files), look_at(s, known, files))[1])
    land(root, 2, [row(2)])
    assert len(load(spark, root)) == 2
    assert [path.split("hour=")[1] for path in looked] == ["02/a.parquet"]


def test_values_of_another_type_stop_the_load(spark, tmp_path):
    root = str(tmp_path)
    land(root, 1, [row(1)])
    load(spark, root)
    land(root, 2, [row(2, name=5)])
    with pytest.raises(SourceTypeError, match="name is bigint, not string"):
        load(spark, root)


def test_a_load_writes_large_files_without_sorting_them(spark, tmp_path, monkeypatch):
    root, plans, start = str(tmp_path), [], DataStreamWriter.start
    spark.sql(f"CREATE TABLE dated (id bigint, dt date) USING parquet PARTITIONED BY (dt) LOCATION '{root}/dated'")
    explain = "EXPLAIN INSERT INTO dated SELECT id, date_from_unix_date(id % 2) FROM range(9)"

    def started(writer, *args):
        plans.append(spark.sql(explain).first()[0])
        return start(writer, *args)

    monkeypatch.setattr(DataStreamWriter, "start", started)
    try:
        land(root, 1, [row(1), row(2)])
        assert len(load(spark, root)) == 2
        assert len(plans) == 1 and "Sort" not in plans[0]
        assert "Sort" in spark.sql(explain).first()[0]
    finally:
        spark.sql("DROP TABLE dated")
