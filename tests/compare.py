"""Compare a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_df, tables_dir: str, sql: str) -> int:
    con = duckdb_over(tables_dir)
    expected = sorted(rows_of_sql(con, sql), key=_key)
    got = sorted(rows_of_spark(spark_df), key=_key)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    for g, e in zip(got, expected):
        assert g == e, f"row differs:\n got {g}\n exp {e}"
    return len(got)
