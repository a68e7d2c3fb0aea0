"""Declarative data-quality rules, freshness grading and a coverage gate.

A rule counts its violations. ``check_suite`` evaluates many rules as few
jobs as possible: all ``not_null`` and ``between`` rules of one table share
one aggregation (one scan), ``unique`` rules are one grouped count each and
``references`` rules one anti-join each. The result is a small table with one
row per rule; nothing but that table reaches the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.functions import timestamp_literal

SUITE_COLUMNS = ["table_name", "rule", "column_name", "violations", "status"]


@dataclass(frozen=True)
class Rule:
    """One declared rule on one table.

    ``kind`` is ``not_null``, ``unique``, ``between`` or ``references``.
    ``columns`` holds one column, or several for a combined ``unique``.
    """

    table: str
    kind: str
    columns: tuple[str, ...]
    low: float | None = None
    high: float | None = None
    parent: str | None = None
    parent_column: str | None = None

    @property
    def column_name(self) -> str:
        return ", ".join(self.columns)


def not_null(column: str) -> Column:
    """Violation condition: the column is NULL."""
    return F.col(column).isNull()


def outside(column: str, low: float, high: float) -> Column:
    """Violation condition: outside the inclusive bounds; NULL passes."""
    c = F.col(column)
    return c.isNotNull() & ~c.between(low, high)


def unique_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values (or combinations) that occur more than once.

    A combination counts as NULL only when all of its columns are NULL.
    """
    present = F.lit(False)
    for c in columns:
        present = present | F.col(c).isNotNull()
    return (df.where(present).groupBy(*columns).count().where(F.col("count") > 1).drop("count"))


def orphan_keys(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-NULL child keys with no parent row."""
    keys = parent.select(F.col(field).alias(column)).distinct()
    return child.where(F.col(column).isNotNull()).select(column).join(keys, column, "left_anti")


def check_suite(tables: dict[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Violations and pass/fail status for every rule, one row per rule."""
    parts: list[DataFrame] = []
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        if r.kind in ("not_null", "between"):
            by_table.setdefault(r.table, []).append(r)
    for table, rs in by_table.items():
        aggs = []
        for i, r in enumerate(rs):
            cond = not_null(r.columns[0]) if r.kind == "not_null" else outside(r.columns[0], r.low, r.high)
            aggs.append(F.count_if(cond).alias(f"v{i}"))
        counts = tables[table].agg(*aggs)
        rows = F.array(*[F.struct(F.lit(r.table).alias("table_name"), F.lit(r.kind).alias("rule"),
                                  F.lit(r.column_name).alias("column_name"),
                                  F.col(f"v{i}").alias("violations")) for i, r in enumerate(rs)])
        parts.append(counts.select(F.explode(rows).alias("r")).select("r.*"))
    for r in rules:
        if r.kind == "unique":
            bad = unique_violations(tables[r.table], r.columns)
        elif r.kind == "references":
            bad = orphan_keys(tables[r.table], r.columns[0], tables[r.parent], r.parent_column)
        else:
            continue
        parts.append(bad.agg(F.count(F.lit(1)).alias("violations"))
                        .select(F.lit(r.table).alias("table_name"), F.lit(r.kind).alias("rule"),
                                F.lit(r.column_name).alias("column_name"), "violations"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    status = F.when(F.col("violations") == 0, F.lit("pass")).otherwise(F.lit("fail"))
    return result.select("table_name", "rule", "column_name",
                         F.col("violations").cast("bigint").alias("violations"), status.alias("status"))


def freshness(df: DataFrame, source: str, loaded_at: str, warn_seconds: int, error_seconds: int,
              as_of: datetime) -> DataFrame:
    """Grade the age of the newest load at ``as_of``: pass, warn or error.

    Only loads at or before ``as_of`` count. An age equal to a limit does not
    exceed it. With nothing loaded the grade is error.
    """
    at = timestamp_literal(as_of)
    newest = df.where(F.col(loaded_at) <= at).agg(F.max(loaded_at).alias("max_loaded_at"))
    age = F.floor((F.unix_micros(at) - F.unix_micros("max_loaded_at")) / F.lit(1_000_000)).cast("bigint")
    graded = newest.withColumn("age_seconds", age)
    status = (F.when(F.col("age_seconds").isNull(), F.lit("error"))
                .when(F.col("age_seconds") > error_seconds, F.lit("error"))
                .when(F.col("age_seconds") > warn_seconds, F.lit("warn"))
                .otherwise(F.lit("pass")))
    return graded.select(F.lit(source).alias("source"), "max_loaded_at", "age_seconds", status.alias("status"))


def coverage(df: DataFrame, hour: str, key: str, as_of: datetime, hours: int = 24,
             min_hours: int = 20) -> DataFrame:
    """Distinct hours and keys from ``as_of - hours`` on, and whether enough hours are present.

    There is no upper bound, as in the gate it implements; the check is global.
    """
    start = timestamp_literal(as_of) - F.expr(f"INTERVAL {int(hours)} HOURS")
    counts = df.where(F.col(hour) >= start).agg(
        F.count_distinct(hour).alias("hours_loaded"),
        F.count_distinct(key).alias("games"))
    return counts.withColumn("passed", F.col("hours_loaded") >= min_hours)


class CoverageError(RuntimeError):
    """Raised when a run's coverage gate fails."""


def enforce(gate_row, what: str = "coverage") -> None:
    """Raise when a collected gate row did not pass."""
    if not gate_row["passed"]:
        raise CoverageError(f"{what} gate failed: {gate_row.asDict()}")


def high_water_mark(df: DataFrame, column: str) -> Column:
    """The column's maximum as a timestamp, or 1900-01-01 for an empty table."""
    return F.coalesce(F.max(F.col(column).cast("timestamp")),
                      F.lit("1900-01-01 00:00:00").cast("timestamp"))
