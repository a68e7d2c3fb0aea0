"""Gapless row numbers over a whole table, without a task that sees all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.session import new_run_dir

# monotonically_increasing_id keeps a row's place within its task in the lower bits.
_ROW_BITS = 33


def numbered(df: DataFrame, order_by: Sequence[Column | str], name: str = "position") -> DataFrame:
    """``df`` with the column ``name``: each row's number in the given order, from 1.

    A distributed sort deals the rows to tasks by ranges and is written to the
    session's working folder; a row's number is its place in its range plus the
    sizes of the ranges before. Rows equal in all of ``order_by`` share a range, so
    the order should end with a column that tells rows apart.
    """
    spark, part, before = df.sparkSession, f"{name}_part", f"{name}_before"
    path = new_run_dir(spark, "numbered")
    placed = df.orderBy(*order_by).withColumn(name, F.monotonically_increasing_id())
    placed.write.parquet(path)
    rows = spark.read.schema(placed.schema).parquet(path).withColumn(part, F.shiftright(name, _ROW_BITS))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    # One row per range of the sort.
    sizes = rows.groupBy(part).count().select(part, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(before))
    within = F.col(name).bitwiseAND((1 << _ROW_BITS) - 1)
    return (rows.join(sizes, part).withColumn(name, F.col(before) + within + 1)
                .select(*[F.col(f"`{c}`") for c in placed.columns]))
