"""Per-entity time-series measures: trends over observed rows and daily rollups.

Trend windows count rows, not hours: the previous value is the previous
observed reading and the moving average spans the last observed rows, even
across gaps. The window is partitioned by entity only, so its size is bounded
by the number of observed hours per entity, never by the size of the fleet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions import growth_pct


def trend_window(key: str, order: str):
    """The one window spec shared by the lag and the moving average."""
    return Window.partitionBy(key).orderBy(order)


def with_trends(df: DataFrame, key: str, order: str, value: str, rows: int = 24,
                prefix: str | None = None) -> DataFrame:
    """Add previous value, change, ``rows``-row moving average and growth percent.

    Columns: ``<p>_prev_hour``, ``<p>_delta_hour``, ``<p>_ma_24h`` (rounded to
    2 places) and ``<p>_growth_pct_hour`` where ``<p>`` is ``prefix`` or ``value``.
    The first row of an entity has NULL previous, change and growth; short
    frames at the start average what is there.
    """
    p = prefix or value
    w = trend_window(key, order)
    prev = F.lag(value).over(w)
    moving = F.avg(value).over(w.rowsBetween(-(rows - 1), Window.currentRow))
    return (df.withColumn(f"{p}_prev_hour", prev)
              .withColumn(f"{p}_delta_hour", F.col(value) - F.col(f"{p}_prev_hour"))
              .withColumn(f"{p}_ma_24h", F.round(moving, 2))
              .withColumn(f"{p}_growth_pct_hour", growth_pct(value, f"{p}_prev_hour")))


def peak_at(label: Column | str, value: Column | str) -> Column:
    """The ``label`` of the largest ``value``; the smallest label wins a tie."""
    lab = F.col(label) if isinstance(label, str) else label
    val = F.col(value) if isinstance(value, str) else value
    return F.max_by(lab, F.struct(val, -lab))


def daily_rollup(df: DataFrame, keys: list[str], value: str, hour: str) -> DataFrame:
    """Rows, peak, trough, whole-number mean and peak hour per group.

    Only observed rows count; nothing is filled in.
    """
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("hours_observed"),
        F.max(value).alias("peak_players"),
        F.min(value).alias("trough_players"),
        F.round(F.avg(value), 0).alias("avg_players"),
        peak_at(hour, value).alias("peak_hour_utc"),
    )
