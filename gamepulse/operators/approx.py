"""Approximate aggregates with stated error bounds.

Distinct counts use HyperLogLog++ (``approx_count_distinct``): a few KB per
group, merged map-side, instead of shuffling every distinct key. Percentiles
use Greenwald-Khanna summaries (``percentile_approx``) whose rank error is at
most ``n / accuracy``. Top-k by a sum needs no sketch: per-key partial sums
are combined map-side and only the k largest survive each task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rank error of percentile summaries: at most n / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of distinct-count sketches; 0.005 keeps a 2% bound at 4 sigma.
DISTINCT_RSD = 0.005


def percentiles(df: DataFrame, keys: Sequence[str], value: str,
                probs: dict[str, float]) -> DataFrame:
    """Row count and approximate percentiles of ``value`` per group."""
    aggs = [F.count(F.lit(1)).alias("hours")]
    for name, p in probs.items():
        aggs.append(F.percentile_approx(value, p, PERCENTILE_ACCURACY).alias(name))
    return df.groupBy(*keys).agg(*aggs)


def distinct_estimate(c: Column) -> Column:
    return F.approx_count_distinct(c, DISTINCT_RSD)


def top_by_sum(df: DataFrame, key: str, value: str, k: int, est_name: str) -> DataFrame:
    """The ``k`` keys with the largest sum of ``value``, ranked 1..k."""
    sums = df.groupBy(key).agg(F.sum(value).cast("double").alias(est_name))
    order = [F.desc(est_name), F.asc(key)]
    top = sums.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), key, est_name)
