"""Type 2 history: versions of tracked columns per key, with validity intervals.

One snapshot run compares the open versions with the current rows in a single
full outer join on the key:

* a key without an open version opens one at the run time;
* a NULL-safe change of a tracked column closes the open version at the run
  time and opens a new one; changes to other columns are ignored;
* an open key missing from the current rows is closed (no tombstone row);
  if it comes back, a new version opens.

Closed versions never change and pass through untouched.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions import surrogate_key, timestamp_literal

VERSION_COLUMNS = ["scd_id", "updated_at", "valid_from", "valid_to"]


def _same(tracked: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in tracked:
        cond = cond & F.col(f"_o.{c}").eqNullSafe(F.col(f"_n.{c}"))
    return cond


def open_versions(current: DataFrame, key: str, as_of: Column) -> DataFrame:
    """New versions for current rows, opened at ``as_of``."""
    return (current.withColumn("valid_from", as_of)
                   .withColumn("updated_at", as_of)
                   .withColumn("valid_to", F.lit(None).cast("timestamp"))
                   .withColumn("scd_id", surrogate_key(key, "valid_from")))


def snapshot(history: DataFrame | None, current: DataFrame, key: str, tracked: Sequence[str],
             as_of: datetime) -> DataFrame:
    """The history after one run at ``as_of``.

    ``history`` holds the value columns plus ``scd_id``, ``updated_at``,
    ``valid_from`` and ``valid_to`` (NULL while open); ``None`` starts a new
    history. ``current`` holds one row per key with the value columns.
    """
    at = timestamp_literal(as_of)
    values = current.columns
    fresh = open_versions(current, key, at)
    ordered = values + VERSION_COLUMNS
    if history is None:
        return fresh.select(*ordered)
    closed = history.where(F.col("valid_to").isNotNull())
    live = history.where(F.col("valid_to").isNull())
    joined = live.alias("_o").join(current.alias("_n"), F.col(f"_o.{key}") == F.col(f"_n.{key}"), "full_outer")
    has_old = F.col(f"_o.{key}").isNotNull()
    has_new = F.col(f"_n.{key}").isNotNull()
    unchanged = has_old & has_new & _same(tracked)
    # From one pass: the open version, closed now unless it goes on, and the new version of a new or changed key.
    none = F.lit(None).cast("timestamp")
    old = F.struct(*[F.col(f"_o.{c}").alias(c) for c in [*values, *VERSION_COLUMNS[:-1]]],
                   F.when(~unchanged, at).alias("valid_to"))
    new = F.struct(*[F.col(f"_n.{c}").alias(c) for c in values], surrogate_key(F.col(f"_n.{key}"), at).alias("scd_id"),
                   at.alias("updated_at"), at.alias("valid_from"), none.alias("valid_to"))
    now = joined.select(F.inline(F.array_compact(F.array(F.when(has_old, old), F.when(has_new & ~unchanged, new)))))
    return closed.select(*ordered).unionByName(now.select(*ordered))


def versions(states: DataFrame, key: str, at: str, tracked: Sequence[str]) -> DataFrame:
    """Type 2 versions of a whole history at once: the states that differ from the key's previous one.

    ``states`` has one row per key and time ``at``. A state opens a version if it
    is the key's first or differs NULL-safely in a tracked column; the version's
    other values are that state's. Adds ``version`` (from 1), ``valid_from`` and
    ``valid_to`` (the next version's start, NULL on the last).
    """
    in_order = Window.partitionBy(key).orderBy(at)
    now = F.struct(*tracked)
    opened = (states.withColumn("_before", F.lag(now).over(in_order)).withColumn("_now", now)
                    .where(~F.col("_before").eqNullSafe(F.col("_now"))).drop("_before", "_now"))
    opening = Window.partitionBy(key).orderBy("valid_from")
    return (opened.withColumnRenamed(at, "valid_from")
                  .withColumn("version", F.row_number().over(opening))
                  .withColumn("valid_to", F.lead("valid_from").over(opening)))
