"""Review reputation over time: a type 2 history of each app's review summary.

Each run snapshots the newest review totals as loaded by the run time and
records a new version whenever the score, the label or the review total
changes. The history is written to a new folder each run and swapped in.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamepulse.functions import timestamp_literal
from gamepulse.operators.history import snapshot
from gamepulse.plans.silver import current_reviews
from gamepulse.sources.tables import VersionedTable

TRACKED = ["review_score", "review_score_desc", "total_reviews"]
HISTORY_VALUES = ["appid", "review_score", "review_score_desc", "total_positive", "total_negative",
                  "total_reviews", "reviews_updated_at"]
HISTORY_COLUMNS = HISTORY_VALUES + ["scd_id", "updated_at", "valid_from", "valid_to"]


def daily_runs(first: datetime, last: datetime, at_hour: int = 12) -> list[datetime]:
    """Run times at ``at_hour`` UTC each day from ``first`` to ``last`` inclusive."""
    day = first.replace(hour=at_hour, minute=0, second=0, microsecond=0)
    out = []
    while day <= last:
        out.append(day)
        day += timedelta(days=1)
    return out


def reviews_as_loaded(reviews: DataFrame, run_at: datetime) -> DataFrame:
    """The newest review totals from polls loaded by ``run_at``."""
    visible = reviews.where(F.col("_loaded_at") <= timestamp_literal(run_at))
    return current_reviews(visible).select(*HISTORY_VALUES)


def snapshot_run(table: VersionedTable, reviews: DataFrame, run_at: datetime) -> str:
    """One history run at ``run_at``: read the version before it, snapshot, swap in."""
    new = snapshot(table.before(run_at),reviews_as_loaded(reviews, run_at), "appid", TRACKED, run_at)
    return table.write(new.select(*HISTORY_COLUMNS), run_at)


def review_history(spark: SparkSession, reviews: DataFrame, root: str,
                   run_times: Iterable[datetime]) -> DataFrame:
    """Run the history at each run time in order and return the final version."""
    table = VersionedTable(spark, root)
    for run_at in run_times:
        snapshot_run(table, reviews, run_at)
    return table.current()


def label_changes(history: DataFrame) -> DataFrame:
    """Versions whose review label differs from the app's previous version."""
    w = Window.partitionBy("appid").orderBy("valid_from")
    prev = F.lag("review_score_desc").over(w)
    first = F.row_number().over(w) == 1
    return (history.select("appid", "valid_from", "review_score_desc",
                           prev.alias("old_label"), first.alias("_first"))
                   .where(~F.col("_first") & ~F.col("old_label").eqNullSafe(F.col("review_score_desc")))
                   .select("appid", F.col("valid_from").alias("changed_at"), "old_label",
                           F.col("review_score_desc").alias("new_label")))
