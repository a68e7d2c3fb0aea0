"""Whole-platform runs: a full refresh from bronze, and a replay of incremental runs.

``full_refresh`` rebuilds every silver and gold table and the review history
from bronze into their layer folders, each step reading what the previous one
stored (which also cuts lineage), then stores the results of the declared
rules, the freshness grades and the coverage gate.

``replay_runs`` plays the platform forward as a series of incremental runs
over bronze rows as they were loaded, which is how a backfill or a recovery
from a lost state rebuilds the gold tables.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.functions import timestamp_literal
from gamepulse.operators.quality import CoverageError, enforce
from gamepulse.plans import gold, history, incremental, monitoring
from gamepulse.plans.model import Model
from gamepulse.sources.bronze import Tables
from gamepulse.sources.lock import RunLock
from gamepulse.sources.tables import replace_table, save_view

TABLE_DESCRIPTIONS = {
    "hourly_readings": "Last valid player-count reading per app and clock hour.",
    "current_apps": "Newest store name per app.",
    "current_metadata": "Newest metadata-service record per store app.",
    "current_reviews": "Newest review totals per app with the positive ratio.",
    "game_dimension": "One row per current catalog app with metadata and reviews.",
    "hourly_activity": "Hourly players per game with previous count, change, 24-row mean and growth.",
    "daily_activity": "Daily peak, trough, mean and peak hour per game.",
    "review_history": "Type 2 history of review score, label and total per app.",
}
DIMENSION_COLUMNS = {
    "game_key": "MD5 of the app id's decimal text.",
    "appid": "Store app id.",
    "game_name": "Metadata name when present, else the store name.",
    "steam_name": "Newest store name.",
    "igdb_id": "Id of the metadata record.",
    "release_date": "First release, UTC date.",
    "igdb_rating": "Total rating, 0 to 100.",
    "igdb_rating_count": "Number of ratings.",
    "genres": "Genre names.",
    "developers": "Developing companies.",
    "publishers": "Publishing companies.",
    "review_score_desc": "Label of the newest review score.",
    "total_reviews": "Number of reviews at the newest poll.",
    "positive_ratio": "Positive reviews in percent.",
    "has_igdb_match": "Whether a metadata record with an id is attached.",
    "updated_at": "Build time of the run.",
}


def _store(spark: SparkSession, df: DataFrame, path: str, name: str,
           partition_by: list[str] | None = None, columns: dict[str, str] | None = None) -> DataFrame:
    replace_table(df, path, TABLE_DESCRIPTIONS.get(name, ""), columns, partition_by)
    return spark.read.parquet(path)


def full_refresh(spark: SparkSession, tables_dir: str, root: str, as_of: datetime,
                 fail_on_rules: bool = False) -> DataFrame:
    """Rebuild all eight tables under ``root``, run the checks, return row counts per table.

    The run fails when the coverage gate fails or a source's freshness grade is
    ``error``; with ``fail_on_rules`` it also fails when a declared rule fails.
    Check results are stored under ``root/checks`` either way.
    """
    root = root.rstrip("/")
    bronze = Tables(spark, tables_dir)
    with RunLock(spark, root):
        src = Model.from_tables(spark, tables_dir, as_of)
        t = {}
        t["hourly_readings"] = _store(spark, src.hourly_readings, f"{root}/silver/hourly_readings",
                                      "hourly_readings", ["measured_date"])
        t["current_apps"] = _store(spark, src.current_apps, f"{root}/silver/current_apps", "current_apps")
        t["current_metadata"] = _store(spark, src.current_metadata, f"{root}/silver/current_metadata",
                                       "current_metadata")
        t["current_reviews"] = _store(spark, src.current_reviews, f"{root}/silver/current_reviews",
                                      "current_reviews")
        # The current views are also published under their names, re-evaluated on every read.
        for name in ("current_apps", "current_metadata", "current_reviews"):
            save_view(getattr(src, name), name)
        t["game_dimension"] = _store(spark, gold.game_dimension(t["current_apps"], t["current_metadata"],
                                                                t["current_reviews"], as_of),
                                     f"{root}/gold/game_dimension", "game_dimension",
                                     columns=DIMENSION_COLUMNS)
        t["hourly_activity"] = _store(spark, gold.hourly_activity(t["hourly_readings"], t["game_dimension"]),
                                      f"{root}/gold/hourly_activity", "hourly_activity", ["measured_date"])
        t["daily_activity"] = _store(spark, gold.daily_activity(t["hourly_activity"]),
                                     f"{root}/gold/daily_activity", "daily_activity", ["measured_date"])
        t["review_history"] = history.review_history(spark, bronze.reviews(), f"{root}/silver/review_history",
                                                     [as_of])

        checks = dict(t)
        checks["player_readings"] = src.readings
        quality = _store(spark, monitoring.quality_suite(checks), f"{root}/checks/quality_suite", "quality")
        fresh = _store(spark, monitoring.source_freshness(src.readings, src.catalog, as_of),
                       f"{root}/checks/source_freshness", "freshness")
        gate = _store(spark, monitoring.coverage_gate(t["hourly_activity"], as_of),
                      f"{root}/checks/coverage_gate", "coverage")

        enforce(gate.first())
        stale = fresh.where(F.col("status") == "error").count()
        if stale:
            raise CoverageError(f"{stale} source(s) failed the freshness check")
        if fail_on_rules:
            failed = quality.where(F.col("status") == "fail").count()
            if failed:
                raise CoverageError(f"{failed} declared rule(s) failed")

    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in t.items()]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def replay_runs(spark: SparkSession, tables_dir: str, root: str, cutoffs: Iterable[datetime]) -> incremental.StoredModel:
    """Play the platform forward: one incremental run per cutoff over bronze loaded before it.

    Each run refreshes the hourly readings, rebuilds the current views and the
    dimension from bronze, refreshes the hourly fact and the daily summary, and
    records the coverage gate. A failed gate is recorded, not raised, so later
    runs go on; rerunning a run changes nothing.
    """
    bronze = Tables(spark, tables_dir)
    catalog, reviews, metadata = bronze.catalog(), bronze.reviews(), bronze.metadata()
    stored = incremental.StoredModel(spark, root)
    readings = incremental.by_load_date(bronze.readings(), f"{stored.root}/input/player_readings")
    dim_path = f"{stored.root}/gold/game_dimension"
    gate_path = f"{stored.root}/checks/coverage_runs"
    for cut in cutoffs:
        vis = incremental.visible
        changed = incremental.refresh_hourly_readings(spark, vis(readings, cut), stored.hourly_readings)
        if not stored.hourly_readings.exists():
            continue
        m = Model(vis(readings, cut), vis(catalog, cut), vis(reviews, cut), vis(metadata, cut), cut)
        m.game_dimension.write.mode("overwrite").parquet(dim_path)
        dimension = spark.read.parquet(dim_path)
        touched = incremental.refresh_hourly_activity(spark, stored.hourly_readings.read(), dimension, stored,
                                                      changed_dates=changed, record=False)
        if not stored.hourly_activity.exists():
            continue
        incremental.refresh_daily_activity(spark, stored, touched)
        incremental.record_fact_state(stored, dimension, stored.hourly_readings.read())
        (monitoring.coverage_gate(stored.hourly_activity.read(), cut)
            .withColumn("run_at", timestamp_literal(cut))
            .write.mode("append").parquet(gate_path))
    return stored
