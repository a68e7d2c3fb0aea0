"""Checks after each run: declared rules, source freshness, coverage, marks, audits."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from gamepulse.operators.quality import (Rule, check_suite, coverage, freshness,
                                         high_water_mark)
from gamepulse.plans.model import Model
from gamepulse.sources.bronze import BRONZE_TABLES, read_table

# The 29 declared rules over bronze, silver and gold.
DECLARED_RULES = [
    Rule("player_readings", "not_null", ("appid",)),
    Rule("hourly_readings", "not_null", ("appid",)),
    Rule("hourly_readings", "not_null", ("measured_at_hour",)),
    Rule("hourly_readings", "not_null", ("player_count",)),
    Rule("hourly_readings", "unique", ("appid", "measured_at_hour")),
    Rule("hourly_readings", "between", ("player_count",), 0, 5_000_000),
    Rule("current_apps", "not_null", ("appid",)),
    Rule("current_apps", "not_null", ("app_name",)),
    Rule("current_apps", "unique", ("appid",)),
    Rule("current_metadata", "not_null", ("appid",)),
    Rule("current_metadata", "unique", ("appid",)),
    Rule("current_metadata", "between", ("igdb_rating",), 0, 100),
    Rule("current_reviews", "not_null", ("appid",)),
    Rule("current_reviews", "unique", ("appid",)),
    Rule("current_reviews", "between", ("positive_ratio",), 0, 100),
    Rule("game_dimension", "not_null", ("game_key",)),
    Rule("game_dimension", "not_null", ("appid",)),
    Rule("game_dimension", "not_null", ("game_name",)),
    Rule("game_dimension", "unique", ("game_key",)),
    Rule("game_dimension", "unique", ("appid",)),
    Rule("game_dimension", "references", ("appid",), parent="current_apps", parent_column="appid"),
    Rule("hourly_activity", "not_null", ("game_key",)),
    Rule("hourly_activity", "not_null", ("measured_at_hour",)),
    Rule("hourly_activity", "not_null", ("player_count",)),
    Rule("hourly_activity", "unique", ("game_key", "measured_at_hour")),
    Rule("hourly_activity", "references", ("game_key",), parent="game_dimension", parent_column="game_key"),
    Rule("daily_activity", "not_null", ("peak_players",)),
    Rule("daily_activity", "unique", ("game_key", "measured_date")),
    Rule("daily_activity", "between", ("hours_observed",), 1, 24),
]

# Freshness limits in seconds: (warn after, error after) per source.
FRESHNESS_LIMITS = {
    "player_readings": (3 * 3600, 12 * 3600),
    "app_catalog": (2 * 86400, 7 * 86400),
}


def model_tables(m: Model) -> dict[str, DataFrame]:
    return {
        "player_readings": m.readings,
        "hourly_readings": m.hourly_readings,
        "current_apps": m.current_apps,
        "current_metadata": m.current_metadata,
        "current_reviews": m.current_reviews,
        "game_dimension": m.game_dimension,
        "hourly_activity": m.hourly_activity,
        "daily_activity": m.daily_activity,
    }


def quality_suite(tables: dict[str, DataFrame]) -> DataFrame:
    """Every declared rule with its violation count and status."""
    return check_suite(tables, DECLARED_RULES)


def source_freshness(readings: DataFrame, catalog: DataFrame, as_of: datetime) -> DataFrame:
    """Freshness grade of the readings and the catalog at ``as_of``."""
    sources = {"player_readings": readings, "app_catalog": catalog}
    parts = [freshness(df, name, "_loaded_at", *FRESHNESS_LIMITS[name], as_of)
             for name, df in sources.items()]
    return parts[0].unionByName(parts[1])


def coverage_gate(hourly: DataFrame, as_of: datetime, min_hours: int = 20) -> DataFrame:
    """Distinct hours and games in the hourly fact over the last 24 hours, and the verdict."""
    return coverage(hourly, "measured_at_hour", "appid", as_of, 24, min_hours)


def table_high_water_marks(readings: DataFrame, hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """The marks incremental runs cut from, one row per stored table."""
    parts = [
        readings.agg(high_water_mark(readings, "_loaded_at").alias("mark"))
                .select(F.lit("hourly_readings").alias("table_name"),
                        F.lit("_loaded_at").alias("column_name"), "mark"),
        hourly.agg(high_water_mark(hourly, "measured_at_hour").alias("mark"))
              .select(F.lit("hourly_activity").alias("table_name"),
                      F.lit("measured_at_hour").alias("column_name"), "mark"),
        daily.agg(high_water_mark(daily, "measured_date").alias("mark"))
             .select(F.lit("daily_activity").alias("table_name"),
                     F.lit("measured_date").alias("column_name"), "mark"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def bronze_row_counts(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Row count per expected bronze table; a missing table is reported, not an error."""
    parts = []
    for table_name, dataset in BRONZE_TABLES.items():
        try:
            df = read_table(spark, bronze_dir, dataset)
            part = df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(table_name).alias("table_name"), F.lit(True).alias("present"), "row_count")
        except AnalysisException:
            part = spark.createDataFrame([(table_name, False, None)],
                                         "table_name string, present boolean, row_count bigint")
        parts.append(part)
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def source_field_changes(sources: dict[str, DataFrame]) -> DataFrame:
    """Fields that a source began or ceased to fill from one landing day to the next.

    A value is filled unless it is NULL, an empty text or an empty list. One pass
    per source counts the filled values of all fields by day.
    """
    parts = []
    for name, rows in sources.items():
        fields = [f for f in rows.schema if f.name not in ("dt", "hour", "_source_file", "_loaded_at")]
        counts = []
        for f in fields:
            empty = {"string": F.col(f.name) == "", "array": F.size(f.name) == 0}.get(f.dataType.typeName(), F.lit(False))
            counts.append(F.count_if(F.col(f.name).isNotNull() & ~empty).alias(f.name))
        per_day = rows.groupBy("dt").agg(F.count("*").alias("_rows"), *counts)
        listed = F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("filled")) for f in fields]))
        parts.append(per_day.select(F.lit(name).alias("source"), "dt", F.col("_rows").alias("row_count"), listed.alias("field"))
                            .select("source", "dt", "row_count", "field.*"))
    days = parts[0]
    for part in parts[1:]:
        days = days.unionByName(part)
    by_day = Window.partitionBy("source", "column_name").orderBy("dt")
    change = (F.when((F.col("filled") > 0) & (F.col("before") == 0), "appeared")
               .when((F.col("filled") == 0) & (F.col("before") > 0), "vanished"))
    return (days.withColumn("before", F.lag("filled").over(by_day)).withColumn("previous_dt", F.lag("dt").over(by_day))
                .withColumn("change", change).where(F.col("change").isNotNull())
                .select("source", "column_name", "dt", "previous_dt", "change", "row_count", "filled"))
