"""Silver tables: cleaned, one row per key, from the bronze tables.

* ``hourly_readings``: the last valid player-count reading per app and clock hour.
* ``current_apps``: the newest store name per app.
* ``current_metadata``: the newest metadata-service record per store app.
* ``current_reviews``: the newest review totals per app, with the positive ratio.

Every function takes bronze DataFrames and returns a lazy plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions import (blank_to_null, epoch_to_date, event_time,
                                 hour_start, percent, utc_date)
from gamepulse.operators.refine import latest_per_key, require_keys

HOURLY_READINGS_COLUMNS = ["appid", "player_count", "api_result_code", "measured_at",
                           "measured_at_hour", "measured_date", "_source_file", "_loaded_at"]
HOURLY_READINGS_KEY = ["appid", "measured_at_hour"]
# What every load of readings has; columns beyond these were added by the source.
BRONZE_READINGS_COLUMNS = ["appid", "player_count", "result", "_ingested_at", "dt", "hour", "_source_file", "_loaded_at"]


def valid_readings(readings: DataFrame) -> DataFrame:
    """Readings worth keeping: a known app, a count, and a successful poll.

    Runs before the per-hour choice, so a failed retry never displaces a good
    reading. Zero is a valid count; absurd counts are kept for the quality rules.
    Columns that the source added are carried along.
    """
    added = [c for c in readings.columns if c not in BRONZE_READINGS_COLUMNS]
    return (require_keys(readings, ["appid", "player_count"])
            .where(F.col("result") == 1)
            .select("appid", "player_count",
                    F.col("result").cast("int").alias("api_result_code"),
                    event_time("_ingested_at").alias("measured_at"),
                    "_source_file", "_loaded_at", *added)
            .where(F.col("measured_at").isNotNull())
            .withColumn("measured_at_hour", hour_start("measured_at")))


def pick_hourly(valid: DataFrame) -> DataFrame:
    """One reading per app and clock hour: the latest by event time.

    Ties go to the larger count, then the later load, then the larger file path.
    Columns that the source added follow the table's own.
    """
    added = [c for c in valid.columns if c not in HOURLY_READINGS_COLUMNS]
    latest = latest_per_key(valid, HOURLY_READINGS_KEY,
                            ["measured_at", "player_count", "_loaded_at", "_source_file"])
    return latest.select(
        "appid", "player_count", "api_result_code", "measured_at", "measured_at_hour",
        utc_date("measured_at_hour").alias("measured_date"), "_source_file", "_loaded_at", *added)


def hourly_readings(readings: DataFrame) -> DataFrame:
    """Last valid reading per app and clock hour, by event time."""
    return pick_hourly(valid_readings(readings))


# The current views are built in two steps: the newest typed row per app, then the view of
# it. Newest rows of earlier loads can stand for those loads when later ones are added.

def catalog_rows(catalog: DataFrame) -> DataFrame:
    """Catalog rows with trimmed names and parsed run times, keys required."""
    return (require_keys(catalog, ["appid"])
            .select("appid", blank_to_null("name").alias("app_name"),
                    event_time("_ingested_at").alias("catalog_updated_at"), "_loaded_at"))


def newest_catalog_rows(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["appid"], ["catalog_updated_at", "_loaded_at", "app_name"])


def named_apps(newest: DataFrame) -> DataFrame:
    """Store names of apps whose newest name is not blank."""
    return newest.where(F.col("app_name").isNotNull()).select("appid", "app_name", "catalog_updated_at")


def current_apps(catalog: DataFrame) -> DataFrame:
    """Newest store name per app; an app whose newest name is blank has no row."""
    return named_apps(newest_catalog_rows(catalog_rows(catalog)))


def metadata_rows(metadata: DataFrame) -> DataFrame:
    """Metadata rows with trimmed names and parsed dates, keys required."""
    return (require_keys(metadata, ["steam_appid"])
            .select(F.col("steam_appid").alias("appid"), "igdb_id",
                    blank_to_null("name").alias("game_name"),
                    F.col("slug").alias("igdb_slug"),
                    epoch_to_date("first_release_date").alias("release_date"),
                    F.col("total_rating").alias("igdb_rating"),
                    F.col("total_rating_count").alias("igdb_rating_count"),
                    "genres", "developers", "publishers",
                    event_time("_ingested_at").alias("ingested_at"), "_loaded_at"))


def newest_metadata_rows(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["appid"], ["ingested_at", "igdb_id", "_loaded_at"])


def current_metadata(metadata: DataFrame) -> DataFrame:
    """Newest metadata record per store app; a blank name stays as NULL."""
    return newest_metadata_rows(metadata_rows(metadata)).drop("_loaded_at")


def review_rows(reviews: DataFrame) -> DataFrame:
    """Review polls with typed score and parsed poll time, keys required."""
    return (require_keys(reviews, ["appid"])
            .select("appid", F.col("review_score").cast("int").alias("review_score"),
                    "review_score_desc", "total_positive", "total_negative", "total_reviews",
                    event_time("_ingested_at").alias("reviews_updated_at"), "_loaded_at"))


def newest_review_rows(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["appid"], ["reviews_updated_at", "_loaded_at", "total_reviews"])


def with_positive_ratio(newest: DataFrame) -> DataFrame:
    """Review totals per app with the positive ratio in percent."""
    return newest.select("appid", "review_score", "review_score_desc", "total_positive",
                         "total_negative", "total_reviews",
                         percent("total_positive", "total_reviews").alias("positive_ratio"),
                         "reviews_updated_at")


def current_reviews(reviews: DataFrame) -> DataFrame:
    """Newest review totals per app and the positive ratio in percent.

    The newest poll wins even when its measures are all NULL.
    """
    return with_positive_ratio(newest_review_rows(review_rows(reviews)))
