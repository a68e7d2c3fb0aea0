"""Gold star schema: the game dimension, the hourly fact and the daily summary."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions import surrogate_key, timestamp_literal
from gamepulse.operators.timeseries import daily_rollup, with_trends

# Default build time of a run: the close of the tracked month, 2025-07-01 00:00 UTC.
DEFAULT_AS_OF = datetime(2025, 7, 1, 0, 0, 0)

HOURLY_ACTIVITY_COLUMNS = ["game_key", "appid", "measured_at_hour", "measured_date", "hour_of_day",
                           "day_of_week", "player_count", "player_count_prev_hour",
                           "player_delta_hour", "player_count_ma_24h", "player_growth_pct_hour"]
# The game key follows from the app, by which the fact's rows are already grouped when their keys are checked.
HOURLY_ACTIVITY_KEY = ["appid", "measured_at_hour"]
DAILY_ACTIVITY_COLUMNS = ["game_key", "appid", "measured_date", "hours_observed", "peak_players",
                          "trough_players", "avg_players", "peak_hour_utc"]
DAILY_ACTIVITY_KEY = ["game_key", "measured_date"]


def as_of_literal(as_of: datetime | None):
    """The run's build time as a timestamp literal (UTC wall clock)."""
    return timestamp_literal(as_of or DEFAULT_AS_OF)


def game_dimension(apps: DataFrame, metadata: DataFrame, reviews: DataFrame,
                   as_of: datetime | None = None) -> DataFrame:
    """One row per current catalog app, with metadata and reviews where present.

    All three inputs are one row per ``appid`` and come out of aggregations on
    ``appid``, so both left joins reuse that partitioning.
    """
    m = metadata.select("appid", F.col("game_name").alias("_meta_name"), "igdb_id", "release_date",
                        "igdb_rating", "igdb_rating_count", "genres", "developers", "publishers")
    r = reviews.select("appid", "review_score_desc", "total_reviews", "positive_ratio")
    joined = apps.join(m, "appid", "left").join(r, "appid", "left")
    return joined.select(
        surrogate_key("appid").alias("game_key"),
        "appid",
        F.coalesce("_meta_name", "app_name").alias("game_name"),
        F.col("app_name").alias("steam_name"),
        "igdb_id", "release_date", "igdb_rating", "igdb_rating_count",
        "genres", "developers", "publishers",
        "review_score_desc", "total_reviews", "positive_ratio",
        F.col("igdb_id").isNotNull().alias("has_igdb_match"),
        as_of_literal(as_of).alias("updated_at"),
    )


def keyed_readings(readings: DataFrame, dimension: DataFrame) -> DataFrame:
    """Hourly readings of catalog apps with their ``game_key``; others are dropped.

    The dimension is one small row per app. No broadcast is forced: adaptive
    execution measures the dimension once it is built and broadcasts it only
    when it is under the broadcast threshold, else it sort-merge joins.
    """
    return (readings.select("appid", "measured_at_hour", "measured_date", "player_count")
                    .join(dimension.select("game_key", "appid"), "appid", "inner"))


def hourly_trends(keyed: DataFrame, extra: list[str] | tuple = ()) -> DataFrame:
    """Trend columns over each app's observed hours, in the fact's column order.

    ``extra`` columns are carried through after the fact's columns.
    """
    trended = with_trends(keyed, "appid", "measured_at_hour", "player_count", prefix="player_count")
    return trended.select(
        "game_key", "appid", "measured_at_hour", "measured_date",
        F.hour("measured_at_hour").alias("hour_of_day"),
        F.dayofweek("measured_at_hour").alias("day_of_week"),
        "player_count",
        "player_count_prev_hour",
        F.col("player_count_delta_hour").alias("player_delta_hour"),
        "player_count_ma_24h",
        F.col("player_count_growth_pct_hour").alias("player_growth_pct_hour"),
        *extra,
    )


def hourly_activity(readings: DataFrame, dimension: DataFrame) -> DataFrame:
    """Hourly fact per game: count, previous observed count, change, 24-row mean, growth."""
    return hourly_trends(keyed_readings(readings, dimension))


def daily_activity(hourly: DataFrame) -> DataFrame:
    """Daily summary per game over observed hours.

    Grouping by (game_key, appid, date) is satisfied by the hourly fact's
    partitioning on ``appid``, so it adds no shuffle after the trend window.
    """
    return daily_rollup(hourly, ["game_key", "appid", "measured_date"], "player_count",
                        "hour_of_day").select(*DAILY_ACTIVITY_COLUMNS)
