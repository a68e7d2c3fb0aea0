"""Learned player patterns: next-day forecasts and anomaly flags per game.

Both are aggregations and joins over the hourly fact; nothing is fitted on
the Spark driver and no Python runs per row.

Forecast: a per-game hour-of-day profile (mean players at each UTC hour over
the last ``history_days`` days before the game's latest hour), scaled by the
ratio of the game's recent level (its last 24 observed rows) to the profile's
level. Hours the profile has not seen fall back to the recent level.

Anomalies: each reading is compared with the game's median and median
absolute deviation (robust to the very spikes being looked for). Junk values
(above the plausible maximum), outages (zero while the game normally has
players), spikes and drops (robust z beyond a threshold) are flagged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.operators.approx import PERCENTILE_ACCURACY

MAX_PLAUSIBLE_PLAYERS = 5_000_000
SPIKE_Z = 6.0


def hour_profile(hourly: DataFrame) -> DataFrame:
    """Mean players per game and UTC hour."""
    return hourly.groupBy("appid", "hour_of_day").agg(F.avg("player_count").alias("profile"))


def player_count_forecast(hourly: DataFrame, horizon: int = 24, recent_rows: int = 24) -> DataFrame:
    """Forecast players for the ``horizon`` hours after the latest hour of the data.

    Counts above ``MAX_PLAUSIBLE_PLAYERS`` are junk and teach nothing. Each
    game's hour-of-day profile over all its history is scaled to its latest
    ``recent_rows`` observed hours.
    """
    latest = hourly.agg(F.max("measured_at_hour").alias("last_hour"))
    hourly = hourly.where(F.col("player_count") <= MAX_PLAUSIBLE_PLAYERS)
    w = Window.partitionBy("appid").orderBy(F.desc("measured_at_hour"))
    last_rows = (hourly.select("game_key", "appid", "measured_at_hour", "hour_of_day", "player_count",
                               F.row_number().over(w).alias("_rn"))
                       .where(F.col("_rn") <= recent_rows))
    state = (last_rows.groupBy("game_key", "appid").agg(F.avg("player_count").alias("recent_level"))
                      .join(F.broadcast(latest)))
    profile = hour_profile(hourly)
    level = profile.groupBy("appid").agg(F.avg("profile").alias("profile_level"))
    ahead = state.select("game_key", "appid", "last_hour", "recent_level",
                         F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    ahead = (ahead.withColumn("forecast_hour", F.col("last_hour") + F.make_dt_interval(hours=F.col("step")))
                  .withColumn("hour_of_day", F.hour("forecast_hour")))
    scale = F.when(F.col("profile_level") > 0, F.col("recent_level") / F.col("profile_level")).otherwise(F.lit(1.0))
    forecast = F.coalesce(F.col("profile") * scale, F.col("recent_level"))
    return (ahead.join(profile, ["appid", "hour_of_day"], "left").join(level, "appid", "left")
                 .select("game_key", "appid", "forecast_hour", "hour_of_day", "step",
                         F.round(F.greatest(forecast, F.lit(0.0)), 2).alias("forecast_players"),
                         F.round("recent_level", 2).alias("recent_level")))


def player_anomaly_flags(hourly: DataFrame, spike_z: float = SPIKE_Z) -> DataFrame:
    """Readings that are anomalous for their game, with the baseline and the reason."""
    plausible = hourly.where(F.col("player_count") <= MAX_PLAUSIBLE_PLAYERS)
    median = plausible.groupBy("appid").agg(
        F.percentile_approx("player_count", 0.5, PERCENTILE_ACCURACY).alias("baseline"))
    dev = (plausible.join(median, "appid")
                    .groupBy("appid").agg(F.percentile_approx(F.abs(F.col("player_count") - F.col("baseline")),
                                                              0.5, PERCENTILE_ACCURACY).alias("mad")))
    scored = (hourly.join(median, "appid", "left").join(dev, "appid", "left")
                    .withColumn("spread", F.greatest(F.col("mad") * 1.4826, F.lit(1.0)))
                    .withColumn("robust_z", F.round((F.col("player_count") - F.col("baseline")) / F.col("spread"), 2)))
    flag = (F.when(F.col("player_count") > MAX_PLAUSIBLE_PLAYERS, F.lit("junk"))
             .when((F.col("player_count") == 0) & (F.col("baseline") > 0), F.lit("outage"))
             .when(F.col("robust_z") > spike_z, F.lit("spike"))
             .when(F.col("robust_z") < -spike_z, F.lit("drop")))
    return (scored.withColumn("flag", flag).where(F.col("flag").isNotNull())
                  .select("game_key", "appid", "measured_at_hour", "player_count",
                          F.col("baseline").cast("double").alias("baseline"), "robust_z", "flag"))
