"""Reports over the star schema: who is playing what, when, and how it moves.

All reports are aggregations and windows over the gold tables. Windows are
partitioned by game or by date; both are bounded (hours per game, games per
day), so no window gathers the whole table into one task. Top-k reports use
``orderBy().limit(k)``, which keeps k rows per input task before merging.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions import growth_pct, percent, timestamp_literal, trim_spaces
from gamepulse.operators import approx
from gamepulse.operators.refine import latest_per_key
from gamepulse.plans.gold import DEFAULT_AS_OF
from gamepulse.plans.silver import review_rows, valid_readings


def _with_dimension(daily: DataFrame, dimension: DataFrame, *cols: str) -> DataFrame:
    return daily.join(dimension.select("game_key", *cols), "game_key", "inner")


def publisher_player_kpis(daily: DataFrame, dimension: DataFrame) -> DataFrame:
    """Players per publisher and day, ranked within the day by summed peaks.

    A game counts once per distinct publisher name; games without publishers
    are left out. ``rank`` is a dense rank, 1 = highest summed peak.
    """
    per_pub = (_with_dimension(daily, dimension, "publishers")
               .select("game_key", "measured_date", "peak_players", "avg_players",
                       F.explode(F.array_distinct("publishers")).alias("publisher")))
    # (game, date) is the daily table's key, so rows per publisher-day are distinct games.
    agg = per_pub.groupBy("publisher", "measured_date").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("peak_players").alias("peak_sum"),
        F.sum("avg_players").alias("avg_sum"))
    day = Window.partitionBy("measured_date").orderBy(F.desc("peak_sum"))
    return agg.withColumn("rank", F.dense_rank().over(day).cast("int"))


def developer_player_kpis(daily: DataFrame, dimension: DataFrame) -> DataFrame:
    """Totals per developer over the whole period."""
    per_dev = (_with_dimension(daily, dimension, "developers")
               .select("game_key", "measured_date", "peak_players", "avg_players",
                       F.explode(F.array_distinct("developers")).alias("developer")))
    return per_dev.groupBy("developer").agg(
        F.count_distinct("game_key").alias("games"),
        F.count(F.lit(1)).alias("days"),
        F.max("peak_players").alias("peak_max"),
        F.avg("avg_players").alias("avg_of_avg"))


def genre_daily_players(daily: DataFrame, dimension: DataFrame) -> DataFrame:
    """Summed daily mean and peak per genre; games without genres go to '(none)'."""
    genres = F.when(F.size("genres") > 0, F.array_distinct("genres")).otherwise(F.array(F.lit("(none)")))
    per_genre = (_with_dimension(daily, dimension, "genres")
                 .select("measured_date", "peak_players", "avg_players",
                         F.explode(genres).alias("genre")))
    return per_genre.groupBy("genre", "measured_date").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("avg_players").alias("avg_players_sum"),
        F.sum("peak_players").alias("peak_players_sum"))


def rating_vs_players(daily: DataFrame, dimension: DataFrame) -> DataFrame:
    """Critic rating next to player figures for matched, rated games."""
    rated = dimension.where(F.col("has_igdb_match") & F.col("igdb_rating").isNotNull())
    joined = daily.select("game_key", "avg_players", "peak_players").join(
        rated.select("game_key", "appid", "igdb_rating", "positive_ratio"), "game_key", "inner")
    band = F.least(F.floor(F.col("igdb_rating") / 10) * 10, F.lit(90)).cast("int")
    return (joined.groupBy("appid", "igdb_rating", "positive_ratio").agg(
                F.count(F.lit(1)).alias("days"),
                F.avg("avg_players").alias("mean_avg_players"),
                F.max("peak_players").alias("max_peak"))
            .select("appid", "igdb_rating", band.alias("rating_band"), "days",
                    "mean_avg_players", "max_peak", "positive_ratio"))


def growing_games(hourly: DataFrame, n: int = 50, min_average: float = 100.0) -> DataFrame:
    """The ``n`` games with the highest growth in their latest observed hour."""
    latest = latest_per_key(hourly.select("appid", "measured_at_hour", "player_count",
                                          "player_growth_pct_hour", "player_count_ma_24h"),
                            ["appid"], ["measured_at_hour"])
    order = [F.desc("player_growth_pct_hour"), F.desc("player_count"), F.asc("appid")]
    top = (latest.where(F.col("player_growth_pct_hour").isNotNull()
                        & (F.col("player_count_ma_24h") >= min_average))
                 .orderBy(*order).limit(n))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "appid", "measured_at_hour", "player_count", "player_growth_pct_hour",
                      "player_count_ma_24h")


def weekday_profile(hourly: DataFrame) -> DataFrame:
    """Mean and maximum players per game and UTC day of week (1 = Sunday)."""
    return hourly.groupBy("appid", "day_of_week").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg("player_count").alias("mean_players"),
        F.max("player_count").alias("max_players"))


def peak_hour_profile(daily: DataFrame) -> DataFrame:
    """How often each UTC hour is a game's peak, over fully observed days."""
    counts = (daily.where(F.col("hours_observed") == 24)
                   .groupBy("appid", "peak_hour_utc").agg(F.count(F.lit(1)).alias("days")))
    per_app = Window.partitionBy("appid")
    return counts.withColumn("share", F.col("days") / F.sum("days").over(per_app))


def daily_player_ranks(daily: DataFrame) -> DataFrame:
    """Rank of each game per day by peak players and its movement since its previous day."""
    day = Window.partitionBy("measured_date").orderBy(F.desc("peak_players"), F.asc("appid"))
    ranked = daily.select("appid", "measured_date", F.row_number().over(day).cast("int").alias("rank"))
    game = Window.partitionBy("appid").orderBy("measured_date")
    return (ranked.withColumn("prev_rank", F.lag("rank").over(game))
                  .withColumn("movement", (F.col("prev_rank") - F.col("rank")).cast("int")))


def daily_player_share(daily: DataFrame) -> DataFrame:
    """Each game's share of the day's summed average players."""
    totals = daily.groupBy("measured_date").agg(F.sum("avg_players").alias("total"))
    return daily.join(totals, "measured_date").select(
        "appid", "measured_date", "avg_players",
        F.when(F.col("total") != 0, F.col("avg_players") / F.col("total")).alias("share"))


def release_year_activity(daily: DataFrame, dimension: DataFrame) -> DataFrame:
    """Activity by release-year cohort; unknown release dates form their own row."""
    joined = _with_dimension(daily, dimension, "release_date")
    return (joined.groupBy(F.year("release_date").alias("release_year")).agg(
        F.count_distinct("game_key").alias("games"),
        F.sum("avg_players").alias("avg_players_sum"),
        F.max("peak_players").alias("peak_max")))


def game_lifetime_summary(hourly: DataFrame) -> DataFrame:
    """First and last hour, all-time peak (earliest if tied) and mean per game."""
    return hourly.groupBy("game_key", "appid").agg(
        F.min("measured_at_hour").alias("first_hour"),
        F.max("measured_at_hour").alias("last_hour"),
        F.count(F.lit(1)).alias("hours"),
        F.max("player_count").alias("peak_players"),
        F.min_by("measured_at_hour", F.struct(-F.col("player_count"), F.col("measured_at_hour")))
         .alias("peak_at"),
        F.avg("player_count").alias("mean_players"))


def game_activity_streaks(hourly: DataFrame) -> DataFrame:
    """Maximal runs of consecutive observed hours per game and the gap before each."""
    game = Window.partitionBy("appid").orderBy("measured_at_hour")
    hour_no = (F.unix_seconds("measured_at_hour") / 3600).cast("bigint")
    islands = (hourly.select("appid", "measured_at_hour")
                     .withColumn("_island", hour_no - F.row_number().over(game)))
    runs = islands.groupBy("appid", "_island").agg(
        F.min("measured_at_hour").alias("run_start"),
        F.max("measured_at_hour").alias("run_end"),
        F.count(F.lit(1)).alias("hours"))
    prev_end = F.lag("run_end").over(Window.partitionBy("appid").orderBy("run_start"))
    gap = ((F.unix_seconds("run_start") - F.unix_seconds(prev_end)) / 3600 - 1).cast("bigint")
    return runs.select("appid", "run_start", "run_end", "hours", gap.alias("gap_before"))


def cross_source_name_conflicts(dimension: DataFrame, metadata: DataFrame) -> DataFrame:
    """Matched games whose metadata name and store name differ beyond case and outer spaces."""
    names = dimension.where(F.col("has_igdb_match")).select("appid", "steam_name").join(
        metadata.where(F.col("game_name").isNotNull())
                .select("appid", F.col("game_name").alias("igdb_name")), "appid", "inner")
    differ = F.lower(trim_spaces("steam_name")) != F.lower(trim_spaces("igdb_name"))
    return names.where(differ).select("appid", "steam_name", "igdb_name")


def catalog_changes(catalog: DataFrame) -> DataFrame:
    """Apps added, removed and renamed between consecutive catalog runs.

    A run is the set of rows sharing one ``_ingested_at``. Each run is joined
    to the run before it on (run number, appid), so the comparison is a
    distributed full outer join and never collects a run.
    """
    per_run = (catalog.where(F.col("appid").isNotNull())
                      .select(F.col("_ingested_at").try_cast("timestamp").alias("run_at"), "appid",
                              F.when(trim_spaces("name") != "", trim_spaces("name")).alias("name"))
                      .groupBy("run_at", "appid").agg(F.max("name").alias("name")))
    runs = (per_run.select("run_at").distinct()
                   .withColumn("run_no", F.row_number().over(Window.orderBy("run_at"))))
    numbered = per_run.join(runs, "run_at", "inner")
    later = numbered.select("run_no", "appid", F.col("run_at").alias("run_at"),
                            F.col("name").alias("new_name"), F.lit(True).alias("_in_new"))
    earlier = numbered.select((F.col("run_no") + 1).alias("run_no"), "appid",
                              F.col("name").alias("old_name"), F.lit(True).alias("_in_old"))
    # The inner join on run number drops run 1 (no earlier run) and the shifted
    # copy of the last run (no later run).
    pairs = (later.join(earlier, ["run_no", "appid"], "full_outer")
                  .join(runs.select("run_no", F.col("run_at").alias("_run_at")), "run_no", "inner")
                  .where(F.col("run_no") > 1))
    change = (F.when(F.col("_in_old").isNull(), F.lit("added"))
                .when(F.col("_in_new").isNull(), F.lit("removed"))
                .when(~F.col("old_name").eqNullSafe(F.col("new_name")), F.lit("renamed")))
    return (pairs.withColumn("change", change).where(F.col("change").isNotNull())
                 .select(F.col("_run_at").alias("run_at"), "appid", "change",
                         F.when(F.col("change") != "added", F.col("old_name")).alias("old_name"),
                         F.when(F.col("change") != "removed", F.col("new_name")).alias("new_name")))


def metadata_match_rate(dimension: DataFrame, watched: DataFrame) -> DataFrame:
    """Share of dimension games with metadata, overall and among watched apps."""
    flagged = dimension.select("appid", "has_igdb_match").join(
        watched.select("appid").distinct().withColumn("_watched", F.lit(True)), "appid", "left")
    w = F.coalesce(F.col("_watched"), F.lit(False))
    totals = flagged.agg(
        F.count(F.lit(1)).alias("g_all"),
        F.count_if(F.col("has_igdb_match")).alias("m_all"),
        F.count_if(w).alias("g_w"),
        F.count_if(w & F.col("has_igdb_match")).alias("m_w"))
    rows = totals.select(F.explode(F.array(
        F.struct(F.lit("all").alias("scope"), F.col("g_all").alias("games"), F.col("m_all").alias("matched")),
        F.struct(F.lit("watched").alias("scope"), F.col("g_w").alias("games"), F.col("m_w").alias("matched")),
    )).alias("r")).select("r.*")
    return rows.withColumn("match_rate", F.when(F.col("games") > 0, F.col("matched") / F.col("games")))


def watchlist_silent_apps(readings: DataFrame, watched: DataFrame,
                          as_of: datetime | None = None, hours: int = 24) -> DataFrame:
    """Watched apps without a reading in the ``hours`` before ``as_of``, and their last hour."""
    end = as_of or DEFAULT_AS_OF
    start_lit = timestamp_literal(end - timedelta(hours=hours))
    end_lit = timestamp_literal(end)
    seen = (readings.where(F.col("measured_at_hour") < end_lit)
                    .groupBy("appid").agg(
                        F.max("measured_at_hour").alias("last_hour"),
                        F.max(F.col("measured_at_hour") >= start_lit).alias("_recent")))
    return (watched.select("appid").distinct().join(seen, "appid", "left")
                   .where(~F.coalesce(F.col("_recent"), F.lit(False)))
                   .select("appid", "last_hour"))


def review_ratio_trend(reviews: DataFrame) -> DataFrame:
    """Daily positive ratio per app from its last poll of the day, and the change."""
    daily = daily_review_picks(reviews)
    ratio = daily.select("appid", "poll_date", "total_reviews",
                         percent("total_positive", "total_reviews").alias("ratio"))
    prev = F.lag("ratio").over(Window.partitionBy("appid").orderBy("poll_date"))
    return ratio.withColumn("ratio_change", (F.col("ratio") - prev).cast("decimal(28,2)"))


def orphan_readings(readings: DataFrame, apps: DataFrame) -> DataFrame:
    """Apps with hourly readings but no current catalog entry.

    Readings are reduced to one row per app before the anti-join.
    """
    per_app = readings.groupBy("appid").agg(
        F.count(F.lit(1)).alias("hours"),
        F.min("measured_at_hour").alias("first_hour"),
        F.max("measured_at_hour").alias("last_hour"))
    return per_app.join(apps.select("appid"), "appid", "left_anti")


def late_reading_backfill(readings: DataFrame, hours: int = 48) -> DataFrame:
    """Hourly readings loaded more than ``hours`` after their hour, with the delay."""
    delay_us = F.unix_micros("_loaded_at") - F.unix_micros("measured_at_hour")
    return (readings.where(delay_us > F.lit(hours * 3600 * 1_000_000))
                    .select("appid", "measured_at_hour", "_loaded_at",
                            F.floor(delay_us / F.lit(3600 * 1_000_000)).cast("bigint").alias("delay_hours")))


def daily_coverage_gaps(daily: DataFrame, expected_hours: int = 24) -> DataFrame:
    """Game-days observed for fewer (or more) hours than expected."""
    return (daily.where(F.col("hours_observed") != expected_hours)
                 .select("game_key", "appid", "measured_date", "hours_observed",
                         (F.lit(expected_hours) - F.col("hours_observed")).cast("bigint").alias("missing_hours")))


def top_played(daily: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` games with the highest peak on the latest day, in rank order."""
    latest_day = daily.agg(F.max("measured_date").alias("measured_date"))
    order = [F.desc("peak_players"), F.asc("appid")]
    # The latest-day aggregate is exactly one row.
    top = (daily.join(F.broadcast(latest_day), "measured_date", "inner")
                .select("appid", "game_key", "peak_players").orderBy(*order).limit(n))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "appid", "game_key", "peak_players")


def approx_daily_percentiles(readings: DataFrame) -> DataFrame:
    """Approximate median and 95th percentile of hourly players per app and day."""
    p = approx.percentiles(readings, ["appid", "measured_date"], "player_count",
                           {"p50": 0.5, "p95": 0.95})
    return p.select("appid", "measured_date", "hours", "p50", "p95")


def approx_distinct_coverage(raw_readings: DataFrame) -> DataFrame:
    """Per day: estimated distinct apps and app-hours with valid readings, exact reading count."""
    valid = valid_readings(raw_readings).withColumn("measured_date", F.to_date("measured_at"))
    return valid.groupBy("measured_date").agg(
        approx.distinct_estimate(F.col("appid")).cast("bigint").alias("apps_est"),
        approx.distinct_estimate(F.struct("appid", "measured_at_hour")).cast("bigint").alias("app_hours_est"),
        F.count(F.lit(1)).alias("readings"))


def approx_top_games(readings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` apps with the most player-hours over the whole period."""
    return approx.top_by_sum(readings, "appid", "player_count", k, "player_hours_est")


def daily_review_picks(reviews: DataFrame) -> DataFrame:
    """Each app's last review poll of each UTC day (ties as for the current reviews)."""
    polls = review_rows(reviews).withColumn("poll_date", F.to_date("reviews_updated_at"))
    return latest_per_key(polls.select("appid", "poll_date", "reviews_updated_at", "_loaded_at",
                                       "total_positive", "total_reviews"),
                          ["appid", "poll_date"], ["reviews_updated_at", "_loaded_at", "total_reviews"])


def review_velocity(reviews: DataFrame, daily: DataFrame) -> DataFrame:
    """Reviews gained between an app's polled days, next to its players that day.

    ``reviews_per_1k_players`` relates new reviews to the day's average players,
    a rough measure of how vocal a game's audience is.
    """
    picks = daily_review_picks(reviews).select("appid", "poll_date", "total_reviews")
    game = Window.partitionBy("appid").orderBy("poll_date")
    gained = (picks.withColumn("reviews_gained", F.col("total_reviews") - F.lag("total_reviews").over(game))
                   .withColumn("days_since_prev", F.datediff("poll_date", F.lag("poll_date").over(game))))
    players = daily.select("appid", F.col("measured_date").alias("poll_date"), "avg_players")
    per_1k = F.when(F.col("avg_players") > 0,
                    F.round(F.col("reviews_gained") * 1000 / F.col("avg_players"), 4))
    return (gained.join(players, ["appid", "poll_date"], "left")
                  .select("appid", "poll_date", "total_reviews", "reviews_gained", "days_since_prev",
                          "avg_players", per_1k.alias("reviews_per_1k_players")))


def game_retention_cohorts(daily: DataFrame, after_days: tuple[int, ...] = (1, 7, 14)) -> DataFrame:
    """Games grouped by the week of their first observed day, and how many are seen again later.

    ``active_after_<n>d`` counts the cohort's games with a daily row at least n
    days after their first one. It is NULL for cohorts whose youngest game was
    first seen less than n days before the data ends.
    """
    spans = daily.groupBy("appid").agg(F.min("measured_date").alias("first_date"),
                                       F.max("measured_date").alias("last_date"))
    cohort = spans.withColumn("cohort_week", F.to_date(F.date_trunc("week", "first_date")))
    aggs = [F.count(F.lit(1)).alias("games")]
    for n in after_days:
        seen = F.count_if(F.datediff("last_date", "first_date") >= n)
        old_enough = F.datediff(F.max("data_end"), F.max("first_date")) >= n
        aggs.append(F.when(old_enough, seen).alias(f"active_after_{n}d"))
    data_end = spans.agg(F.max("last_date").alias("data_end"))
    out = cohort.join(F.broadcast(data_end)).groupBy("cohort_week").agg(*aggs)
    return out.withColumn("share_after_7d", F.col("active_after_7d") / F.col("games")) \
        if 7 in after_days else out


def publisher_weekly_momentum(daily: DataFrame, dimension: DataFrame) -> DataFrame:
    """Week-over-week change of each publisher's summed daily peaks, ranked within the week.

    Weeks start on Monday. The change compares with the publisher's previous
    week that has rows, and is NULL if the data cover only a part of either
    week; ``momentum_rank`` orders a week's publishers by that change (largest
    first, publishers without a change last, then by name).
    """
    per_pub = (_with_dimension(daily, dimension, "publishers")
               .select("game_key", "peak_players",
                       F.to_date(F.date_trunc("week", "measured_date")).alias("week_start"),
                       F.explode(F.array_distinct("publishers")).alias("publisher")))
    weekly = per_pub.groupBy("publisher", "week_start").agg(
        F.count_distinct("game_key").alias("games"),
        F.sum("peak_players").alias("peak_sum"))
    span = daily.agg(F.min("measured_date").alias("_first"), F.max("measured_date").alias("_last"))
    whole = (F.col("week_start") >= F.col("_first")) & (F.date_add("week_start", 6) <= F.col("_last"))
    by_week = Window.partitionBy("publisher").orderBy("week_start")
    # The span of the data is exactly one row.
    moved = (weekly.join(F.broadcast(span)).withColumn("_whole", whole)
                   .withColumn("prev_peak_sum", F.lag("peak_sum").over(by_week))
                   .withColumn("_comparable", F.col("_whole") & F.lag("_whole").over(by_week))
                   .withColumn("change_pct", F.when(F.col("_comparable"), growth_pct("peak_sum", "prev_peak_sum")))
                   .drop("_first", "_last", "_whole", "_comparable"))
    week = Window.partitionBy("week_start").orderBy(F.desc_nulls_last("change_pct"), F.asc("publisher"))
    return moved.withColumn("momentum_rank", F.row_number().over(week).cast("int"))
