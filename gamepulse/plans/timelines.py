"""What changed over time: names, reputation, and what players did around the changes.

Histories are found in one window pass over all runs instead of a join per run.
Lookups by time (the label in force at an hour, the players of a week) put both
sides into one sorted sequence per app, so no row meets more than its neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions import blank_to_null, event_time, surrogate_key, timestamp_literal
from gamepulse.operators.history import versions
from gamepulse.operators.refine import latest_per_key
from gamepulse.plans import gold
from gamepulse.plans.history import HISTORY_COLUMNS, HISTORY_VALUES, TRACKED
from gamepulse.plans.silver import pick_hourly, review_rows, valid_readings

NO_VALUE = "(none)"


def catalog_name_history(catalog: DataFrame) -> DataFrame:
    """Versions of each app's store name over the catalog runs that list it."""
    listed = catalog.select("appid", event_time("_ingested_at").alias("run_at"), blank_to_null("name").alias("name"),
                            "_loaded_at", "_source_file")
    per_run = latest_per_key(listed, ["appid", "run_at"], ["_loaded_at", "name", "_source_file"])
    return versions(per_run, "appid", "run_at", ["name"]).select(
        "appid", "version", "name", "valid_from", "valid_to", F.col("_source_file").alias("source_file"))


def review_history_at(reviews: DataFrame, runs: Sequence[datetime]) -> DataFrame:
    """The review history that snapshots at ``runs`` would leave, in one job.

    A poll counts from the first run after its load. The newest poll up to a run
    is a running maximum over the runs' own newest polls.
    """
    times = F.array(*[timestamp_literal(run) for run in sorted(runs)])
    polls = review_rows(reviews)
    seen = polls.withColumn("run_at", F.get(F.filter(times, lambda run: run >= F.col("_loaded_at")), F.lit(0)))
    order = ["reviews_updated_at", "_loaded_at", "total_reviews"]
    rest = [c for c in polls.columns if c not in {"appid", *order}]
    newest = (seen.where(F.col("run_at").isNotNull()).groupBy("appid", "run_at")
                  .agg(F.max(F.struct(*order, *rest)).alias("newest")))
    so_far = Window.partitionBy("appid").orderBy("run_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = newest.withColumn("newest", F.max("newest").over(so_far)).select("appid", "run_at", "newest.*")
    return (versions(states.select("run_at", *HISTORY_VALUES), "appid", "run_at", TRACKED)
            .withColumn("updated_at", F.col("valid_from")).withColumn("scd_id", surrogate_key("appid", "valid_from"))
            .select(*HISTORY_COLUMNS))


def label_change_impact(changes: DataFrame, daily: DataFrame, days: int = 7) -> DataFrame:
    """Average players in the ``days`` before and after each change of a review label.

    A week's players are the difference of two running sums over the app's days,
    looked up at the week's two ends.
    """
    changed = F.to_date("changed_at")
    ends = {"before": (-days - 1, -1), "after": (0, days)}
    probes = F.array(*[F.struct(F.lit(side).alias("side"), F.lit(sign).alias("sign"), F.date_add(changed, shift).alias("day"))
                       for side, shifts in ends.items() for sign, shift in zip((-1, 1), shifts)])
    asked = changes.withColumn("probe", F.explode(probes)).select(
        "appid", F.col("probe.day").alias("day"), F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("players"),
        F.struct("changed_at", "old_label", "new_label", "probe.side", "probe.sign").alias("asked"))
    known = daily.select("appid", F.col("measured_date").alias("day"), F.lit(1).cast("long").alias("n"),
                         F.col("avg_players").alias("players"), F.lit(None).cast(asked.schema["asked"].dataType).alias("asked"))
    until = Window.partitionBy("appid").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = (asked.unionByName(known).withColumn("n", F.sum("n").over(until)).withColumn("players", F.sum("players").over(until))
                   .where(F.col("asked").isNotNull()).select("appid", "asked.*", "n", "players"))

    def total(side: str, column: str):
        return F.sum(F.when(F.col("side") == side, F.col("sign") * F.col(column)))

    weeks = totals.groupBy("appid", "changed_at", "old_label", "new_label").agg(
        *[total(side, column).alias(f"{column}_{side}") for side in ends for column in ("n", "players")])
    before, after = (F.when(F.col(f"n_{side}") > 0, F.col(f"players_{side}") / F.col(f"n_{side}")) for side in ends)
    return (weeks.withColumn("players_before", before).withColumn("players_after", after)
                 .select("appid", "changed_at", "old_label", "new_label", F.col("n_before").alias("days_before"),
                         F.col("n_after").alias("days_after"), "players_before", "players_after",
                         F.try_divide((F.col("players_after") - F.col("players_before")) * 100, F.col("players_before"))
                          .alias("change_pct")))


def players_by_reputation(hourly: DataFrame, history: DataFrame) -> DataFrame:
    """Each day's players under every review label, as the labels stood at each hour."""
    label = F.struct(F.col("review_score_desc").alias("label"), "valid_to")
    starts = history.select("appid", F.col("valid_from").alias("at"), F.lit(0).alias("turn"), label.alias("version"))
    hours = hourly.select("appid", F.col("measured_at_hour").alias("at"), F.lit(1).alias("turn"), "measured_date", "player_count")
    so_far = Window.partitionBy("appid").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = (hours.unionByName(starts, allowMissingColumns=True)
                 .withColumn("version", F.last("version", ignorenulls=True).over(so_far)).where(F.col("turn") == 1))
    in_force = F.col("version.valid_to").isNull() | (F.col("version.valid_to") > F.col("at"))
    named = held.withColumn("label", F.coalesce(F.when(in_force, F.col("version.label")), F.lit(NO_VALUE)))
    # Games first: a label's hours combine to a row per game before games are counted.
    per_game = named.groupBy("measured_date", "label", "appid").agg(F.count("*").alias("hours"), F.sum("player_count").alias("players"))
    per_label = per_game.groupBy("measured_date", "label").agg(
        F.count("*").alias("games"), F.sum("hours").alias("game_hours"), F.sum("players").alias("player_hours"))
    day = F.sum("player_hours").over(Window.partitionBy("measured_date"))
    return per_label.withColumn("share", F.try_divide(F.col("player_hours").cast("double"), day.cast("double")))


def genre_weekly_share(daily: DataFrame, dimension: DataFrame) -> DataFrame:
    """Each genre's share of a week's summed average players, and its change from the week before.

    Weeks start on Monday. The change is NULL unless both weeks are observed on all seven days.
    """
    weekly = daily.select("game_key", "measured_date", "avg_players", F.to_date(F.date_trunc("week", "measured_date")).alias("week_start"))
    weeks = weekly.groupBy("week_start").agg(F.count_distinct("measured_date").alias("days"), F.sum("avg_players").alias("all_players"))
    per_game = weekly.groupBy("week_start", "game_key").agg(F.sum("avg_players").alias("players"))
    named = F.array_distinct(F.filter("genres", lambda g: g.isNotNull()))
    genres = F.when(F.size(named) > 0, named).otherwise(F.array(F.lit(NO_VALUE)))
    per_genre = (per_game.join(dimension.select("game_key", F.explode(genres).alias("genre")), "game_key")
                         .groupBy("week_start", "genre").agg(F.sum("players").alias("avg_players_sum")))
    shares = (per_genre.join(weeks, "week_start")
                       .withColumn("share", F.try_divide(F.col("avg_players_sum"), F.col("all_players"))))
    # The week before as a whole decides whether shares compare; a genre without rows had share 0 in it.
    earlier = weeks.select(F.date_add("week_start", 7).alias("week_start"), (
        (F.col("days") == 7) & (F.col("all_players") != 0)).alias("comparable"))
    prior = F.lag(F.struct("week_start", "share")).over(Window.partitionBy("genre").orderBy("week_start"))
    last_share = F.when(F.datediff("week_start", F.col("prior.week_start")) == 7, F.col("prior.share")).otherwise(0.0)
    change = F.when((F.col("days") == 7) & F.coalesce("comparable", F.lit(False)), F.col("share") - last_share)
    return (shares.withColumn("prior", prior).join(earlier, "week_start", "left").withColumn("share_change", change)
                  .select("week_start", "genre", "days", "avg_players_sum", "share", "share_change"))


def late_load_health(sources: dict[str, DataFrame]) -> DataFrame:
    """Per source and load day, how many rows came more than 24 and 48 hours after their event time."""
    parts = []
    for name, rows in sources.items():
        delay = F.unix_micros("_loaded_at") - F.unix_micros(event_time("_ingested_at"))
        late = {hours: F.count_if(delay > hours * 3_600_000_000) for hours in (24, 48)}
        parts.append(rows.groupBy(F.to_date("_loaded_at").alias("load_date")).agg(
            F.count("*").alias("row_count"), late[24].alias("late_24h"), late[48].alias("late_48h"))
            .select(F.lit(name).alias("source"), "load_date", "row_count", "late_24h", "late_48h",
                    (F.col("late_24h") / F.col("row_count")).alias("share_24h"),
                    (F.col("late_48h") / F.col("row_count")).alias("share_48h")))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found


def restated_days(readings: DataFrame, dimension: DataFrame, delay_hours: int = 3) -> DataFrame:
    """Game-days whose figures changed after they were first published, ``delay_hours`` after the day's end."""
    figures = {"hours": "hours_observed", "peak": "peak_players", "avg": "avg_players"}

    def days(valid: DataFrame, ending: str) -> DataFrame:
        daily = gold.daily_activity(gold.hourly_activity(pick_hourly(valid), dimension))
        return daily.select("appid", "measured_date", *[F.col(f).alias(f"{name}_{ending}") for name, f in figures.items()])

    valid = valid_readings(readings)
    published_at = F.date_trunc("day", "measured_at_hour") + F.lit(timedelta(days=1, hours=delay_hours))
    final, published = days(valid, "final"), days(valid.where(F.col("_loaded_at") < published_at), "published")
    same = F.lit(True)
    for name in figures:
        same = same & F.col(f"{name}_published").eqNullSafe(F.col(f"{name}_final"))
    return final.join(published, ["appid", "measured_date"], "left").where(~same).select(
        "appid", "measured_date", *[f"{name}_{ending}" for name in figures for ending in ("published", "final")])
