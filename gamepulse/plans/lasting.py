"""The scheduled run: bring lasting silver and gold tables up to date with new loads.

A run takes in the bronze rows loaded since the last one. It re-picks the app-hours
they concern, merges them into the newest catalog, metadata and review rows, and
then recomputes only what can differ: per app, from its first changed hour to the
23rd observed hour after its last one, with the 23 hours before as context. A small
index of observed hours per app and day tells which dates hold those hours, so no
other date of the readings or the fact is read. All tables change together when the
run ends; a run without new loads changes nothing. The first run builds everything.

``reprocess`` removes withdrawn readings in the same way.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions import timestamp_literal
from gamepulse.operators.quality import enforce
from gamepulse.plans import gold, monitoring, silver
from gamepulse.plans.incremental import CONTEXT_ROWS
from gamepulse.plans.refresh import DIMENSION_COLUMNS, TABLE_DESCRIPTIONS
from gamepulse.sources.bronze import Tables
from gamepulse.sources.table_set import NO_CHANGE, Change, TableSet

REPORTED = ["hourly_readings", "game_dimension", "hourly_activity", "daily_activity"]
COLUMN_DESCRIPTIONS = {
    "appid": "Store app id.",
    "game_key": "MD5 of the app id's decimal text.",
    "player_count": "Players at the hour's last valid reading.",
    "api_result_code": "Result code of the poll; 1 is valid.",
    "measured_at": "Time of the reading, UTC.",
    "measured_at_hour": "Start of the clock hour, UTC.",
    "measured_date": "UTC date.",
    "_source_file": "Landing file of the reading.",
    "_loaded_at": "Time the reading reached bronze.",
    "hour_of_day": "Hour, 0 to 23.",
    "day_of_week": "1 for Sunday to 7 for Saturday.",
    "player_count_prev_hour": "Players at the previous observed hour.",
    "player_delta_hour": "Change since the previous observed hour.",
    "player_count_ma_24h": "Mean players of this and up to 23 earlier observed hours.",
    "player_growth_pct_hour": "Change since the previous observed hour in percent.",
    "hours_observed": "Hours with a valid reading.",
    "peak_players": "Highest hourly players.",
    "trough_players": "Lowest hourly players.",
    "avg_players": "Mean hourly players, whole number.",
    "peak_hour_utc": "Earliest hour of the peak.",
}
BEGINNING = "0001-01-01"
END = "9999-12-31"


def _update(store: TableSet, name: str, content: DataFrame, keys: list[str], dates: list[date] | None = None,
            **options) -> Change:
    columns = DIMENSION_COLUMNS if name == "game_dimension" else COLUMN_DESCRIPTIONS
    return store.update(name, content, keys, dates, description=TABLE_DESCRIPTIONS.get(name, ""), columns=columns, **options)


def _dates(df: DataFrame, column: str = "measured_date") -> list[date]:
    """The distinct dates of a change; one value per date reaches the Spark driver."""
    return [row[0] for row in df.select(column).distinct().collect()]


def update_readings(store: TableSet, loaded: DataFrame) -> Change:
    """Merge newly loaded bronze readings into hourly_readings."""
    valid = silver.valid_readings(loaded).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        dates = _dates(valid.select(F.to_date("measured_at_hour").alias("measured_date")))
        known = valid
        if "hourly_readings" in store.schemas:
            known = valid.unionByName(store.read("hourly_readings", dates).drop("measured_date"), allowMissingColumns=True)
        return _update(store, "hourly_readings", silver.pick_hourly(known), silver.HOURLY_READINGS_KEY, dates)
    finally:
        valid.unpersist()


def update_dimension(store: TableSet, catalog: DataFrame, metadata: DataFrame, reviews: DataFrame, run_at: datetime) -> Change:
    """Merge newly loaded rows into each app's newest ones and rebuild the dimension if any changed."""
    changes = []
    for name, rows, newest in (("newest_catalog_rows", silver.catalog_rows(catalog), silver.newest_catalog_rows),
                               ("newest_metadata_rows", silver.metadata_rows(metadata), silver.newest_metadata_rows),
                               ("newest_review_rows", silver.review_rows(reviews), silver.newest_review_rows)):
        if name in store.schemas:
            if rows.isEmpty():
                continue
            rows = rows.unionByName(store.read(name))
        changes.append(_update(store, name, newest(rows), ["appid"]))
    if not any(changes) and "game_dimension" in store.schemas:
        return NO_CHANGE
    games = gold.game_dimension(silver.named_apps(store.read("newest_catalog_rows")),
                                store.read("newest_metadata_rows"),
                                silver.with_positive_ratio(store.read("newest_review_rows")), run_at)
    return _update(store, "game_dimension", games, ["appid"], ignore=["updated_at"])


def _reach(days: DataFrame, spans: DataFrame) -> DataFrame:
    """(appid, measured_date, first): the dates that each app's recomputation reads.

    ``days`` counts observed hours per app and date; ``spans`` has each app's
    first and last changed hour. Besides the dates between them, an app needs
    as many before and after as hold CONTEXT_ROWS hours.
    """
    before = F.col("measured_date") < F.to_date("first")
    after = F.col("measured_date") > F.to_date("last")
    by_date = Window.partitionBy("appid")
    nearer = (Window.unboundedPreceding, -1)
    behind = F.sum(F.when(before, F.col("hours"))).over(by_date.orderBy(F.desc("measured_date")).rowsBetween(*nearer))
    ahead = F.sum(F.when(after, F.col("hours"))).over(by_date.orderBy("measured_date").rowsBetween(*nearer))
    closer = F.coalesce(F.when(before, behind).when(after, ahead), F.lit(0))
    return (days.join(spans, "appid").withColumn("closer", closer).where(F.col("closer") < CONTEXT_ROWS)
                .select("appid", "measured_date", "first", "last"))


def update_activity(store: TableSet, readings: Change, members: DataFrame | None) -> tuple[Change, Change]:
    """Bring the hourly fact and the daily summary in line with changed readings and games.

    ``members`` holds the apps that entered or left the dimension as (appid,
    entered), or is None if there are none.
    """
    if readings.dates:
        hours = store.read("hourly_readings", readings.dates).groupBy("appid", "measured_date").agg(F.count("*").alias("hours"))
        _update(store, "observed_days", hours, ["appid", "measured_date"], readings.dates)
    games = store.read("game_dimension").select("game_key", "appid")
    spans, gone, dates = None, None, set(readings.dates)
    if readings:
        spans = (readings.keys.join(games, "appid", "left_semi").groupBy("appid")
                 .agg(F.min("measured_at_hour").alias("first"), F.max("measured_at_hour").alias("last")))
    if members is not None:
        whole = members.where("entered").select("appid", F.lit(BEGINNING).cast("timestamp").alias("first"),
                                                F.lit(END).cast("timestamp").alias("last"))
        spans = whole if spans is None else spans.unionByName(whole)
        gone = members.where(~F.col("entered")).select("appid")
        dates |= set(_dates(store.read("observed_days").join(gone, "appid", "left_semi")))
    if spans is None:
        return NO_CHANGE, NO_CHANGE
    spans = (spans.groupBy("appid").agg(F.min("first").alias("first"), F.max("last").alias("last"))
                  .persist(StorageLevel.MEMORY_AND_DISK))
    reach = _reach(store.read("observed_days"), spans).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        dates = sorted(dates | set(_dates(reach.where(F.col("measured_date") >= F.to_date("first")))))
        scope = (store.read("hourly_readings", _dates(reach)).select("appid", "measured_at_hour", "measured_date", "player_count")
                      .join(reach.select("appid", "measured_date", "first"), ["appid", "measured_date"]).join(games, "appid"))
        fact = gold.hourly_trends(scope, extra=["first"]).where(F.col("measured_at_hour") >= F.col("first")).drop("first")
        if "hourly_activity" in store.schemas:
            # Recomputed hours replace the stored ones of the same app; all others of these dates stay.
            until = reach.groupBy("appid").agg(F.max("measured_date").alias("reached"))
            redone = spans.join(until, "appid", "left").select(
                "appid", "first", F.greatest("reached", F.to_date("last")).alias("until"))
            kept = store.read("hourly_activity", dates).join(redone, "appid", "left").where(
                F.col("first").isNull() | (F.col("measured_at_hour") < F.col("first")) | (F.col("measured_date") > F.col("until")))
            kept = kept.drop("first", "until")
            if gone is not None:
                kept = kept.join(gone, "appid", "left_anti")
            fact = fact.unionByName(kept)
        hourly = _update(store, "hourly_activity", fact, gold.HOURLY_ACTIVITY_KEY, dates)
    finally:
        reach.unpersist()
        spans.unpersist()
    summary = gold.daily_activity(store.read("hourly_activity", hourly.dates))
    return hourly, _update(store, "daily_activity", summary, gold.DAILY_ACTIVITY_KEY, hourly.dates)


def _run(store: TableSet, run_at: datetime, take_in: Callable[[], tuple[Change, Change]],
         before_publishing: Callable[[], None] = lambda: None) -> DataFrame:
    """Apply changes of readings and games, pass them on to gold and publish; returns the counts per table."""
    before = {name: store.rows(name) for name in REPORTED}
    readings, games = take_in()
    members = None
    if games.inserted or games.removed:
        members = games.keys.where(F.col("change") != "changed").select("appid", (F.col("change") == "inserted").alias("entered"))
    hourly, daily = update_activity(store, readings, members)
    changes = dict(zip(REPORTED, (readings, games, hourly, daily)))
    before_publishing()
    if any(changes.values()) or store.taken_in is None or _micros(run_at) > store.taken_in:
        store.publish(run_at)
    rows = [(name, before[name], store.rows(name), c.inserted, c.changed, c.removed) for name, c in changes.items()]
    return store.spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, "
                                             "inserted bigint, changed bigint, removed bigint")


def _micros(at: datetime) -> int:
    return round((at if at.tzinfo else at.replace(tzinfo=timezone.utc)).timestamp() * 1_000_000)


def newly_loaded(store: TableSet, df: DataFrame, run_at: datetime) -> DataFrame:
    """Bronze rows loaded since the store's last run and before ``run_at``."""
    new = df.where(F.col("_loaded_at") < timestamp_literal(run_at))
    return new if store.taken_in is None else new.where(F.col("_loaded_at") >= F.timestamp_micros(F.lit(store.taken_in)))


def scheduled_run(store: TableSet, bronze: Tables, run_at: datetime, least_hours: int = 20,
                  before_publishing: Callable[[], None] = lambda: None) -> DataFrame:
    """Take in the rows loaded since the last run and before ``run_at``.

    ``before_publishing`` sees the new tables in ``store`` while all others still
    see the old ones; if it raises, nothing changes.
    Returns one row per table: its rows before and after, and how many were
    inserted, changed and removed. Raises CoverageError, with the tables already
    published, if the last 24 hours hold fewer than ``least_hours`` distinct hours.
    """
    with store.writing():
        if store.taken_in is not None and _micros(run_at) < store.taken_in:
            raise ValueError(f"run time {run_at} is earlier than the last run")

        def loaded(df: DataFrame) -> DataFrame:
            return newly_loaded(store, df, run_at)

        report = _run(store, run_at, lambda: (
            update_readings(store, loaded(bronze.readings())),
            update_dimension(store, loaded(bronze.catalog()), loaded(bronze.metadata()), loaded(bronze.reviews()), run_at)),
            before_publishing)
        recent = store.read("hourly_activity", [run_at.date() - timedelta(days=back) for back in (0, 1)])
        gate = monitoring.coverage_gate(recent, run_at, least_hours).first()
    enforce(gate)
    return report


def reprocess(store: TableSet, remaining: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """Remove withdrawn bronze readings from the tables; returns the counts per table.

    ``remaining`` is bronze without them. Each app-hour that the withdrawn rows
    concern is picked again from the remaining rows, or disappears. A repeated
    call changes nothing.
    """
    with store.writing():
        run_at = datetime.fromtimestamp(store.taken_in / 1_000_000, timezone.utc).replace(tzinfo=None)

        def take_in() -> tuple[Change, Change]:
            hours = silver.valid_readings(withdrawn).select(*silver.HOURLY_READINGS_KEY).distinct().persist(StorageLevel.MEMORY_AND_DISK)
            try:
                dates = _dates(hours.select(F.to_date("measured_at_hour").alias("measured_date")))
                if not dates:
                    return NO_CHANGE, NO_CHANGE
                # Event times are texts that start with the local date, at most a day from the UTC date.
                day = F.substring("_ingested_at", 1, 10)
                near = remaining.where((F.col("_ingested_at") >= str(min(dates) - timedelta(days=1)))
                                       & (day <= str(max(dates) + timedelta(days=1)))
                                       & (F.col("_loaded_at") < timestamp_literal(run_at)))
                again = silver.pick_hourly(silver.valid_readings(near).join(hours, silver.HOURLY_READINGS_KEY, "left_semi"))
                others = store.read("hourly_readings", dates).join(hours, silver.HOURLY_READINGS_KEY, "left_anti")
                content = others.unionByName(again, allowMissingColumns=True)
                return _update(store, "hourly_readings", content, silver.HOURLY_READINGS_KEY, dates), NO_CHANGE
            finally:
                hours.unpersist()

        return _run(store, run_at, take_in)
