"""Continuous player-count aggregates from the bronze reading stream.

The stream's micro-batches are merged into stored tables with ``foreachBatch``.
Each batch re-chooses the hourly reading of every app-hour it touches together
with the stored choice, so retries and readings arriving days late are absorbed
with no watermark and no limit on lateness; the state is the stored table
itself, not an in-memory state store. The derived outputs (hourly totals,
daily peaks, trailing coverage) are recomputed only for the dates a batch
touched. Every step is an idempotent merge, so replaying a batch after a
failure or a restart gives the same tables.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamepulse.functions import timestamp_literal, utc_date
from gamepulse.plans import silver
from gamepulse.sources.tables import PartitionedTable

OUTPUTS = ("hourly", "totals", "peaks", "coverage")
_ONE_DAY = timedelta(days=1)


class ReadingStreamTables:
    """The stored outputs of the readings stream under one root."""

    def __init__(self, spark: SparkSession, root: str):
        r = root.rstrip("/")
        self.spark = spark
        self.hourly = PartitionedTable(spark, f"{r}/hourly_readings", "measured_date", silver.HOURLY_READINGS_KEY)
        self.totals = PartitionedTable(spark, f"{r}/hourly_totals", "measured_date", ["measured_at_hour"])
        self.peaks = PartitionedTable(spark, f"{r}/daily_peaks", "measured_date", ["appid", "measured_date"])
        self.coverage = PartitionedTable(spark, f"{r}/coverage", "window_date", ["window_end"])


def hourly_totals(hourly: DataFrame) -> DataFrame:
    """Apps with a reading and their summed players per clock hour."""
    return hourly.groupBy("measured_date", "measured_at_hour").agg(
        F.count(F.lit(1)).alias("apps"), F.sum("player_count").alias("total_players"))


def daily_peaks(hourly: DataFrame) -> DataFrame:
    """Observed hours, peak and trough per app and day."""
    return hourly.groupBy("appid", "measured_date").agg(
        F.count(F.lit(1)).alias("hours_observed"), F.max("player_count").alias("peak_players"),
        F.min("player_count").alias("trough_players"))


def trailing_coverage(hourly: DataFrame, window_hours: int = 24, min_hours: int = 20) -> DataFrame:
    """Per window end E: distinct hours and apps with E - window <= hour < E.

    An app counts from its first reading until a window's length after the last
    one before a longer gap, so only these starts and ends are summed up. Windows
    with no rows are not produced here.
    """
    span, hour = F.make_dt_interval(hours=F.lit(window_hours)), F.col("measured_at_hour")
    of_app = Window.partitionBy("appid").orderBy("measured_at_hour")
    stays = (hourly.select("appid", "measured_at_hour")
                   .withColumns({"before": F.lag(hour).over(of_app), "after": F.lead(hour).over(of_app)})
                   .select("appid", hour.alias("first"), (hour + span).alias("last"),
                           (F.col("before").isNull() | (hour > F.col("before") + span)).alias("starts"),
                           (F.col("after").isNull() | (F.col("after") > hour + span)).alias("stops")))
    known = F.col("appid").isNotNull()
    starts = stays.groupBy(F.col("first").alias("at")).agg(
        F.count_if(F.col("starts") & known).alias("change"))
    stops = stays.where(F.col("stops") & known).groupBy(F.col("last").alias("at")).agg(
        (-F.count(F.lit(1))).alias("change"))
    # From here on there are a few rows per hour, however many apps there are.
    ends = F.transform(F.sequence(F.lit(1), F.lit(window_hours)), lambda i: F.col("at") + F.make_dt_interval(hours=i))
    windows = starts.select(F.explode(ends).alias("at")).groupBy("at").agg(F.count(F.lit(1)).alias("hours_loaded"))
    earlier = Window.orderBy(F.unix_timestamp("at")).rangeBetween(Window.unboundedPreceding, -1)
    return (starts.unionByName(stops).unionByName(windows, allowMissingColumns=True)
            .withColumn("games", F.sum("change").over(earlier)).where("hours_loaded is not null")
            .select(F.col("at").alias("window_end"), "hours_loaded", F.coalesce("games", F.lit(0)).alias("games"))
            .withColumn("passed", F.col("hours_loaded") >= min_hours)
            .withColumn("window_date", F.to_date("window_end")))


def merge_batch(tables: ReadingStreamTables, batch: DataFrame, outputs=OUTPUTS) -> list:
    """Merge one micro-batch of bronze readings and refresh the derived outputs."""
    candidates = silver.valid_readings(batch)
    dates = [r[0] for r in candidates.select(utc_date("measured_at_hour").alias("d")).distinct().collect()]
    if not dates:
        return []
    pool = candidates
    if tables.hourly.exists():
        # A date is rewritten in full anyway, so all its stored rows compete again.
        pool = candidates.unionByName(tables.hourly.read().where(F.col("measured_date").isin(dates)).select(*candidates.columns))
    touched = tables.hourly.merge(silver.pick_hourly(pool), dates, replace_partitions=True)
    stored = tables.hourly.read()
    if "totals" in outputs:
        tables.totals.merge(hourly_totals(stored.where(F.col("measured_date").isin(touched))), touched,
                            replace_partitions=True)
    if "peaks" in outputs:
        tables.peaks.merge(daily_peaks(stored.where(F.col("measured_date").isin(touched))), touched,
                           replace_partitions=True)
    if "coverage" in outputs:
        # Rows of a date feed windows ending that date and the next; those windows read the day before too.
        ends = sorted({d for t in touched for d in (t, t + _ONE_DAY)})
        reads = sorted({d for e in ends for d in (e - _ONE_DAY, e)})
        windows = trailing_coverage(stored.where(F.col("measured_date").isin(reads)))
        tables.coverage.merge(windows.where(F.col("window_date").isin(ends)), ends, replace_partitions=True)
    return touched


def run_readings_stream(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str,
                        outputs=OUTPUTS) -> ReadingStreamTables:
    """Process every pending micro-batch of ``stream`` into the stored outputs, then stop."""
    tables = ReadingStreamTables(spark, root)
    query = (stream.writeStream
                   .foreachBatch(lambda df, _batch_id: merge_batch(tables, df, outputs))
                   .option("checkpointLocation", checkpoint)
                   .trigger(availableNow=True)
                   .start())
    query.awaitTermination()
    return tables


def coverage_over(spark: SparkSession, coverage: DataFrame, first_end: datetime, last_end: datetime) -> DataFrame:
    """Coverage for every whole-hour window end in a range; empty windows give 0, 0, false."""
    ends = spark.range(1).select(F.explode(F.sequence(timestamp_literal(first_end), timestamp_literal(last_end),
                                                      F.make_dt_interval(hours=F.lit(1)))).alias("window_end"))
    return (ends.join(coverage.select("window_end", "hours_loaded", "games", "passed"), "window_end", "left")
                .select("window_end",
                        F.coalesce("hours_loaded", F.lit(0)).cast("bigint").alias("hours_loaded"),
                        F.coalesce("games", F.lit(0)).cast("bigint").alias("games"),
                        F.coalesce("passed", F.lit(False)).alias("passed")))
