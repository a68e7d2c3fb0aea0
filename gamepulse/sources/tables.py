"""Stored tables: views, full replacements, versioned swaps and partition merges.

All stored tables are Parquet folders. Writes that replace data either go to
a new folder that a run log then points at (versioned tables), or rewrite only
the touched partitions with dynamic partition overwrite (merged tables).
There is no transaction log: one writer at a time is assumed, and every run
is idempotent so a failed run can simply be rerun.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from gamepulse.functions import timestamp_literal

# Partitions that a task writes side by side where ``unsorted_writes`` holds; with more, Spark sorts the rest.
OPEN_PARTITIONS = 4


def save_view(df: DataFrame, name: str) -> None:
    """Publish a plan under a name; it is re-evaluated on every read."""
    df.createOrReplaceTempView(name)


def with_descriptions(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Attach column descriptions; Parquet keeps them in the stored schema."""
    for name, text in columns.items():
        if name in df.columns:
            df = df.withMetadata(name, {"comment": text})
    return df


def replace_table(df: DataFrame, path: str, description: str = "",
                  columns: dict[str, str] | None = None, partition_by: list[str] | None = None) -> None:
    """Rebuild a table in full, keeping the table and column descriptions."""
    out = with_descriptions(df, columns or {})
    if partition_by:
        out = out.hint("rebalance", *partition_by)
    writer = out.write.mode("overwrite").option("parquet.summary.metadata.level", "NONE")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if description:
        spark = df.sparkSession
        spark.createDataFrame([(description,)], "description string").coalesce(1) \
             .write.mode("overwrite").json(f"{path}_description")


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Partitioned writes within it don't sort a task's rows first: for tasks whose rows fall into a few partitions.

    A sort holds all rows of a task in memory, however large the file they come from.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(OPEN_PARTITIONS))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """A stored table with its columns widened across files (added columns read NULL)."""
    return spark.read.option("mergeSchema", "true").parquet(path)


class VersionedTable:
    """A table whose every run writes a new folder; a run log names the current one.

    Old versions are never overwritten in place, so a failed run leaves the
    current version intact. Runs must not go back in time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_runs"
        self._last = None

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.log_path)
        except AnalysisException:
            return None

    @staticmethod
    def _micros(run_at: datetime) -> int:
        if run_at.tzinfo is None:
            run_at = run_at.replace(tzinfo=timezone.utc)
        return int(run_at.timestamp() * 1_000_000)

    def last_run(self):
        """(run time in UTC microseconds, path) of the current version, or None."""
        if self._last is not None:
            return self._last
        log = self._log()
        if log is None:
            return None
        row = log.orderBy(F.desc("run_us"), F.desc("written_at")).select("run_us", "path").first()
        return (row["run_us"], row["path"]) if row else None

    def current(self) -> DataFrame | None:
        last = self.last_run()
        return self.spark.read.parquet(last[1]) if last else None

    def before(self, run_at: datetime) -> DataFrame | None:
        """The version that a run at ``run_at`` starts from: that of the newest earlier run.

        A repeated run thus replaces its first try instead of building on it.
        """
        at, last = self._micros(run_at), self.last_run()
        if last is None or last[0] < at:
            return self.current()
        row = (self._log().where(F.col("run_us") < at).orderBy(F.desc("run_us"), F.desc("written_at"))
                   .select("path").first())
        return self.spark.read.parquet(row["path"]) if row else None

    def write(self, df: DataFrame, run_at: datetime) -> str:
        """Write a new version for ``run_at`` and make it current."""
        last = self.last_run()
        if last is not None and self._micros(run_at) < last[0]:
            raise ValueError(f"run time {run_at} is earlier than the last run")
        path = f"{self.root}/v-{run_at:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        entry = self.spark.createDataFrame([(path, self._micros(run_at))], "path string, run_us bigint").select(
            timestamp_literal(run_at).alias("run_at"), "run_us", "path",
            F.current_timestamp().alias("written_at"))
        entry.coalesce(1).write.mode("append").parquet(self.log_path)
        self._last = (self._micros(run_at), path)
        return path


class ChangeSetError(ValueError):
    """A change set has NULL or repeated keys."""


def checked_keys(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The change set, failing its job if a key is NULL or repeated.

    The check runs inside the job that writes the change set, so a bad change
    set fails before anything is committed and costs no extra pass.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    counted = changes.withColumn("_repeats", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    ok = ~any_null & (F.col("_repeats") == 1)
    message = F.concat(F.lit("change set has a NULL or repeated key: "), F.to_json(F.struct(*keys)))
    return counted.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(message))).drop("_repeats")


class PartitionedTable:
    """A Parquet table partitioned by one column, merged run after run.

    The handle remembers whether the table exists and its widened schema, so
    a sequence of runs in one process does not list and re-read footers to
    learn them again.
    """

    def __init__(self, spark: SparkSession, path: str, partition_col: str, keys: list[str]):
        self.spark = spark
        self.path = path
        self.partition_col = partition_col
        self.keys = keys
        self._schema = None
        self._exists = None

    def exists(self) -> bool:
        if self._exists is None:
            self._exists = exists(self.spark, self.path)
        return self._exists

    def read(self) -> DataFrame:
        """The stored rows; files written before a column was added read it as NULL."""
        if self._schema is None:
            df = read_merged(self.spark, self.path)
            self._schema = df.schema
            return df
        return self.spark.read.schema(self._schema).parquet(self.path)

    def merge(self, changes: DataFrame, touched: list, deletes: DataFrame | None = None,
              delete_partitions: list | None = None, replace_partitions: bool = False) -> list:
        """Merge ``changes`` (touching the partitions ``touched``) into the table.

        Matched keys are replaced and new keys inserted; nothing else is deleted,
        except rows matching ``deletes`` in ``delete_partitions``. With
        ``replace_partitions`` the change set is the new content of its
        partitions. Only touched partitions are rewritten (dynamic partition
        overwrite). Columns new in the change set are added; older rows read
        them as NULL. NULL or repeated keys fail the write before it commits.
        """
        extra = [p for p in (delete_partitions or []) if p not in touched]
        if not touched and not extra:
            return []
        checked = checked_keys(changes, self.keys)
        writer_opts = {"partitionOverwriteMode": "dynamic"}
        if not self.exists():
            merged = checked
        else:
            target = self.read().where(F.col(self.partition_col).isin(touched + extra))
            if replace_partitions:
                survivors = target.where(F.col(self.partition_col).isin(extra)) if extra else None
            else:
                survivors = target.join(changes.select(*self.keys), self.keys, "left_anti")
            if survivors is not None and deletes is not None:
                survivors = survivors.join(deletes, deletes.columns, "left_anti")
            merged = checked if survivors is None else survivors.unionByName(checked, allowMissingColumns=True)
        # The key check has just shuffled the rows into tasks of moderate size. Each adds a file per partition,
        # which costs less than sending all rows around once more for fewer files.
        merged.write.mode("overwrite").options(**writer_opts).partitionBy(self.partition_col).parquet(self.path)
        self._exists = True
        self._schema = _widen(self._schema, merged.schema, self.partition_col)
        return touched + extra


def _widen(old, new, partition_col: str):
    """The stored schema after a write: old columns, then new ones; partition column last."""
    fields = [f for f in (old.fields if old else []) if f.name != partition_col]
    names = {f.name for f in fields}
    fields += [f for f in new.fields if f.name not in names and f.name != partition_col]
    part = [f for f in new.fields if f.name == partition_col]
    return StructType(fields + part)


def merge_partitions(changes: DataFrame, path: str, keys: list[str], partition_col: str,
                     deletes: DataFrame | None = None, delete_partitions: list | None = None,
                     replace_partitions: bool = False) -> list:
    """Merge a change set into a partitioned table; returns the touched partition values.

    The touched partitions are found with one small aggregation (one row per
    partition reaches the Spark driver); see ``PartitionedTable.merge``.
    """
    touched = [r[0] for r in changes.select(partition_col).distinct().collect()]
    table = PartitionedTable(changes.sparkSession, path, partition_col, keys)
    return table.merge(changes, touched, deletes, delete_partitions, replace_partitions)
