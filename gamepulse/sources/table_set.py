"""Tables that last between runs and change together.

Each run writes the dates it changed into folders of its own; a version, written
last, says which run's folder holds each date of each table. Readers and later
runs therefore see either all changes of a run or none, a stopped run leaves
nothing but unused files and can be repeated, and a date that lost its rows is
simply no longer listed. Versions hold one small row per table and date.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gamepulse.sources.lock import RunLock
from gamepulse.sources.tables import VersionedTable, checked_keys, with_descriptions

PARTITION = "measured_date"
VERSION_SCHEMA = "table_name string, description string, schema string, part date, run string, row_count bigint"


@dataclass
class Change:
    """What one update did to a table: rows by kind, the dates and the keys concerned."""

    inserted: int
    changed: int
    removed: int
    dates: list[date]
    keys: DataFrame | None

    def __bool__(self) -> bool:
        return bool(self.inserted or self.changed or self.removed)


NO_CHANGE = Change(0, 0, 0, [], None)


class TableSet:
    """The tables under one folder, as the newest version lists them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._load()

    def _load(self) -> None:
        self.run = f"r-{uuid.uuid4().hex[:12]}"
        self.versions = VersionedTable(self.spark, f"{self.root}/_versions")
        self.schemas: dict[str, StructType] = {}
        self.descriptions: dict[str, str] = {}
        self.parts: dict[str, dict[date | None, tuple[str, int]]] = {}
        current = self.versions.current()
        for row in current.collect() if current else []:
            if row["schema"]:
                self.schemas[row["table_name"]] = StructType.fromJson(json.loads(row["schema"]))
                self.descriptions[row["table_name"]] = row["description"]
            else:
                self.parts.setdefault(row["table_name"], {})[row["part"]] = (row["run"], row["row_count"])

    @property
    def taken_in(self) -> int | None:
        """Run time of the newest version, in microseconds since 1970 UTC: loads before it are in the tables."""
        last = self.versions.last_run()
        return last[0] if last else None

    def rows(self, name: str) -> int:
        return sum(count for _, count in self.parts.get(name, {}).values())

    def read(self, name: str, dates: Iterable[date] | None = None) -> DataFrame:
        """A table, or only its rows of some dates; no other date's files are opened."""
        schema, parts = self.schemas[name], self.parts.get(name, {})
        wanted = parts if dates is None else [d for d in set(dates) if d in parts]
        paths = [f"{self.root}/{name}/run={parts[d][0]}" + (f"/{PARTITION}={d}" if d else "") for d in wanted]
        if not paths:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}").parquet(*paths)
        return rows.select(*[F.col(f.name).alias(f.name, metadata=f.metadata) for f in schema])

    def update(self, name: str, content: DataFrame, keys: Sequence[str], dates: Iterable[date] | None = None,
               ignore: Sequence[str] = (), description: str = "", columns: dict[str, str] | None = None) -> Change:
        """Make ``content`` the table's rows of ``dates``, or all its rows if it has no dates.

        Only dates with a difference in any column outside ``ignore`` are written.
        Columns new in ``content`` are added and read NULL in older rows; NULL or
        repeated keys fail the update. The new state shows in ``read`` at once and
        to others after ``publish``.
        """
        dated = dates is not None
        dates = list(dates) if dated else None
        if dates == [] and name in self.schemas:
            return NO_CHANGE
        schema = _widened(self.schemas.get(name), with_descriptions(content, columns or {}).schema)
        if name not in self.schemas:
            self.schemas[name], self.descriptions[name] = schema, description
            return self._create(name, checked_keys(content, list(keys)), list(keys), dated)
        old = self.read(name, dates)
        missing = [f for f in schema if f.name not in old.columns]
        old = old.withColumns({f.name: F.lit(None).cast(f.dataType) for f in missing}) if missing else old
        # Compared, counted and written: kept for the update instead of being computed three times.
        content = checked_keys(content, list(keys)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            values = [c for c in content.columns if c not in {*keys, *ignore}]
            part = F.col(PARTITION) if dated else F.lit(None).cast("date")
            after = content.select(*keys, F.struct(*values).alias("after"), part.alias("part_after"))
            before = old.select(*keys, F.struct(*values).alias("before"), part.alias("part_before"))
            kind = (F.when(F.col("before").isNull(), "inserted").when(F.col("after").isNull(), "removed")
                     .when(~F.col("before").eqNullSafe(F.col("after")), "changed"))
            differences = f"{self.root}/_changes/{name}/run={self.run}-{uuid.uuid4().hex[:6]}"
            (after.join(before, list(keys), "full_outer")
                  .select(*keys, F.coalesce("part_after", "part_before").alias("part"), kind.alias("change"))
                  .where(F.col("change").isNotNull()).write.parquet(differences))
            found = self.spark.read.parquet(differences)
            counts = found.groupBy("part", "change").count().collect()
            touched = sorted({row["part"] for row in counts}, key=str)
            if touched:
                self._write(name, content, touched if dated else None)
            self.schemas[name], self.descriptions[name] = schema, description or self.descriptions.get(name, "")
        finally:
            content.unpersist()
        total = {kind: sum(row["count"] for row in counts if row["change"] == kind) for kind in ("inserted", "changed", "removed")}
        return Change(**total, dates=touched if dated else [], keys=found)

    def _create(self, name: str, content: DataFrame, keys: list[str], dated: bool) -> Change:
        """Write a table's first rows. All of them are new, so there is nothing to compare or to keep for it."""
        run = f"{self.run}-{uuid.uuid4().hex[:6]}"
        target = f"{self.root}/{name}/run={run}"
        part = F.col(PARTITION) if dated else F.lit(None).cast("date")
        if dated:
            # The key check has just shuffled the rows: a few files more per date cost less than another shuffle.
            content.where(part.isNotNull()).write.partitionBy(PARTITION).parquet(target)
        else:
            content.write.parquet(target)
        written = self.spark.read.schema(self.schemas[name]).parquet(target)
        counts = {row["part"]: row["count"] for row in written.groupBy(part.alias("part")).count().collect()}
        self.parts[name] = {day: (run, count) for day, count in (counts or ({} if dated else {None: 0})).items()}
        keyed = self.read(name).select(*keys, part.alias("part"), F.lit("inserted").alias("change"))
        return Change(sum(counts.values()), 0, 0, sorted(counts) if dated else [], keyed)

    def _write(self, name: str, content: DataFrame, touched: list[date] | None) -> None:
        """Write the touched dates, or the whole undated table, into this run's folder and list them."""
        run, parts = f"{self.run}-{uuid.uuid4().hex[:6]}", self.parts.setdefault(name, {})
        target = f"{self.root}/{name}/run={run}"
        if touched is None:
            content.write.parquet(target)
            parts[None] = (run, content.count())
            return
        rows = content.where(F.col(PARTITION).isin(touched))
        counts = {row[PARTITION]: row["count"] for row in rows.groupBy(PARTITION).count().collect()}
        if counts:
            rows.write.partitionBy(PARTITION).parquet(target)
        for day in touched:
            parts.pop(day, None)
            if day in counts:
                parts[day] = (run, counts[day])

    def publish(self, run_at: datetime) -> None:
        """Make all updates since the last version visible, together."""
        rows = [(name, self.descriptions[name], schema.json(), None, None, None) for name, schema in self.schemas.items()]
        rows += [(name, None, None, day, run, count) for name, parts in self.parts.items() for day, (run, count) in parts.items()]
        self.versions.write(self.spark.createDataFrame(rows, VERSION_SCHEMA).coalesce(1), run_at)

    def writing(self) -> "_Writing":
        """The exclusive right to update; starts from the newest version and drops updates that were not published."""
        return _Writing(self)


class _Writing:
    def __init__(self, tables: TableSet):
        self.tables, self.lock = tables, RunLock(tables.spark, tables.root)

    def __enter__(self) -> TableSet:
        self.lock.__enter__()
        self.tables._load()
        return self.tables

    def __exit__(self, *exc) -> bool:
        self.tables._load()
        return self.lock.__exit__(*exc)


def _widened(old: StructType | None, new: StructType) -> StructType:
    """The stored columns, then those that are new; descriptions of the new schema count."""
    fresh = {f.name: f for f in new}
    kept = [fresh.get(f.name, f) for f in old] if old else []
    return StructType(kept + [f for f in new if f.name not in {k.name for k in kept}])
