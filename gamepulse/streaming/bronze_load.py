"""Incremental bronze loads: newly landed Parquet files into append-only bronze tables.

Each dataset is one file stream with its own checkpoint. A run drains every
pending file (``availableNow``) and stops, so a rerun with no new files adds
nothing and a restart after a stop neither loses nor repeats a file: the
checkpoint records which files were committed. Each row gets its lineage:
the landing file it came from and the load time.

Schema growth: each dataset's schema is remembered between loads, and a load looks
only at files that landed since the last one. A column is adopted once a file holds
a value in it; earlier rows read it as NULL. A file whose column is all NULL may
carry any type for it and is loaded with the remembered one.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, IntegerType, LongType, StructType
from pyspark.sql.utils import AnalysisException

from gamepulse.functions import timestamp_literal
from gamepulse.sources.tables import unsorted_writes

# Declared landing schemas: the content columns each source lands, plus the
# landing folder's own dt and hour.
LANDING_SCHEMAS = {
    "steam_player_counts": "appid bigint, player_count bigint, result bigint, _ingested_at string",
    "steam_app_list": "appid bigint, name string, _ingested_at string",
    "steam_review_summary": ("appid bigint, review_score bigint, review_score_desc string, "
                             "total_positive bigint, total_negative bigint, total_reviews bigint, "
                             "_ingested_at string"),
    "igdb_games": ("steam_appid bigint, igdb_id bigint, name string, slug string, first_release_date bigint, "
                   "total_rating double, total_rating_count bigint, genres array<string>, "
                   "developers array<string>, publishers array<string>, _ingested_at string"),
}
PATH_COLUMNS = "dt date, hour int"
LINEAGE_COLUMNS = "_source_file string, _loaded_at timestamp"
# Files that landed this long before the last look are looked at again, as clocks may differ.
CLOCK_MARGIN = timedelta(minutes=10)


class SourceTypeError(ValueError):
    """A landed column holds values of another type than the remembered one."""


def declared_schema(dataset: str) -> StructType:
    return StructType.fromDDL(f"{LANDING_SCHEMAS[dataset]}, {PATH_COLUMNS}")


def evolve_schema(known: StructType, landed: StructType) -> StructType:
    """The known schema plus any column the landed files added (types of known columns kept)."""
    names = set(known.fieldNames())
    extra = [f for f in landed.fields if f.name not in names]
    path_cols = [f for f in known.fields if f.name in ("dt", "hour")]
    content = [f for f in known.fields if f.name not in ("dt", "hour")]
    return StructType(content + extra + path_cols)


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Parquet files under ``path`` that the stream has not seen before."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def with_lineage(df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Add the landing file path and the load time (now, if not given); the content is left alone."""
    return (df.withColumn("_source_file", F.col("_metadata.file_path"))
              .withColumn("_loaded_at", timestamp_literal(loaded_at) if loaded_at else F.current_timestamp()))


def drain(stream: DataFrame, target: str, checkpoint: str, partition_by: Iterable[str] = ("dt",)) -> None:
    """Append all pending rows to ``target`` and stop."""
    # A landed file has one date, so a task has as many as it reads files.
    with unsorted_writes(stream.sparkSession):
        query = (stream.writeStream.format("parquet")
                       .option("checkpointLocation", checkpoint)
                       .partitionBy(*partition_by)
                       .trigger(availableNow=True)
                       .start(target))
        query.awaitTermination()


def file_schemas(spark: SparkSession, files: list[str]) -> list[tuple[StructType, list[str]]]:
    """Schemas of the files, with the files each was read from.

    Spark merges schemas that agree in one job. Where types differ, the files are
    halved until they agree.
    """
    try:
        return [(spark.read.option("mergeSchema", "true").parquet(*files).schema, files)]
    except (PySparkException, Py4JJavaError) as error:
        if len(files) == 1 or "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
    middle = len(files) // 2
    return file_schemas(spark, files[:middle]) + file_schemas(spark, files[middle:])


def _reads_as(found: DataType, known: DataType) -> bool:
    """Whether Spark reads values of one type as the other."""
    return found == known or isinstance(found, IntegerType) and isinstance(known, (LongType, DoubleType))


def _has_value(name: str, kind: DataType) -> Column:
    """Whether a column holds anything but NULL, for lists anything but NULL elements."""
    column = F.col(f"`{name}`")
    return F.exists(column, lambda x: x.isNotNull()) if isinstance(kind, ArrayType) else column.isNotNull()


def look_at(spark: SparkSession, known: StructType, files: list[str]) -> tuple[StructType, bool]:
    """(schema with columns that the files added, whether some column without values has another type).

    Raises SourceTypeError if values have a type that cannot be read as the known one.
    """
    untyped = False
    for schema, part in file_schemas(spark, files):
        types = {f.name: f.dataType for f in known}
        odd = [f for f in schema if f.name not in types or not _reads_as(f.dataType, types[f.name])]
        if not odd:
            continue
        filled = spark.read.schema(schema).parquet(*part).agg(
            *[F.coalesce(F.bool_or(_has_value(f.name, f.dataType)), F.lit(False)).alias(f"c{i}") for i, f in enumerate(odd)]).first()
        wrong = [f for f, has in zip(odd, filled) if has and f.name in types]
        if wrong:
            raise SourceTypeError(f"{wrong[0].name} is {wrong[0].dataType.simpleString()}, not {types[wrong[0].name].simpleString()}, "
                                  f"in one of {part[:3]}")
        untyped |= any(f.name in types for f in odd)
        known = evolve_schema(known, StructType([f for f, has in zip(odd, filled) if has]))
    return known, untyped


class SchemaMemory:
    """What is known of a dataset's columns, and when its landed files were last looked at."""

    def __init__(self, spark: SparkSession, path: str, dataset: str):
        self.spark, self.path = spark, path
        self.schema, self.looked_at = declared_schema(dataset), None
        try:
            row = spark.read.schema("schema string, looked_at string").json(path).first()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            row = None
        if row:
            self.schema, self.looked_at = StructType.fromJson(json.loads(row["schema"])), datetime.fromisoformat(row["looked_at"])

    def new_files(self, source: str) -> list[str]:
        """Files that landed since the last look, give or take CLOCK_MARGIN."""
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", "true")
        if self.looked_at:
            reader = reader.option("timeZone", "UTC").option("modifiedAfter", f"{self.looked_at - CLOCK_MARGIN:%Y-%m-%dT%H:%M:%S}")
        return sorted(reader.parquet(source).inputFiles())

    def remember(self, schema: StructType, looked_at: datetime) -> None:
        """Store the schema. If that is cut short, the next load looks at all files again."""
        row = [(schema.json(), looked_at.isoformat())]
        self.spark.createDataFrame(row, "schema string, looked_at string").coalesce(1).write.mode("overwrite").json(self.path)


def load_dataset(spark: SparkSession, source: str, target: str, checkpoint: str, dataset: str, loaded_at: datetime | None = None) -> bool:
    """Load a dataset's new files into its bronze table; False if nothing ever landed."""
    memory, now = SchemaMemory(spark, f"{checkpoint}_schema", dataset), datetime.now(timezone.utc)
    try:
        files = memory.new_files(source)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    if not files:
        return memory.looked_at is not None
    schema, untyped = look_at(spark, memory.schema, files)
    reader = "spark.sql.parquet.enableVectorizedReader"
    before = spark.conf.get(reader)
    if untyped:
        # Only the row-based reader reads a column of NULLs as any type.
        spark.conf.set(reader, "false")
    try:
        drain(with_lineage(file_stream(spark, source, schema), loaded_at), target, checkpoint)
    finally:
        spark.conf.set(reader, before)
    memory.remember(schema, now)
    return True


def ingest_all(spark: SparkSession, landing_root: str, bronze_root: str, checkpoint_root: str,
               datasets: Iterable[str] = tuple(LANDING_SCHEMAS), loaded_at: datetime | None = None) -> DataFrame:
    """Load every dataset that has landed files.

    Returns one row per dataset: its status (``loaded`` or ``skipped``) and the
    bronze table's row count after the load (NULL when there is no table).
    """
    parts = []
    for dataset in datasets:
        target = f"{bronze_root.rstrip('/')}/{dataset}"
        loaded = load_dataset(spark, f"{landing_root.rstrip('/')}/{dataset}", target, f"{checkpoint_root.rstrip('/')}/{dataset}",
                              dataset, loaded_at)
        try:
            count = spark.read.parquet(target).agg(F.count(F.lit(1)).alias("row_count"))
        except AnalysisException:
            count = spark.createDataFrame([(None,)], "row_count bigint")
        parts.append(count.select(F.lit(dataset).alias("dataset"), F.lit("loaded" if loaded else "skipped").alias("status"), "row_count"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def read_bronze(spark: SparkSession, bronze_root: str, dataset: str) -> DataFrame:
    """A bronze table with columns widened across files."""
    return spark.read.option("mergeSchema", "true").parquet(f"{bronze_root.rstrip('/')}/{dataset}")


class LoadedTables:
    """The bronze tables under one folder; those that were never loaded are empty."""

    def __init__(self, spark: SparkSession, bronze_root: str):
        self.spark, self.bronze_root = spark, bronze_root

    def _read(self, dataset: str) -> DataFrame:
        try:
            return read_bronze(self.spark, self.bronze_root, dataset)
        except AnalysisException:
            return self.spark.createDataFrame([], f"{LANDING_SCHEMAS[dataset]}, {PATH_COLUMNS}, {LINEAGE_COLUMNS}")

    def readings(self) -> DataFrame:
        return self._read("steam_player_counts")

    def catalog(self) -> DataFrame:
        return self._read("steam_app_list")

    def reviews(self) -> DataFrame:
        return self._read("steam_review_summary")

    def metadata(self) -> DataFrame:
        return self._read("igdb_games")
