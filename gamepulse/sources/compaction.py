"""Few large files instead of the many small ones that hourly loads append.

Merged rows are written beside the table, whose own files stay as they are. A
version, written last, lists the files that hold the table's rows and those that
merged files replace. A stopped run therefore leaves nothing but unused files and
can be repeated, and files that later loads append are read along with the merged
ones until the next run takes them in. Replaced files may be removed once no
reader uses them.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamepulse.sources.lock import RunLock
from gamepulse.sources.tables import VersionedTable

MAX_ROWS = 1_000_000
FILE = "_file_path"
PIECE = "_piece"


class CompactedTable:
    """The rows of the Parquet table at ``source``, merged into larger files under ``root``.

    ``part`` names the source's partition column; files are merged within its
    folders, never across them.
    """

    def __init__(self, spark: SparkSession, source: str, root: str, part: str = "dt"):
        self.spark, self.source, self.root, self.part = spark, source.rstrip("/"), root.rstrip("/"), part
        self.versions = VersionedTable(spark, f"{self.root}/_versions")

    def _listed(self) -> list:
        """Files of the newest version: path, and the folder of the run that merged it or NULL if it was replaced."""
        current = VersionedTable(self.spark, self.versions.root).current()
        return current.select("path", "run").collect() if current else []

    def _open(self, base: str, paths: list[str]) -> DataFrame:
        return (self.spark.read.option("mergeSchema", "true").option("basePath", base)
                    .parquet(*[unquote(path) for path in paths]))

    def read(self) -> DataFrame:
        """All rows of the table, each once, with columns widened across files."""
        return self._rows().drop(FILE, "_row_index")

    def _rows(self) -> DataFrame:
        listed = self._listed()
        replaced = {unquote(row["path"]).split(":", 1)[-1].lstrip("/") for row in listed if row["run"] is None}
        # Listed with a schema given, so that no file is opened: replaced ones may be gone.
        found = self.spark.read.schema(f"`{self.part}` string").parquet(self.source).inputFiles()
        fresh = [path for path in found if unquote(path).split(":", 1)[-1].lstrip("/") not in replaced]
        merged: dict[str, list[str]] = {}
        for row in listed:
            if row["run"]:
                merged.setdefault(row["run"], []).append(row["path"])
        reads = [self._open(self.source, fresh)] if fresh else []
        reads += [self._open(f"{self.root}/{run}", paths).drop(PIECE) for run, paths in merged.items()]
        rows = None
        for read in reads or [self.spark.read.parquet(self.source)]:
            read = read.withColumns({FILE: F.col("_metadata.file_path"), "_row_index": F.col("_metadata.row_index")})
            rows = read if rows is None else rows.unionByName(read, allowMissingColumns=True)
        return rows

    def compact(self, run_at: datetime, max_rows: int = MAX_ROWS) -> DataFrame:
        """Merge the files of every folder that has more than its rows need; one row per folder.

        Returns the partition column, row_count, files_before and files_after.
        No merged file holds more than ``max_rows`` rows. Files without rows don't count.
        """
        with RunLock(self.spark, self.root):
            rows, run = self._rows(), f"run={uuid.uuid4().hex[:12]}"
            folder = Window.partitionBy(self.part)
            # One row per file: where its rows start among those of its folder.
            files = (rows.groupBy(self.part, FILE).agg(F.count(F.lit(1)).alias("n"))
                         .withColumns({"row_count": F.sum("n").over(folder), "files_before": F.count(F.lit(1)).over(folder),
                                       "offset": F.sum("n").over(folder.orderBy(FILE)) - F.col("n")})
                         .withColumn("files_after", F.least("files_before", F.ceil(F.col("row_count") / max_rows))))
            plan = f"{self.root}/_plans/{run}"
            files.write.parquet(plan)
            files = self.spark.read.schema(files.schema).parquet(plan)
            merged_folders = files.where("files_after < files_before").select(self.part, "files_after").distinct()
            # Merged files are numbered across folders; there is one row per folder to sum up.
            numbered = merged_folders.withColumn(
                "first_piece", F.sum("files_after").over(Window.orderBy(self.part)) - F.col("files_after"))
            merging = (files.where("files_after < files_before")
                            .join(numbered.select(F.col(self.part).alias("_folder"), "first_piece"), F.col(self.part).eqNullSafe(F.col("_folder")))
                            .select(FILE, "offset", "first_piece"))
            if not merging.isEmpty():
                piece = F.floor((F.col("offset") + F.col("_row_index")) / max_rows)
                pieces = merged_folders.agg(F.sum("files_after")).first()[0]
                # A task holds one merged file's rows, however many files there are.
                (rows.join(merging, FILE).withColumn(PIECE, piece)
                     .repartitionById(pieces, (F.col("first_piece") + F.col(PIECE)).cast("int"))
                     .drop(FILE, "_row_index", "offset", "first_piece")
                     .write.partitionBy(self.part, PIECE).parquet(f"{self.root}/{run}"))
                self._publish(merging.select(F.col(FILE).alias("path")), run, run_at)
        return files.select(self.part, "row_count", "files_before", "files_after").distinct()

    def _publish(self, replaced: DataFrame, run: str, run_at: datetime) -> None:
        """List this run's files in place of those it merged; of these, only the source's need be remembered."""
        listed = self.spark.createDataFrame([(row["path"], row["run"]) for row in self._listed()], "path string, run string")
        merged = self.spark.read.parquet(f"{self.root}/{run}").select(F.col("_metadata.file_path").alias("path")).distinct()
        gone = replaced.join(listed, "path", "left_anti").withColumn("run", F.lit(None).cast("string"))
        files = listed.join(replaced, "path", "left_anti").unionByName(merged.withColumn("run", F.lit(run))).unionByName(gone)
        self.versions.write(files, run_at)
