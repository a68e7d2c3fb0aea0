"""One writer at a time over a shared folder."""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class RunLock:
    """A lock kept as an append-only log of run starts and ends.

    A run first records its start, then looks: the oldest run without an end
    holds the lock, all others fail. A run that died without an end stops counting
    after ``lease``, which must be longer than any run takes.
    """

    def __init__(self, spark: SparkSession, root: str, lease: timedelta = timedelta(hours=12)):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/_writer_log"
        self.lease = lease
        self.run_id = uuid.uuid4().hex

    def _append(self, event: str) -> None:
        (self.spark.createDataFrame([(self.run_id, event)], "run_id string, event string")
             .withColumn("at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(self.path))

    def holder(self) -> str | None:
        """The run that holds the lock now."""
        try:
            log = self.spark.read.parquet(self.path)
        except AnalysisException as missing:
            if missing.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        oldest = F.current_timestamp() - F.lit(self.lease)
        row = (log.groupBy("run_id").agg(F.min("at").alias("at"), F.count_if(F.col("event") == "end").alias("ends"))
                  .where((F.col("ends") == 0) & (F.col("at") > oldest)).orderBy("at", "run_id").first())
        return row["run_id"] if row else None

    def __enter__(self) -> "RunLock":
        self._append("start")
        if self.holder() != self.run_id:
            self._append("end")
            raise RuntimeError(f"another run holds {self.path}; one writer at a time")
        return self

    def __exit__(self, *exc) -> bool:
        self._append("end")
        return False
