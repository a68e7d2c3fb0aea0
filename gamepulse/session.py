"""Session settings and storage roots shared by every job.

All times in the platform are UTC, so every job pins the session time zone
before it builds a plan. Stored tables go under a working root: the folder the
cluster names in ``spark.checkpoint.dir``, which every executor must reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_ROOT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "gamepulse", master: str | None = None,
                  shuffle_partitions: int | None = None, driver_memory: str | None = None,
                  work_folder: str | None = None) -> SparkSession:
    """Return a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and shuffle sizes from runtime
    statistics, splits skewed join partitions and coalesces small ones.
    ``work_folder`` is where jobs store their tables (``spark.checkpoint.dir``).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if work_folder:
        builder = builder.config(WORK_ROOT_CONF, work_folder)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session to UTC: hours, dates and weekdays are UTC everywhere."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and stream checkpoints.

    Raises ValueError if neither ``spark.checkpoint.dir`` nor the session's
    checkpoint folder is set.
    """
    root = spark.conf.get(WORK_ROOT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(f"set {WORK_ROOT_CONF} to a folder that all executors can reach")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the working root for one job run."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
