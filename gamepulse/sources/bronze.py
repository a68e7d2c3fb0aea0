"""Access to the raw tables by logical name.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``.
Only the columns a plan uses are read: Spark prunes the scan to them and pushes
filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Bronze tables: the name each source's bronze table goes by, and the dataset
# that holds it.
BRONZE_TABLES = {
    "steam_player_counts": "player_readings",
    "steam_app_list": "app_catalog",
    "steam_review_summary": "review_polls",
    "igdb_games": "game_metadata",
}

READINGS = "player_readings"
CATALOG = "app_catalog"
REVIEWS = "review_polls"
METADATA = "game_metadata"
CAPTURES = "api_captures"
WATCHLIST = "watchlist"
COMPANY_LINKS = "company_links"
STUDIOS = "studios"


# Bronze rows take a few bytes in a file and hundreds in a sort, so a task reads less than Spark's default of 128 MB.
SCAN_BYTES = 16 << 20
# The same holds for tasks that read a shuffle: sorting 64 MB of it, Spark's default, takes over 500 MB of memory.
SHUFFLE_BYTES = 16 << 20
# What a scan task sends through a shuffle fits into so many tasks of SHUFFLE_BYTES. Adaptive execution joins those that stay small.
SHUFFLES_PER_SCAN = 4
SHUFFLE_TASKS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table of a tables folder, in tasks of SCAN_BYTES, with shuffles read by SHUFFLE_BYTES.

    The larger the table, the more partitions its shuffles begin with, so that tasks stay as
    small on large tables. The session keeps these settings, and the largest number of partitions.
    """
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(SCAN_BYTES))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(SHUFFLE_BYTES))
    table = spark.read.parquet(table_path(tables_dir, name))
    needed = SHUFFLES_PER_SCAN * table.rdd.getNumPartitions()
    if needed > int(spark.conf.get(SHUFFLE_TASKS_CONF, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(SHUFFLE_TASKS_CONF, str(needed))
    return table


class Tables:
    """The raw tables of one tables folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def readings(self) -> DataFrame:
        return self.read(READINGS)

    def catalog(self) -> DataFrame:
        return self.read(CATALOG)

    def reviews(self) -> DataFrame:
        return self.read(REVIEWS)

    def metadata(self) -> DataFrame:
        return self.read(METADATA)

    def captures(self) -> DataFrame:
        return self.read(CAPTURES)

    def watchlist(self) -> DataFrame:
        return self.read(WATCHLIST)

    def company_links(self) -> DataFrame:
        return self.read(COMPANY_LINKS)

    def studios(self) -> DataFrame:
        return self.read(STUDIOS)
