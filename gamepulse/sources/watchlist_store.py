"""The stored watchlist: one JSON document holding the ordered app ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.operators.watchlist import list_positions

DOCUMENT_COMMENT = "Apps to poll: the most played chart first, then games of the tracked studios."


def as_document(positions: DataFrame, doc_id: int = 1, comment: str = DOCUMENT_COMMENT) -> DataFrame:
    """One document row with the ids in position order.

    The list is capped by construction (chart size plus at most 100 links per
    studio), so it fits in one row.
    """
    ordered = F.sort_array(F.collect_list(F.struct("position", "appid")))
    return positions.agg(ordered.alias("_items")).select(
        F.lit(doc_id).cast("bigint").alias("doc_id"), F.lit(comment).alias("_comment"),
        F.transform("_items", lambda x: x["appid"]).alias("appids"),
        F.current_timestamp().alias("saved_at"))


def write_watchlist(positions: DataFrame, path: str) -> None:
    """Replace the stored watchlist with one document."""
    as_document(positions).coalesce(1).write.mode("overwrite").json(path)


def read_watchlist(spark: SparkSession, path: str) -> DataFrame:
    """The stored document(s) as (doc_id, position, appid) rows."""
    docs = spark.read.schema("doc_id bigint, _comment string, appids array<bigint>, saved_at timestamp").json(path)
    return list_positions(docs)
