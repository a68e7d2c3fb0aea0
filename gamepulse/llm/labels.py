"""Labelled training rows for classifiers, in a bounded number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_of(doc_id: Column, folds: int) -> Column:
    """A document's fold: crc32 of its id as text, modulo ``folds``; null ids fall in none."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, held_out: tuple[int, int], limit: int) -> DataFrame:
    """(text, label) of about ``limit`` labelled documents at most, none from the held-out fold.

    ``held_out`` is (folds, fold). A document with several labels counts by
    their mean, rounded; null labels are ignored. The sample is even over the
    ids and the same in every run. Only ids and labels are broadcast.
    """
    folds, fold = held_out
    known = (labels.where(F.col(label).isNotNull() & (fold_of(F.col("doc_id"), folds) != fold))
             .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.round(F.avg(label)).cast("int").alias("label")))
    share = min(1.0, limit / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "doc_id").select("text", "label"))
