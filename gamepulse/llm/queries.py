"""Runnable jobs ``job(spark, tables_dir) -> DataFrame`` over the text and vector tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm.byte_pairs import token_digests
from gamepulse.llm.centroids import clustered_vectors
from gamepulse.llm.decontamination import leaked_documents
from gamepulse.llm.exact_topk import nearest_vectors
from gamepulse.llm.importance import resampled_documents
from gamepulse.llm.jaccard_join import similar_documents
from gamepulse.llm.personal_data import personal_spans
from gamepulse.llm.piece_transducer import encoded_documents
from gamepulse.llm.quality import document_quality
from gamepulse.llm.secret_scan import secret_spans
from gamepulse.llm.sharding import balanced_shards
from gamepulse.llm.toxicity import document_toxicity

__all__ = ["clustered_vectors", "document_quality", "document_shards", "document_toxicity", "encoded_documents",
           "leaked_documents", "nearest_vectors", "near_copies", "personal_spans", "resampled_documents", "secret_spans",
           "token_digests"]


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of texts that share 85% of their four-word shingles."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), width=4, percent=85)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in eight shards of near-equal byte size."""
    shards = balanced_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"), 8)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
