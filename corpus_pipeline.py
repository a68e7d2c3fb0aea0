"""A training corpus from raw documents: clean, distinct, unleaked, masked and encoded.

Each stage takes (spark, docs, tables_dir) and returns documents for the next;
the last returns them as token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm import decontamination, jaccard_join, personal_data, piece_transducer, quality
from gamepulse.llm.storage import stored


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose labelled neighbours vote them well written."""
    scored = quality.score_quality(docs, quality.quality_model(spark, tables_dir))
    return scored.where(F.col("quality_score") >= quality.GOOD).drop("quality_score")


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` stored with a key for each row, and the key's column name."""
    key = "row_key"
    while key in map(str.lower, docs.columns):
        key += "_"
    return stored(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-documents"), key


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each class of near duplicates.

    Classes come from five-word shingles at a similarity of 0.8. A document
    without an id stays only if none in its class has one. Documents without words
    are kept, but of those that share an id one stays.
    """
    keyed, key = _keyed(docs)
    found = jaccard_join.similar_documents(keyed.select(F.col(key).alias("doc_id"), "text"), width=5, percent=80)
    found = found.select(F.col("doc_id").alias(key), "set_id", "component_id")
    wordless = F.col("set_id").isNull() & F.col("doc_id").isNotNull()
    group = F.when(wordless, F.struct(F.lit(True).alias("wordless"), F.col("doc_id").cast("long").alias("id"))).otherwise(
        F.struct(F.lit(False).alias("wordless"), F.col("component_id").alias("id")))
    first = (keyed.select(key, "doc_id").join(found, key).groupBy(group.alias("class"))
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key))[key].alias(key)))
    return keyed.join(first.select(key), key, "left_semi").select(docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    keyed, key = _keyed(docs)
    leaks = decontamination.benchmark_leaks(keyed.select(F.col(key).alias("doc_id"), "text"),
                                            spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return keyed.join(leaks.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(docs.columns)


def mask_private(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data in their texts masked."""
    return personal_data.mask_personal(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents as piece ids, without their texts."""
    return piece_transducer.encode_texts(docs, piece_transducer.read_model()).drop("text")


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_distinct),
    ("benchmark leaks", drop_leaked),
    ("personal data", mask_private),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
