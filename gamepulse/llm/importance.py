"""Importance resampling towards a target text set, with exact bit-sliced weights.

Words fall into hashed buckets. A bucket's gain says how much more common it is in
the target texts than in the documents, in thousandths of a natural logarithm. A
document's weight is the sum of its words' gains. It is computed on bit planes: one
plane of a bit per bucket for each binary digit of the document's bucket counts, and
one for each digit of the gains, positive and negative apart. A pair of planes is
joined by AND, its bits are counted, and the count enters the sum times its power of
two. Gumbel noise added to the weights turns the highest scores into a weighted draw
without replacement.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.storage import stored
from gamepulse.llm.words import LOWER, text_slices
from gamepulse.operators.numbering import numbered

# Texts turned into planes at a time (10,000 buckets: a few megabytes).
BLOCK_TEXTS = 128
# Digits, letters a-z after lower-casing, and all bytes of characters beyond ASCII.
IN_WORD = np.zeros(256, dtype=bool)
IN_WORD[0x30:0x3A] = IN_WORD[0x61:0x7B] = IN_WORD[0x80:] = True


def word_buckets(texts: pa.Array, buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(texts, text of each word, bucket of each word) for consecutive slices of a text column."""
    for part in text_slices(texts):
        data = LOWER[part.data]
        inside = IN_WORD[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = np.unique(part.offsets[1:-1])
        edges = edges[(edges > 0) & (edges < len(data))]
        first[edges], last[edges - 1] = inside[edges], inside[edges - 1]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        bounds = np.concatenate([[0], np.cumsum(end - start)])
        words = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(bounds), pa.py_buffer(data[inside])])
        words = words.dictionary_encode()
        hashes = np.fromiter(map(zlib.crc32, words.dictionary.to_pylist()), np.int64, len(words.dictionary))
        yield part.size, np.searchsorted(part.offsets, start, "right") - 1, (hashes % buckets)[words.indices.to_numpy()]


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Binary digits of non-negative integers, lowest first: digit x ... x 64-bit words."""
    digits = int(values.max(initial=0)).bit_length()
    bits = np.zeros((digits, *values.shape[:-1], -(-values.shape[-1] // 64) * 64), dtype=bool)
    for digit in range(digits):
        bits[digit, ..., :values.shape[-1]] = values >> digit & 1
    return np.packbits(bits, axis=-1).view(np.uint64)


def weights(text: np.ndarray, bucket: np.ndarray, texts: int, gains: tuple[np.ndarray, np.ndarray], buckets: int) -> np.ndarray:
    """Each text's summed gains; ``gains`` are the bit planes of positive and of negative gains."""
    total = np.zeros(texts, dtype=np.int64)
    edges = np.searchsorted(text, np.arange(0, texts + BLOCK_TEXTS, BLOCK_TEXTS))
    for block, (low, high) in enumerate(zip(edges, edges[1:])):
        first = block * BLOCK_TEXTS
        size = min(BLOCK_TEXTS, texts - first)
        counts = np.bincount((text[low:high] - first) * buckets + bucket[low:high], minlength=size * buckets)
        for i, counted in enumerate(bit_planes(counts.reshape(size, buckets))):
            some = np.flatnonzero(counted.any(axis=1))
            for sign, planes in zip((1, -1), gains):
                for j, gained in enumerate(planes):
                    total[first + some] += sign * (np.bitwise_count(counted[some] & gained).sum(axis=1, dtype=np.int64) << (i + j))
    return total


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """Words of all ``texts`` in each bucket; each task sends one count per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, _, bucket in word_buckets(batch.column(0), buckets):
                total += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    found = np.zeros(buckets, dtype=np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        found[row["bucket"]] = row["n"]
    return found


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """floor(1000 * ln) of each bucket's share in the target over its share in the source, with one word added to each."""
    buckets, all_source, all_target = len(source), float(source.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (all_source + buckets) / ((s + 1.0) * (all_target + buckets))))
                     for s, t in zip(source.tolist(), target.tolist())], dtype=np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, buckets: int = 10000,
             seed: int = 2024) -> DataFrame:
    """doc_id, n_features, weight, score and rank for every row of ``docs``.

    Both tables have a column ``text``; null texts have no words. Of the N rows
    with at least ``least_words`` words, the floor(percent * N / 100) with the
    highest scores are drawn and ranked from 1, ties by smaller doc_id; all
    others have a null rank. A row's noise depends on its doc_id and ``seed``
    only, so repeated rows score alike and take ranks of their own; a null id
    counts as empty text.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    planes = bit_planes(np.maximum(gains, 0)), bit_planes(np.maximum(-gains, 0))
    sent = docs.sparkSession.sparkContext.broadcast(planes)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for texts, text, bucket in word_buckets(batch.column(1), buckets):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, texts), pa.array(np.bincount(text, minlength=texts).astype(np.int64)),
                     pa.array(weights(text, bucket, texts, sent.value, buckets))], names=["doc_id", "n_features", "weight"])
                first += texts

    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8),
                   16, 10).cast("double")
    gumbel = F.floor(F.log(-F.log((noise + 0.5) / 4294967296.0)) * -1000.0)
    scored = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                    .mapInArrow(weigh, "doc_id long, n_features long, weight long")
                    .withColumn("score", F.col("weight") + gumbel), "importance-scores")
    enough = F.col("n_features") >= least_words
    drawn = scored.where(enough).count() * percent // 100
    ranked = numbered(scored.where(enough), [F.desc("score"), "doc_id"], "rank")
    return (ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
            .unionByName(scored.where(~enough).withColumn("rank", F.lit(None).cast("long"))))


def resampled_documents(spark, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark, and every document's score."""
    return resample(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
