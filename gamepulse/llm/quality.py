"""Text quality by the votes of labelled neighbours in a latent semantic space.

Terms describe how a text is written, not what it says: trigrams of character
classes and how often words come back. Labelled documents, a bounded sample, fit
the space and are broadcast as vectors. Every document is compared with all of
them, block by block, and its nearest ones vote with their cosine as weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.labels import fold_of, labelled_texts
from gamepulse.llm.latent import latent_basis, unit_rows
from gamepulse.llm.storage import stored
from gamepulse.llm.words import TextSlice, mix, text_slices, words_of

TERMS = 2048
DIMENSIONS = 32
NEIGHBOURS = 15
LABELLED_ROWS = 4_000
SLICE_ROWS = 512
GOOD = 0.7

# Letters, capitals, digits and bytes beyond ASCII count as one character each; others as themselves.
CLASS = np.arange(256, dtype=np.uint64)
CLASS[97:123] = 97
CLASS[65:91] = 65
CLASS[48:58] = 48
CLASS[128:] = 97
# The first terms hold shares of repeated words: same as the last, and same as any of the last eight.
REPEAT_TERMS = 8


def style_terms(piece: TextSlice) -> np.ndarray:
    """Term weights (texts x TERMS): square roots of relative frequencies."""
    texts, lengths = piece.size, np.diff(piece.offsets)
    out = np.zeros((texts, TERMS), dtype=np.float32)
    if len(piece.data) > 2:
        kind = CLASS[piece.data]
        term = mix((kind[:-2] << np.uint64(16)) | (kind[1:-1] << np.uint64(8)) | kind[2:]) % np.uint64(TERMS - REPEAT_TERMS)
        text = np.repeat(np.arange(texts), lengths)
        inside = text[:-2] == text[2:]
        cell = text[:-2][inside] * TERMS + term[inside].astype(np.int64) + REPEAT_TERMS
        out += np.bincount(cell, minlength=texts * TERMS).reshape(texts, TERMS) / np.maximum(lengths, 1)[:, None]
    words = words_of(piece)
    counts = np.maximum(np.bincount(words.text, minlength=texts), 1)
    back = np.zeros(len(words.text), dtype=bool)
    for step in range(1, 9):
        same = (words.hash[step:] == words.hash[:-step]) & (words.text[step:] == words.text[:-step])
        back[step:] |= same
        if step == 1:
            out[:, 0] = np.bincount(words.text[1:][same], minlength=texts) / counts
    out[:, 1] = np.bincount(words.text[back], minlength=texts) / counts
    return np.sqrt(out)


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in text_slices(batch.column(0), rows=SLICE_ROWS):
            weights = style_terms(piece)
            row, term = np.nonzero(weights)
            offsets = np.searchsorted(row, np.arange(piece.size + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array(offsets), pa.array(term.astype(np.int32))),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(weights[row, term])),
                 batch.column(1).slice(piece.first, piece.size)], names=["term", "weight", "label"])


class QualityModel:
    """Labelled latent vectors; scores texts by their neighbours' votes."""

    def __init__(self, scale: np.ndarray, basis: np.ndarray, vectors: np.ndarray, labels: np.ndarray):
        self.scale, self.basis, self.vectors, self.labels = scale, basis, vectors, labels

    @classmethod
    def fit(cls, labelled: DataFrame) -> QualityModel:
        """Fit from (text, label 0/1) rows; without any, every score is 0.5."""
        rows = stored(labelled.mapInArrow(_training_rows, "term array<int>, weight array<float>, label int"), "style-rows")
        found = rows.toArrow().combine_chunks()
        count = found.num_rows
        if not count:
            return cls(np.ones(TERMS, np.float32), np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0))
        term, weight = found.column("term").combine_chunks(), found.column("weight").combine_chunks()
        flat = term.flatten().to_numpy()
        scale = (1 + np.log((1 + count) / (1 + np.bincount(flat, minlength=TERMS)))).astype(np.float32)
        by_term = F.lit(scale.tolist())
        weighted = rows.select("term", F.zip_with(
            "term", "weight", lambda t, w: (F.element_at(by_term, t + 1) * w).cast("float")).alias("weight"))
        basis = latent_basis(weighted, TERMS, DIMENSIONS)
        sizes = np.diff(term.offsets.to_numpy())
        dense = np.zeros((count, TERMS), dtype=np.float32)
        dense[np.repeat(np.arange(count), sizes), flat] = weight.flatten().to_numpy()
        return cls(scale, basis, unit_rows((dense * scale) @ basis), found.column("label").to_numpy().astype(np.float32))

    def scores(self, piece: TextSlice) -> np.ndarray:
        """Share of good neighbours by weight, 0 to 1."""
        if not len(self.labels):
            return np.full(piece.size, 0.5)
        cosines = unit_rows((style_terms(piece) * self.scale) @ self.basis) @ self.vectors.T
        voters = min(NEIGHBOURS, len(self.labels))
        near = np.argpartition(-cosines, voters - 1, axis=1)[:, :voters]
        weight = np.maximum(np.take_along_axis(cosines, near, axis=1), 1e-6) ** 4
        return np.clip((weight * self.labels[near]).sum(axis=1) / weight.sum(axis=1), 0, 1).astype(np.float64)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with one column more, replaced if present: quality_score.

    Higher means better written. Null and empty texts are scored like any other.
    """
    rest = docs.drop("quality_score")
    at = rest.columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.scores(piece) for piece in text_slices(batch.column(at), rows=SLICE_ROWS)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.zeros(0), *found]))],
                                             names=[*batch.schema.names, "quality_score"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema]
    return rest.mapInArrow(score, ", ".join([*fields, "quality_score double"]))


def quality_model(spark, tables_dir: str) -> QualityModel:
    """The model fitted from the labelled documents outside the held-out quarter."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    return QualityModel.fit(labelled_texts(docs, labels, "quality", (4, 2), LABELLED_ROWS))


def document_quality(spark, tables_dir: str) -> DataFrame:
    """Every document's quality score and verdict, marked if its label was held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return score_quality(docs, quality_model(spark, tables_dir)).select(
        "doc_id", F.coalesce(fold_of(F.col("doc_id"), 4) == 2, F.lit(False)).alias("held_out"),
        F.col("quality_score").alias("score"), (F.col("quality_score") >= GOOD).cast("int").alias("predicted"))
