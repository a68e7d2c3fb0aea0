"""Toxic passages as maximum-scoring segments of word log-odds.

Words and their beginnings are counted in toxic and clean training texts. Their
log-odds, smoothed by a Dirichlet prior that follows overall frequency, are taken
at the lower end of their confidence interval; all other words cost a little. One
linear scan then finds every maximal segment of a text. Segment scores of clean
texts follow an extreme-value law, which turns a document's segments into one
surprise value; a logistic curve maps that to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.labels import fold_of, labelled_texts
from gamepulse.llm.storage import stored
from gamepulse.llm.words import SpanHasher, TextSlice, mix, text_slices, word_spans

LABELLED_ROWS = 40_000
# Word beginnings of these lengths (bytes) are counted besides whole words.
BEGINNINGS = (4, 5, 6)
# Strength of the Dirichlet prior, as a number of texts.
PRIOR_TEXTS = 10.0
# Standard errors subtracted from each log-odds.
CAUTION = 2.5
LEAST_TEXTS = 3
SURPRISE_STEP = 0.25
TOXIC = 0.5


def word_units(piece: TextSlice) -> tuple[np.ndarray, list[np.ndarray]]:
    """Text index per word, and the hashes of the whole word and of its beginnings."""
    text, start, end = word_spans(piece)
    hasher = SpanHasher(piece.data)
    units = [hasher(start, end)]
    for length in BEGINNINGS:
        units.append(mix(hasher(start, np.minimum(start + length, end)) + np.uint64(length)))
    return text, units


class Segment(NamedTuple):
    """Words first to last of a text (last exclusive) and their summed score."""

    first: int
    last: int
    score: float


def maximal_segments(places: np.ndarray, gains: np.ndarray, cost: float) -> list[Segment]:
    """All maximal scoring segments, given the scoring words; every other word costs ``cost``.

    Ruzzo and Tompa's scan: each scoring word opens a segment, which joins
    earlier ones as long as that raises the total. A segment remembers the last
    one before it that starts from a lower total, so those between are passed
    over at once and the time is linear in the scoring words.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total, at = 0.0, 0
    for place, gain in zip(places.tolist(), gains.tolist()):
        before = total - cost * (place - at)
        total, at = before + gain, place + 1
        first, low, lower = place, before, len(found) - 1
        while lower >= 0 and found[lower][2] >= low:
            lower = found[lower][4]
        while lower >= 0 and found[lower][3] < total:
            first, _, low, _, below = found[lower]
            del found[lower:]
            lower = below
        found.append((first, at, low, total, lower))
    return [Segment(first, last, high - low) for first, last, low, high, _ in found]


class ToxicityModel(NamedTuple):
    """Scoring units with their gains, the cost of other words, and the calibration."""

    units: np.ndarray
    gains: np.ndarray
    cost: float
    density: float = 1.0
    bias: float = 0.0
    slope: float = 1.0

    def segments(self, piece: TextSlice) -> list[tuple[int, list[Segment]]]:
        """(word count, maximal segments) of each text."""
        text, units = word_units(piece)
        gain = np.zeros(len(text))
        if len(self.units):
            for unit in units:
                at = np.minimum(np.searchsorted(self.units, unit), len(self.units) - 1)
                gain = np.maximum(gain, np.where(self.units[at] == unit, self.gains[at], 0.0))
        counts = np.bincount(text, minlength=piece.size)
        first = np.cumsum(counts) - counts
        hits = np.flatnonzero(gain)
        edges = np.searchsorted(text[hits], np.arange(piece.size + 1))
        out = []
        for k in range(piece.size):
            own = hits[edges[k]:edges[k + 1]]
            out.append((int(counts[k]), maximal_segments(own - first[k], gain[own], self.cost) if len(own) else []))
        return out

    def surprise(self, words: int, segments: list[Segment]) -> float:
        """How unlikely a clean text of this length has such segments: -ln of the joined tail probability."""
        if not segments:
            return 0.0
        room = np.log(max(self.density * max(words, 1), 1e-9))
        return float(sum(max(0.0, s.score - room) for s in segments))

    def probability(self, surprise: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.bias + self.slope * surprise, -50, 50)))


def _unit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts per unit and label, summed per batch."""
    for batch in batches:
        for piece in text_slices(batch.column(0)):
            label = batch.column(1).slice(piece.first, piece.size).to_numpy()
            text, units = word_units(piece)
            for unit in units:
                order = np.lexsort((text, unit))
                unit, owner = unit[order], text[order]
                fresh = np.ones(len(unit), dtype=bool)
                fresh[1:] = (unit[1:] != unit[:-1]) | (owner[1:] != owner[:-1])
                value, at = np.unique(unit[fresh], return_inverse=True)
                toxic = np.bincount(at, label[owner[fresh]], minlength=len(value))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(value.view(np.int64)), pa.array(toxic.astype(np.int64)),
                     pa.array((np.bincount(at, minlength=len(value)) - toxic).astype(np.int64))],
                    names=["unit", "toxic", "clean"])


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit from (text, label 0/1) rows. With one label only, nothing scores."""
    labelled = stored(labelled, "labelled-texts")
    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 1.0, bias=-2.0 if clean else 0.0)
    counts = labelled.mapInArrow(_unit_counts, "unit long, toxic long, clean long").groupBy("unit").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    prior = PRIOR_TEXTS * (F.col("toxic") + F.col("clean")) / (toxic + clean)
    in_toxic, in_clean = F.col("toxic") + prior, F.col("clean") + prior
    odds = (F.log(in_toxic / (toxic + PRIOR_TEXTS - in_toxic + 1)) - F.log(in_clean / (clean + PRIOR_TEXTS - in_clean + 1)))
    gain = odds - CAUTION * F.sqrt(1 / (in_toxic + 0.5) + 1 / (in_clean + 0.5)) 
    found = (counts.where(F.col("toxic") >= LEAST_TEXTS).withColumn("gain", gain).where("gain > 0.5")
             .orderBy("unit").select("unit", "gain").toArrow())
    units, gains = found.column(0).to_numpy().view(np.uint64), found.column(1).to_numpy()
    order = np.argsort(units)
    model = ToxicityModel(units[order], gains[order], 0.02)
    room = _surprises(labelled, model).where("label = 0").agg(F.count("*"), F.sum(
        F.greatest(F.col("words"), F.lit(1)) * F.exp(-F.col("best")))).first()
    model = model._replace(density=room[0] / max(room[1], 1e-9))
    steps = (_surprises(labelled, model).groupBy(F.round(F.col("surprise") / SURPRISE_STEP).alias("step"))
             .agg(F.sum("label").alias("toxic"), F.count("*").alias("all")).toPandas())
    bias, slope = logistic_curve(steps["step"].to_numpy() * SURPRISE_STEP, steps["toxic"].to_numpy(), steps["all"].to_numpy())
    return model._replace(bias=bias, slope=slope)


def logistic_curve(x: np.ndarray, hits: np.ndarray, counts: np.ndarray) -> tuple[float, float]:
    """(bias, slope) of a rising logistic curve through grouped outcomes, lightly regularised."""
    x = np.minimum(np.asarray(x, dtype=float), 20.0)
    rows, weights = np.stack([np.ones_like(x), x], axis=1), np.array([0.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (hits - counts * p) - 0.5 * weights
        curve = (rows * (counts * p * (1 - p))[:, None]).T @ rows + 0.5 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        weights = weights + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(weights[0]), float(max(weights[1], 1e-3))


def _surprises(labelled: DataFrame, model: ToxicityModel) -> DataFrame:
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [f for piece in text_slices(batch.column(0)) for f in shared.value.segments(piece)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([n for n, _ in found], pa.int64()),
                 pa.array([max((s.score for s in segments), default=0.0) for _, segments in found], pa.float64()),
                 pa.array([shared.value.surprise(n, segments) for n, segments in found], pa.float64())],
                names=["label", "words", "best", "surprise"])

    return labelled.select("text", "label").mapInArrow(measure, "label int, words long, best double, surprise double")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score and passages (first word, last word, score) for every row of ``docs``.

    Null and empty texts have no passages and the lowest score. Repeated rows
    stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [f for piece in text_slices(batch.column(1)) for f in shared.value.segments(piece)]
            surprise = np.array([shared.value.surprise(n, segments) for n, segments in found])
            passages = [[{"first": s.first, "last": s.last, "score": s.score} for s in segments] for _, segments in found]
            kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.probability(surprise), pa.float64()),
                                              pa.array(passages, kind)], names=["doc_id", "score", "passages"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        score, "doc_id long, score double, passages array<struct<first:int,last:int,score:double>>")


def document_toxicity(spark, tables_dir: str) -> DataFrame:
    """Every document's toxicity score, verdict and passages, marked if its label was held out."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    model = fit_toxicity(labelled_texts(docs, labels, "toxic", (5, 0), LABELLED_ROWS))
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(fold_of(F.col("doc_id"), 5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"), "passages")
