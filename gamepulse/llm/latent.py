"""Latent semantic spaces by distributed randomised SVD of sparse term rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Rows multiplied at a time.
BLOCK_ROWS = 256
# Multiplications by the term matrix after the first; each sharpens the space.
POWER_STEPS = 2
SPARE_DIMENSIONS = 8


def latent_basis(rows: DataFrame, terms: int, dimensions: int, seed: int = 1) -> np.ndarray:
    """The leading right singular vectors (terms x dimensions) of a sparse row matrix.

    ``rows`` has term array<int> and weight array<float>. Random directions are
    multiplied by the matrix and its transpose inside the tasks; each task
    returns one matrix of ``terms x dimensions``, and the driver adds and
    orthogonalises them. Fewer rows than dimensions leave the rest zero.
    """
    spark = rows.sparkSession
    wide = dimensions + SPARE_DIMENSIONS

    def multiplied(directions: np.ndarray) -> np.ndarray:
        shared = spark.sparkContext.broadcast(directions)

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((terms, wide), dtype=np.float32)
            for whole in batches:
                for first in range(0, whole.num_rows, BLOCK_ROWS):
                    batch = whole.slice(first, BLOCK_ROWS)
                    term, weight = batch.column(0).flatten().to_numpy(), batch.column(1).flatten().to_numpy()
                    sizes = np.diff(batch.column(0).offsets.to_numpy())
                    row = np.repeat(np.arange(len(sizes)), sizes)
                    dense = np.zeros((len(sizes), terms), dtype=np.float32)
                    np.add.at(dense, (row, term), weight)
                    used = np.unique(term)
                    dense = dense[:, used]
                    total[used] += dense.T @ (dense @ shared.value[used])
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["part"])

        parts = rows.select("term", "weight").mapInArrow(multiply, "part binary")
        return sum(np.frombuffer(r["part"], np.float32).reshape(terms, wide).astype(np.float64)
                   for r in parts.toLocalIterator())

    basis = np.random.default_rng(seed).standard_normal((terms, wide)).astype(np.float32)
    for _ in range(POWER_STEPS):
        basis = np.linalg.qr(multiplied(basis))[0].astype(np.float32)
    image = multiplied(basis)
    values, turn = np.linalg.eigh(basis.T.astype(np.float64) @ image)
    lead = np.argsort(values)[::-1][:dimensions]
    kept = (basis @ turn[:, lead]).astype(np.float32)
    kept[:, values[lead] <= 1e-9 * max(values.max(), 1e-30)] = 0
    return kept


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; zero rows stay zero."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
