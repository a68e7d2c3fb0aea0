"""Centroid clustering with exact progressive search in Walsh-Hadamard coefficients.

Vectors are scaled to integers and transformed once; the transform multiplies
every squared distance by the number of components and changes nothing else, so
all arithmetic is exact. A search adds up squared coefficient differences from
coarse coefficients (few sign changes) to fine ones. The centroid that looks
nearest after the coarse ones is measured in full; others drop out as soon as
their sum exceeds its distance. What remains is measured to the last coefficient.

Each round sends the centroids to the vectors and brings back one sum per centroid
and task; only centroids reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.storage import stored

# Larger scaled components count as this, so that distances fit a long.
LARGEST = 1 << 27
# Sums of squares below this are exact in double precision.
EXACT = 1 << 53
# Coefficients added before centroids are compared again.
STEP = 8
# Vectors compared at a time.
BLOCK_ROWS = 4096


def walsh_hadamard(width: int) -> np.ndarray:
    """The transform's matrix for a power of two, rows in order of their sign changes."""
    signs = np.ones((1, 1), dtype=np.int64)
    while len(signs) < width:
        signs = np.block([[signs, signs], [signs, -signs]])
    return signs[np.argsort((np.diff(signs, axis=1) != 0).sum(axis=1))]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid and the squared distance in coefficients, for each row.

    Both arguments hold integer coefficients, coarse ones first. Ties go to the
    smaller number.
    """
    largest = int(max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)))
    kind = np.float64 if 4 * largest * largest * vectors.shape[1] < EXACT else object
    vectors, centroids = vectors.astype(kind), centroids.astype(kind)
    rows = np.arange(len(vectors))

    def gained(row: np.ndarray, centroid: np.ndarray, first: int, last: int) -> np.ndarray:
        return ((vectors[row, first:last] - centroids[centroid, first:last]) ** 2).sum(axis=1)

    coarse, wide = vectors[:, None, :STEP] - centroids[None, :, :STEP], vectors.shape[1]
    sums = (coarse * coarse).sum(axis=2)
    likely = sums.argmin(axis=1)
    bound = sums[rows, likely] + gained(rows, likely, STEP, wide)
    row, centroid = np.nonzero(sums <= bound[:, None])
    total = sums[row, centroid]
    for first in range(STEP, wide, STEP):
        total = total + gained(row, centroid, first, first + STEP)
        open_still = (total <= bound[row]).astype(bool)
        row, centroid, total = row[open_still], centroid[open_still], total[open_still]
    order = np.lexsort((centroid, total.astype(np.int64) if kind is np.float64 else _ranks(total), row))
    best = order[np.searchsorted(row[order], rows)]
    return centroid[best], total[best]


def _ranks(values: np.ndarray) -> np.ndarray:
    """Places of Python integers in their order, equal ones alike."""
    return np.unique(values, return_inverse=True)[1]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, scale: int = 256, width: int = 64,
                    seed: int = 2) -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia and centroid_sha256 for every vector.

    ``vectors`` has vec_id and embedding. Rows take part if the embedding has
    ``width`` components (a power of two, 8 at least), none null or non-finite;
    components become floor(scale * x), 2^27 at most in size. The first centroids
    are the vectors with the smallest sha256 of ``seed:vec_id``. Each round assigns
    every vector to its nearest centroid (ties: smaller number) and moves each
    centroid to the floor of its vectors' mean; those without vectors stay.
    Distances are squared; inertia is their sum, null beyond a long. Repeated
    rows each count. Rows without an id are clustered but never start a
    centroid; if no row has an id, the result is empty.
    """
    if width < STEP or width & (width - 1):
        raise ValueError("width must be a power of two, 8 at least")
    spark = vectors.sparkSession
    transform = walsh_hadamard(width)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where((F.size("embedding") == width) & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))

    def coefficients(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scaled = np.clip(np.floor(_matrix(batch.column(1), width) * scale), -LARGEST, LARGEST)
            found = (scaled @ transform.T.astype(np.float64)).astype(np.int64)
            offsets = pa.array(np.arange(len(found) + 1, dtype=np.int32) * width)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))],
                                             names=["vec_id", "coefficients"])

    kept = stored(whole.mapInArrow(coefficients, "vec_id long, coefficients array<long>"), "vector-coefficients")
    first = (kept.where(F.col("vec_id").isNotNull())
             .orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), "coefficients")
             .limit(clusters).select("coefficients").collect())
    centroids = np.array([row["coefficients"] for row in first], dtype=np.int64).reshape(-1, width)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, "
                                         "centroid_sha256 string")

    def assigned(batches: Iterator[pa.RecordBatch], current) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
        for whole_batch in batches:
            for at in range(0, whole_batch.num_rows, BLOCK_ROWS):
                batch = whole_batch.slice(at, BLOCK_ROWS)
                rows = _matrix(batch.column(1), width)
                yield batch.column(0), rows, *nearest(rows, current.value)

    for _ in range(rounds):
        sent = spark.sparkContext.broadcast(centroids)

        def sums(batches: Iterator[pa.RecordBatch], current=sent) -> Iterator[pa.RecordBatch]:
            """Each centroid's number of vectors and their summed coefficients in this task."""
            count, total = np.zeros(len(current.value), dtype=np.int64), np.zeros(current.value.shape, dtype=np.int64)
            for _, rows, cluster, _ in assigned(batches, current):
                count += np.bincount(cluster, minlength=len(count))
                np.add.at(total, cluster, rows)
            used = np.flatnonzero(count)
            place = np.tile(np.arange(width + 1, dtype=np.int32), len(used))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(used, width + 1).astype(np.int32)), pa.array(place),
                 pa.array(np.column_stack([total[used], count[used]]).ravel())], names=["cluster", "place", "value"])

        moved = (kept.mapInArrow(sums, "cluster int, place int, value long").groupBy("cluster", "place")
                 .agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect())
        table = np.zeros((len(centroids), width + 1), dtype=object)
        for row in moved:
            table[row["cluster"], row["place"]] = int(row["value"])
        centroids = centroids.copy()
        for cluster in np.flatnonzero(table[:, width] > 0):
            # The transform is its own inverse but for the order of its rows and the factor ``width``.
            components = (table[cluster, :width] @ transform.astype(object)) // (width * table[cluster, width])
            centroids[cluster] = transform @ components.astype(np.int64)

    sent = spark.sparkContext.broadcast(centroids)

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, total in assigned(batches, sent):
            distance = [int(t) // width for t in total]
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance, pa.int64())],
                                             names=["vec_id", "cluster", "distance"])

    found = stored(kept.mapInArrow(answers, "vec_id long, cluster int, distance long"), "clustered-vectors")
    inertia = {row["cluster"]: int(row["total"]) for row in found.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}

    def as_long(value: int) -> int | None:
        return value if value < 1 << 63 else None

    places = [(int(c), as_long(total), as_long(sum(inertia.values())), _digest(transform.T @ centroids[c] // width))
              for c, total in inertia.items()]
    about = spark.createDataFrame(places, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                                                            "centroid_sha256")


def _digest(components: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, components.tolist())).encode()).hexdigest()


def clustered_vectors(spark, tables_dir: str) -> DataFrame:
    """Every embedding's cluster of 40, after five rounds."""
    return cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
