"""Exact top-k inner products with one KD-tree per shard of vectors.

Vectors are scaled to integers. Each shard splits its vectors at medians into a
tree whose nodes carry tight bounding boxes. A query visits the boxes in the
order of the largest inner product they could hold and stops when no box can
reach its k-th score. Queries are answered in blocks: a first shard gives every
query a k-th score to start from, which then travels to all other shards.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.llm.storage import stored

LEAF_ROWS = 128
# Vectors in one tree; a larger shard grows several trees in turn.
TREE_ROWS = 200_000
# Queries sent to the shards at a time (64 components of 8 bytes: 10 MB).
QUERY_BLOCK = 20_000
# Products and sums below this are exact in double precision.
EXACT = 2 ** 53


class Tree(NamedTuple):
    """Nodes in preorder: box corners, children (-1 for a leaf) and row range."""

    low: np.ndarray
    high: np.ndarray
    left: list[int]
    right: list[int]
    first: list[int]
    last: list[int]
    vectors: np.ndarray
    ids: np.ndarray


def build_tree(vectors: np.ndarray, ids: np.ndarray) -> Tree:
    """Split rows at the median of the widest component until leaves are small."""
    order = np.arange(len(ids))
    low, high, left, right, first, last = [], [], [], [], [], []
    open_nodes = [(0, len(ids), None)]
    while open_nodes:
        start, stop, parent = open_nodes.pop()
        node, rows = len(first), vectors[order[start:stop]]
        if parent is not None:
            (left if left[parent] < 0 else right)[parent] = node
        low.append(rows.min(axis=0))
        high.append(rows.max(axis=0))
        left.append(-1)
        right.append(-1)
        first.append(start)
        last.append(stop)
        width = high[-1] - low[-1]
        if stop - start > LEAF_ROWS and width.any():
            middle = (stop - start) // 2
            order[start:stop] = order[start:stop][np.argpartition(rows[:, width.argmax()], middle)]
            open_nodes += [(start + middle, stop, node), (start, start + middle, node)]
    return Tree(np.array(low), np.array(high), left, right, first, last, vectors[order], ids[order])


def _products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products: in double precision where it holds them, else in Python integers."""
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(query).max(initial=0)) * max(1, len(query))
    if largest < EXACT:
        return (vectors.astype(np.float64) @ query.astype(np.float64)).astype(np.int64)
    return vectors.astype(object) @ query.astype(object)


def search(tree: Tree, query: np.ndarray, own: int, k: int, floor: int | None) -> list[tuple[int, int]]:
    """Up to ``k`` (score, -id), best first, of rows other than ``own`` scoring at least ``floor``."""
    positive = query > 0
    bounds = _products_of_boxes(tree, query, positive)
    best: list[tuple[int, int]] = []
    waiting = [(-bounds[0], 0)]
    while waiting:
        bound, node = heapq.heappop(waiting)
        bar = best[0][0] if len(best) == k else floor
        if bar is not None and -bound < bar:
            break
        if tree.left[node] >= 0:
            for child in (tree.left[node], tree.right[node]):
                heapq.heappush(waiting, (-bounds[child], child))
            continue
        rows = slice(tree.first[node], tree.last[node])
        scores, ids = _products(tree.vectors[rows], query), tree.ids[rows]
        keep = ids != own
        if bar is not None:
            keep &= (scores >= bar).astype(bool)
        for score, row in zip(scores[keep].tolist(), ids[keep].tolist()):
            if len(best) < k:
                heapq.heappush(best, (score, -row))
            elif (score, -row) > best[0]:
                heapq.heapreplace(best, (score, -row))
    return sorted(best, reverse=True)


def _products_of_boxes(tree: Tree, query: np.ndarray, positive: np.ndarray) -> list[int]:
    """Largest inner product possible in each node's box."""
    return _products(np.where(positive, tree.high, tree.low), query).tolist()


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as rows, short ones filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _search_shard(batches: Iterator[pa.RecordBatch], queries, k: int, width: int) -> Iterator[pa.RecordBatch]:
    wanted, own, floors = queries.value
    held: list[pa.RecordBatch] = []

    def answer() -> pa.RecordBatch:
        tree = build_tree(np.concatenate([_matrix(b.column(1), width) for b in held]),
                          np.concatenate([b.column(0).to_numpy() for b in held]))
        found = [(q, -row, score) for query, q, floor in zip(wanted, own, floors)
                 for score, row in search(tree, query, q, k, floor)]
        return pa.RecordBatch.from_arrays([pa.array([f[c] for f in found], pa.int64()) for c in range(3)],
                                          names=["query_id", "vec_id", "score"])

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.num_rows for b in held) >= TREE_ROWS:
            yield answer()
            held = []
    if held:
        yield answer()


def nearest_by_product(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """query_id, rank, vec_id and score: the ``k`` best rows for every query row.

    ``vectors`` has vec_id and embedding; components become floor(scale * x).
    The score is the integer inner product; ties go to the smaller vec_id, and a
    query's own vec_id is left out. Rows whose vec_id or vector is null, or
    whose vector holds a null or non-finite component, take no part; rows that
    repeat a vec_id and vector count once. Shorter vectors are compared as if
    filled up with zeros.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = stored(vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False)))
                    .select(F.col("vec_id").cast("long").alias("vec_id"),
                            F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("embedding"))
                    .distinct(), "scaled-vectors")
    width = scaled.agg(F.max(F.size("embedding"))).first()[0] or 0
    queries = stored(scaled.where(is_query), "query-vectors")
    blocks = -(-queries.count() // QUERY_BLOCK)
    found = []
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not own.num_rows:
            continue
        ids = own.column("vec_id").to_numpy()
        wanted = _matrix(own.column("embedding").combine_chunks(), width)

        def scores(rows: DataFrame, floors: list[int | None]) -> DataFrame:
            sent = spark.sparkContext.broadcast((wanted, ids.tolist(), floors))
            return rows.mapInArrow(lambda batches: _search_shard(batches, sent, k, width),
                                   "query_id long, vec_id long, score long")

        first = scores(queries.limit(LEAF_ROWS * 16).coalesce(1), [None] * len(ids))
        known = {r["query_id"]: r["bar"] for r in first.groupBy("query_id").agg(
            F.count("*").alias("n"), F.min("score").alias("bar")).where(F.col("n") == k).collect()}
        found.append(stored(scores(scaled, [known.get(i) for i in ids.tolist()]), "shard-answers"))
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    answers = found[0]
    for more in found[1:]:
        answers = answers.union(more)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (answers.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all embeddings."""
    return nearest_by_product(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
