"""Clusters against plain whole-distance rounds in Python integers."""

import hashlib
import math

import numpy as np
import pytest

from gamepulse.llm import centroids


def plain_clusters(rows, clusters, rounds, scale=256, seed=2):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows]
    order = sorted((hashlib.sha256(f"{seed}:{i}".encode()).hexdigest(), v) for i, v in kept)
    centers = [v for _, v in order[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centers)) for _, v in kept]

    for _ in range(rounds):
        groups = {}
        for (_, v), (_, k) in zip(kept, assign()):
            groups.setdefault(k, []).append(v)
        for k, members in groups.items():
            centers[k] = [sum(column) // len(members) for column in zip(*members)]
    found = assign()
    inertia = [sum(d for d, k in found if k == c) for c in range(len(centers))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers]
    return sorted((i, k, d, inertia[k], sum(inertia), digests[k]) for (i, _), (d, k) in zip(kept, found))


def test_clusters_equal_plain_rounds(spark):
    dice = np.random.default_rng(8)
    middles = dice.normal(0, 0.4, (6, 16))
    rows = [(i, (middles[i % 6] + dice.normal(0, 0.15, 16)).round(3).tolist()) for i in range(400)]
    rows += [(900 + i, rows[3][1]) for i in range(40)] + [(rows[5][0], rows[5][1])]
    odd = [(2000, None), (2001, [1.0] * 15), (2002, [float("nan")] + [0.0] * 15), (2003, [None] + [0.0] * 15),
           (2004, [float("inf")] * 16), (2005, [])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<float>, cluster string")
    as_floats = [(i, np.float32(v).astype(float).tolist()) for i, v in rows]
    found = centroids.cluster_vectors(table.repartition(5), clusters=9, rounds=3, width=16).collect()
    assert sorted(map(tuple, found)) == plain_clusters(as_floats, 9, 3)


def test_huge_components_stay_exact(spark):
    rows = [(i, [float((i * 7919 + c * 31) % 1000 * 400)] * 8) for i, c in zip(range(60), range(60))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = centroids.cluster_vectors(table, clusters=5, rounds=2, width=8).collect()
    assert sorted(map(tuple, found)) == plain_clusters(rows, 5, 2)


def test_ties_go_to_the_smaller_number():
    centers = np.array([[8] * 8, [0] * 8, [0] * 8, [-8] * 8])
    number, distance = centroids.nearest(np.array([[4] * 8, [0] * 8, [-4] * 8]), centers)
    assert number.tolist() == [0, 1, 1] and distance.tolist() == [128, 0, 128]


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 64), (None, [0.25] * 64)], "vec_id long, embedding array<float>")
    found = {r.vec_id: (r.cluster, r.distance) for r in centroids.cluster_vectors(table, rounds=0).collect()}
    assert found == {1: (0, 0), None: (0, 64 * 64 * 64)}
    assert centroids.cluster_vectors(table.where("vec_id is null")).count() == 0
    assert centroids.cluster_vectors(table.limit(0)).count() == 0
    with pytest.raises(ValueError):
        centroids.cluster_vectors(table, width=60)


def test_embeddings_of_the_tables(spark, odd):
    found = centroids.clustered_vectors(spark, odd).collect()
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()
            if r.embedding is not None and len(r.embedding) == 64 and all(x is not None and math.isfinite(x) for x in r.embedding)]
    assert sorted(map(tuple, found)) == plain_clusters(rows, 40, 5)
