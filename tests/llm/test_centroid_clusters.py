"""Clusters against plain k-means over Python integers, on small vectors made up for the test."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from tidecount.llm.centroid_clusters import Heaps, cluster_vectors, embedding_clusters, rescan


def plain(rows, k, rounds, dims, scale=256):
    kept = [(i, [math.floor(x * scale) for x in v]) for i, v in rows if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    digest = lambda i: hashlib.sha256(f"2:{'' if i is None else i}".encode()).hexdigest()
    centroids = [v for _, v in sorted((digest(i), v) for i, v in kept)[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for j, vs in groups.items():
            centroids[j] = [sum(x) // len(vs) for x in zip(*vs, strict=True)]
    out = [(i, *nearest(v)[::-1]) for i, v in kept]
    total = {}
    for _, c, d in out:
        total[c] = total.get(c, 0) + d
    return [(i, c, d, total[c], sum(total.values()), centroids[c]) for i, c, d in out]


def rows(seed, n, dims, spread):
    rnd = random.Random(seed)
    middles = [[rnd.gauss(0, 1) for _ in range(dims)] for _ in range(9)]
    found = [(i, [x + rnd.gauss(0, spread) for x in rnd.choice(middles)]) for i in range(n)]
    same = [(n + i, found[0][1]) for i in range(n // 3)]
    odd = [(9000, None), (9001, [0.5] * (dims - 1) + [None]), (9002, [math.nan] * dims), (9003, [1.0]), (9004, [-math.inf] * dims), (None, [0.25] * dims), (7, [2000.0] * dims), (7, [2000.0] * dims)]
    return found + same + odd


@pytest.mark.parametrize(("seed", "n", "dims", "k", "rounds", "spread"), [(1, 400, 6, 12, 5, 0.3), (2, 300, 2, 20, 8, 0.01), (3, 200, 3, 1, 2, 1.0), (4, 90, 64, 40, 5, 0.5), (5, 10, 2, 40, 3, 1.0)])
def test_equals_plain_rounds(spark, seed, n, dims, k, rounds, spread):
    table = rows(seed, n, dims, spread)
    vectors = spark.createDataFrame([(i, v, 3, "x") for i, v in table], "vec_id long, embedding array<double>, cluster int, id string").repartition(3)
    got = cluster_vectors(vectors, k, rounds, dims).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, plain(table, k, rounds, dims)))


def test_empty_table(spark):
    assert cluster_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")).collect() == []


def test_only_expired_members_are_popped():
    vectors, centroids = np.array([[0], [1], [9], [10], [5]]), np.array([[0], [10]])
    heaps = Heaps(np.arange(5), np.full(5, -np.inf), np.array([0, 5, 5]))
    heaps, popped, _, new = rescan(vectors, heaps, np.zeros(2), centroids)
    assert sorted(popped) == [0, 1, 2, 3, 4]
    assert dict(zip(popped.tolist(), new.tolist(), strict=True)) == {0: 0, 1: 0, 2: 1, 3: 1, 4: 0}
    _, popped, _, _ = rescan(vectors, heaps, np.array([1.0, 1.0]), centroids)
    assert popped.tolist() == [4]
    _, popped, _, _ = rescan(vectors, heaps, np.array([8.5, 1.0]), centroids)
    assert sorted(popped) == [1, 4]


def test_figures_of_the_embedding_table(spark, tmp_path):
    table = rows(6, 60, 64, 0.5)
    spark.createDataFrame(table, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    digest = lambda c: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
    want = [(*row[:5], digest(row[5])) for row in plain(table, 40, 5, 64)]
    assert sorted(map(repr, map(tuple, embedding_clusters(spark, str(tmp_path)).collect()))) == sorted(map(repr, want))
