"""Clustering against a plain k-means over all distances. The vectors are made up for the tests."""

import hashlib
import random

import numpy as np

from reviewscope.llm import centroids
from reviewscope.llm.centroids import Clusters, cluster_vectors

ROWS = "vec_id long, vector array<long>, cluster string"


def _plain(rows, k, rounds, seed):
    rows = sorted(rows, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    points = [v for _, v in rows]
    centers = points[:k]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centers))
    for _ in range(rounds):
        groups = [[v for v in points if nearest(v)[1] == i] for i in range(len(centers))]
        centers = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centers)]
    return sorted((i, *nearest(v)[::-1]) for i, v in rows), centers


def _check(spark, rows, k, rounds, width):
    usable = [r for r in rows if r[0] is not None and r[1] is not None and len(r[1]) == width and None not in r[1] and max(map(abs, r[1])) < 2**40]
    table = spark.createDataFrame([(*r, "x") for r in rows], ROWS).repartition(3)
    got, centers = cluster_vectors(table, k, rounds, width, seed=7)
    assert (sorted(map(tuple, got.collect())), centers) == _plain(usable, k, rounds, 7)


def test_equals_plain_clustering_with_ties_and_odd_rows(spark):
    rng = random.Random(1)
    rows = [(i, [rng.randrange(-3, 4) for _ in range(3)]) for i in range(150)]
    odd = [(None, [1, 2, 3]), (900, None), (901, [1, None, 2]), (902, [1, 2]), (903, []), (904, [2**60, 0, 0]), (5, rows[5][1]), (6, [9, 9, 9])]
    _check(spark, rows + odd, 6, 4, 3)


def test_few_or_no_vectors(spark):
    _check(spark, [(1, [5, 5]), (2, [5, 5])], 4, 3, 2)
    got, centers = cluster_vectors(spark.createDataFrame([], ROWS), 4, 3, 2)
    assert got.columns == ["vec_id", "cluster", "distance"] and got.count() == 0 and centers == []


def test_bounds_spare_exact_comparisons(monkeypatch):
    rng = np.random.default_rng(2)
    centers = rng.integers(-900, 900, (8, 64))
    vectors = np.repeat(centers, 200, axis=0) + rng.integers(-20, 21, (1600, 64))
    known = np.sqrt([centroids._distances(vectors, p).astype(float) for p in centers]).T
    clusters, compared = Clusters(centers, centers), []
    plain = centroids._distances
    monkeypatch.setattr(centroids, "_distances", lambda v, p: compared.append(len(v)) or plain(v, p))
    cluster, _ = clusters.assign(vectors, known)
    assert (cluster == np.repeat(np.arange(8), 200)).all() and sum(compared) < 1600


def test_registered_job_reads_the_stored_vectors(spark, tmp_path):
    rows = [(i, [float(i % 9)] * 64) for i in range(40)] + [(50, [float("nan")] * 64), (51, [1.0] * 63), (52, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = centroids.embedding_clusters(spark, str(tmp_path)).collect()
    assert {r.vec_id for r in got} == set(range(40))
    assert {r.inertia for r in got} == {sum(r.distance for r in got)}
    expected, centers = _plain([(i, [1024 * (i % 9)] * 64) for i in range(40)], 8, 10, 3)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == expected
    assert {(r.cluster, r.centroid_sha256) for r in got} == {
        (c, hashlib.sha256(",".join(map(str, centers[c])).encode()).hexdigest()) for _, c, _ in expected}
