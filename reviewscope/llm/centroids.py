"""Centroid clustering (k-means) of whole-number vectors, exact in every round.

Pivots are fixed points, the first centroids, and each vector keeps its
distances to them. By Ptolemy's inequality, for pivots p and q,

    d(x, c) * d(p, q) >= |d(x, p) * d(c, q) - d(x, q) * d(c, p)|

so a few products bound a vector's distance to a centroid from below. The bound
is rounded down; a centroid that it can't rule out is compared exactly, in whole
numbers. Each round is one pass over the vectors, which sends only sums and
counts, one row for each cluster and component, out of a task.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.llm.storage import stored
from reviewscope.llm.topk import quantized

MOST_PIVOTS = 16  # a vector keeps at most so many pivot distances, however many clusters there are
SLACK = 1e-12  # far more than the rounding errors of a bound, relative to its terms


def _distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Squared distances of the rows to ``point``."""
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


class Clusters:
    """Centroids of one round, with what bounds a vector's distance to each of them."""

    def __init__(self, centroids: np.ndarray, pivots: np.ndarray):
        self.centroids = centroids
        self.between = np.sqrt(np.array([_distances(pivots, p) for p in pivots], float))
        self.to_pivots = np.sqrt(np.array([_distances(pivots, c) for c in centroids], float))
        self.nearest_pivots = np.argsort(self.to_pivots, axis=1, kind="stable")[:, :2]
        self.first_guess = np.argmin(self.to_pivots, axis=0)

    def _least(self, known: np.ndarray, near: np.ndarray, c: int) -> np.ndarray:
        """A lower bound of each vector's distance to centroid ``c``, by its nearest pivot and the centroid's."""
        rows = np.arange(len(known))
        own = self.nearest_pivots[c]
        other = np.where(near == own[0], own[-1], own[0])
        one, two = known[rows, near] * self.to_pivots[c, other], known[rows, other] * self.to_pivots[c, near]
        apart = self.between[near, other]
        return np.where(apart > 0, np.abs(one - two) - SLACK * (one + two), 0) / np.where(apart > 0, apart, 1)

    def assign(self, vectors: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid, ties to the smaller number, and its squared distance.

        ``known`` holds the vectors' distances to the pivots.
        """
        near = np.argmin(known, axis=1)
        cluster = self.first_guess[near]
        apart = vectors - self.centroids[cluster]
        best = np.einsum("ij,ij->i", apart, apart)
        guess = cluster.copy()
        for c, centroid in enumerate(self.centroids):
            open_ = np.flatnonzero((guess != c) & (self._least(known, near, c) <= np.sqrt(best) * (1 + SLACK)))
            found = _distances(vectors[open_], centroid)
            better = (found < best[open_]) | ((found == best[open_]) & (c < cluster[open_]))
            best[open_[better]], cluster[open_[better]] = found[better], c
        return cluster, best


def _rows(column: pa.Array, dtype: str, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), width)


def _with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``(vec_id, vector, known)``: components as packed 32-bit integers, pivot distances as packed doubles."""
    width = pivots.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, width)
            known = np.sqrt(np.array([_distances(rows, p) for p in pivots], float)).T
            packed = [pa.array([r.tobytes() for r in x], pa.binary()) for x in (rows.astype("<i4"), np.ascontiguousarray(known))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *packed], ["vec_id", "vector", "known"])

    return vectors.mapInArrow(run, "vec_id long, vector binary, known binary")


def _totals(points: DataFrame, clusters: Clusters) -> dict[int, tuple[int, list[int]]]:
    """Of each cluster that has vectors: their number, and the exact sum of each component."""
    k, width = clusters.centroids.shape
    pivots = len(clusters.between)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((k, width + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                vectors = _rows(batch.column(1), "<i4", width).astype(np.int64)
                cluster, _ = clusters.assign(vectors, _rows(batch.column(2), "<f8", pivots))
                order = np.argsort(cluster, kind="stable")
                begins = np.flatnonzero(np.append(True, np.diff(cluster[order]) != 0))
                totals[cluster[order][begins], :width] += np.add.reduceat(vectors[order], begins)
                totals[:, width] += np.bincount(cluster, minlength=k)
        used = np.flatnonzero(totals[:, width])
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(used, width + 1)), pa.array(np.tile(np.arange(width + 1), len(used))),
                                          pa.array(totals[used].ravel())], ["cluster", "place", "total"])

    parts = points.mapInArrow(run, "cluster long, place long, total long")
    sums = parts.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    found: dict[int, list[int]] = {}
    for row in sorted(sums):
        found.setdefault(row.cluster, []).append(int(row.total))
    return {c: (total[-1], total[:-1]) for c, total in found.items()}


def cluster_vectors(vectors: DataFrame, k: int, rounds: int, width: int, seed: int = 0) -> tuple[DataFrame, list[list[int]]]:
    """``(vec_id, cluster, distance)`` of every vector, and the final centroids.

    ``vectors`` holds ``vec_id`` and ``vector``, an array of whole numbers. The
    ``k`` vectors whose ids have the smallest SHA-256 with ``seed`` are the first
    centroids. In each round every vector joins its nearest centroid (squared
    Euclidean distance, ties to the smaller number), which then moves to its
    vectors' mean, rounded down; one without vectors stays. Rounds end early
    once no centroid moves, which changes nothing.

    Rows without an id or a vector, of another width or with a null component
    take no part, nor do components so large that a squared distance may exceed
    64 bits (beyond 2**27 at a width of 64). Rows that repeat an id count each.
    With fewer than ``k`` vectors there are as many centroids; with none, no
    rows. Other columns are ignored.
    """
    largest = math.isqrt(2**62 // width) // 2
    usable = (F.col("vec_id").isNotNull() & (F.size("vector") == width)
              & F.forall("vector", lambda x: x.isNotNull() & x.between(-largest, largest)))
    usable_vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector")).where(usable)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = usable_vectors.orderBy(drawn, "vector").limit(k).collect()
    if not first:
        return vectors.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long"), []
    centroids = np.array([r.vector for r in first], np.int64)
    pivots = centroids[:MOST_PIVOTS]
    points = stored(_with_pivot_distances(usable_vectors, pivots), "clustered-vectors")
    for _ in range(rounds):
        moved = centroids.copy()
        for c, (n, total) in _totals(points, Clusters(centroids, pivots)).items():
            moved[c] = [t // n for t in total]
        if (moved == centroids).all():
            break
        centroids = moved
    final = Clusters(centroids, pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = final.assign(_rows(batch.column(1), "<i4", width).astype(np.int64), _rows(batch.column(2), "<f8", len(pivots)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return points.mapInArrow(run, "vec_id long, cluster int, distance long"), centroids.tolist()


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight clusters of the 64-component embeddings, with how tight each is and a digest of its centroid."""
    vectors = spark.read.parquet(f"{base_dir.rstrip('/')}/embeddings.parquet").select("vec_id", quantized(F.col("embedding")).alias("vector"))
    assigned, centroids = cluster_vectors(vectors, 8, 10, 64, seed=3)
    assigned = stored(assigned, "vector-clusters")
    tightness = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    clusters = [(c, tightness[c], sum(tightness.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
                for c in tightness]
    known = spark.createDataFrame(clusters, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", *known.columns[1:])
