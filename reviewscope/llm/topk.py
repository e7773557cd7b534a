"""Exact top-k search by inner product over all vectors.

Queries and candidates are dealt to the cells of a grid: each cell holds one
block of queries and one block of candidates, so its memory is bounded. Within
a cell the candidates are kept as postings by component; a query scatters its
components' weighted postings into one dense array of scores, whose k best are
selected. The cells' selections are then merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute  # makes pa.compute available
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from reviewscope.llm.storage import stored

QUERY_BLOCK, CANDIDATE_BLOCK = 4096, 8192
SCALE = 1024


def quantized(vector: Column, scale: int = SCALE) -> Column:
    """The components as whole numbers ``floor(scale * x)``; null if the vector or a component isn't a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite, F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    column = vectors.combine_chunks()
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _best(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids, best first."""
    at = np.flatnonzero(allowed)
    if len(at) > k:
        least = np.partition(scores[at], len(at) - k)[len(at) - k]
        at = at[scores[at] >= least]
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def _search_cell(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    found: dict[str, list[np.ndarray]] = {"query_id": [], "vec_id": [], "score": []}
    if queries.num_rows and candidates.num_rows:
        width = max(pa.compute.max(pa.compute.list_value_length(t["vector"])).as_py() for t in (queries, candidates))
        ids = candidates["vec_id"].to_numpy()
        weights = _matrix(candidates["vector"], width).T.copy()
        postings = [np.flatnonzero(w) for w in weights]
        for query_id, query in zip(queries["vec_id"].to_numpy(), _matrix(queries["vector"], width)):
            scores = np.zeros(len(ids), np.int64)
            for term in np.flatnonzero(query):
                rows = postings[term]
                if len(rows) == len(ids):
                    scores += query[term] * weights[term]
                else:
                    scores[rows] += query[term] * weights[term][rows]
            best = _best(scores, ids, ids != query_id, k)
            found["query_id"].append(np.full(len(best), query_id))
            found["vec_id"].append(ids[best])
            found["score"].append(scores[best])
    return pa.table({name: np.concatenate([np.zeros(0, np.int64), *parts]) for name, parts in found.items()})


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's k best candidates, ties to smaller ids.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers; a
    component that a vector lacks is 0. Candidates with the query's own id are
    left out. Rows without an id or a vector take no part. Scores are 64-bit
    sums. With fewer than k candidates, all are returned.
    """
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
    sides = [stored(df.select(F.col("vec_id").cast("long").alias("vec_id"), "vector").where(usable), "vectors") for df in (queries, candidates)]
    spark = queries.sparkSession
    blocks = [max(1, math.ceil(sides[0].count() / QUERY_BLOCK)),
              max(spark.sparkContext.defaultParallelism, math.ceil(sides[1].count() / CANDIDATE_BLOCK))]
    row, column = (F.pmod(F.xxhash64("vec_id"), F.lit(n)) for n in blocks)
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in blocks]
    asked = sides[0].select("vec_id", "vector", row.cast("int").alias("row"), every[1].alias("column"))
    offered = sides[1].select("vec_id", "vector", every[0].alias("row"), column.cast("int").alias("column"))
    found = (asked.groupBy("row", "column").cogroup(offered.groupBy("row", "column"))
             .applyInArrow(lambda a, b: _search_cell(a, b, k), "query_id long, vec_id long, score long"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding among all the others."""
    vectors = spark.read.parquet(f"{base_dir.rstrip('/')}/embeddings.parquet").select("vec_id", quantized(F.col("embedding")).alias("vector"))
    return top_k(vectors.where("vec_id % 100 = 0"), vectors)
