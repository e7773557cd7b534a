"""Best trade-offs: the rows of a group that no other row beats in every measure at once.

A row beats another when it is at least as high in every measure and higher in
one. Each task first drops what its own rows beat, so a large group shrinks
where it lies. What is left is stored and compared with the rest of its group
in blocks of one Arrow batch each; the join emits no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.session import stored

MEASURES = ["n", "avg_star", "avg_helpful", "positivity"]
# Measures are compared in steps of 1e-9, to ignore rounding errors of sums. The shift keeps short decimals off the
# border between two steps.
STEPS, SHIFT = 1e9, 0.3141592653


def _unbeaten(points: np.ndarray, best: list[np.ndarray]) -> np.ndarray:
    """Which of ``points``, in descending order, neither one another nor ``best`` beats; their values are added to ``best``."""
    keep, left = np.zeros(len(points), bool), np.arange(len(points))
    done = 0
    while left.size:
        if done == len(best):
            best.append(points[left[0]])
        keep[left[(points[left] == best[done]).all(axis=1)]] = True
        left = left[~(points[left] <= best[done]).all(axis=1)]
        done += 1
    return keep


def _drop_beaten(group: list[str], steps: list[str], frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows that no earlier row of the same task beats; the rows come sorted by group, best first."""
    best: dict[tuple, list[np.ndarray]] = {}
    for number, frame in enumerate(frames):
        points, keep = frame[steps].to_numpy(), np.zeros(len(frame), bool)
        for key, places in frame.groupby(group, sort=False).indices.items():
            keep[places] = _unbeaten(points[places], best.setdefault(key, []))
        last = tuple(frame[group].iloc[-1]) if len(frame) else None
        best = {key: found for key, found in best.items() if key == last}
        yield frame[keep].assign(block=(TaskContext.get().partitionId() << 32) + number)


def unbeaten(rows: DataFrame, group: list[str], measures: list[str]) -> DataFrame:
    """The rows of each group that no other row of the group beats; equal rows stay together.

    ``group`` names two or more columns without nulls. Rows with a null or
    non-finite measure take no part.
    """
    steps = [f"step_{m}" for m in measures]
    finite = rows
    for m in measures:
        finite = finite.where(F.abs(F.col(m)) < float("inf"))
    stepped = finite.select(*rows.columns, *(
        F.floor(F.col(m) * STEPS + SHIFT).cast("bigint").alias(s) for m, s in zip(measures, steps)))
    schema = stepped.withColumn("block", F.lit(0).cast("bigint")).schema
    ordered = stepped.sortWithinPartitions(*group, *(F.col(s).desc() for s in steps))
    left = stored(ordered.mapInPandas(partial(_drop_beaten, group, steps), schema), "trade-offs")

    others = left.groupBy(*(F.col(g).alias(f"other_{g}") for g in group), "block").agg(
        F.collect_set(F.struct(*steps)).alias("others")).drop("block")

    def beats(other):
        at_least, higher = F.lit(True), F.lit(False)
        for s in steps:
            at_least, higher = at_least & (other[s] >= F.col(s)), higher | (other[s] > F.col(s))
        return at_least & higher

    beaten = F.exists("others", beats)
    for g in group:
        beaten = (F.col(g) == F.col(f"other_{g}")) & beaten
    return left.join(others, beaten, "left_anti").select(*rows.columns)


def reviewer_tradeoffs(affinity: DataFrame, profiles: DataFrame) -> DataFrame:
    """(category, tag, reviewerid, n, avg_star, avg_helpful, positivity) of each tag's unbeaten reviewers.

    ``n`` is how often a reviewer reviewed products of the tag; ``positivity``
    is the mean polarity of their positive reviews.
    """
    measured = profiles.select(
        "category", "reviewerid", "avg_star", F.try_divide(F.col("helpful"), F.col("count")).alias("avg_helpful"),
        F.try_divide(F.col("pos"), F.col("pos_review_count")).alias("positivity"))
    rows = affinity.join(measured, ["category", "reviewerid"]).select("category", "tag", "reviewerid", *MEASURES)
    return unbeaten(rows, ["category", "tag"], MEASURES)
