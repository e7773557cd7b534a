"""Approximate per-category statistics with stated error bounds.

* Distinct reviewers: HyperLogLog++ (``approx_count_distinct``), relative
  standard error ``rsd``.
* Polarity quantiles: Greenwald-Khanna (``percentile_approx``); every answer
  is a value of the data within ``1/accuracy`` rank error.
* Heavy reviewers: Spark's mergeable frequent-items sketch (``approx_top_k``),
  one pass; only the sketches are shuffled, never one row per reviewer.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def approx_distinct_reviewers(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(category, approx_reviewers): estimated distinct non-null reviewer ids per category."""
    return reviews.groupBy("category").agg(
        F.approx_count_distinct("reviewerID", rsd).cast("double").alias("approx_reviewers"))


def approx_quantiles(scored: DataFrame, value_col: str = "polarity",
                     quantiles: tuple[float, ...] = QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """(category, q, <value_col>) for each requested quantile of the non-null values.

    Nulls are skipped by the aggregate itself; a category with no values gets
    no rows. (No filter is put on the value: when it is a computed score, a
    filter would be pushed into the scoring expressions.)
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    per_category = scored.groupBy("category").agg(
        F.percentile_approx(value_col, qs, accuracy).alias("values"))
    return per_category.select(
        "category", F.inline(F.arrays_zip(qs.alias("q"), F.col("values").alias(value_col))))


def approx_heavy_reviewers(reviews: DataFrame, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """(category, reviewerid, est_reviews) for reviewers writing at least ``share`` of a category.

    At most ``1 / share`` reviewers can be that heavy, so twice as many
    candidates are asked of a sketch that tracks ``tracked`` reviewers. With up
    to that many in a category the counts are exact.
    """
    candidates = min(tracked, math.ceil(2 / share))
    top = reviews.where(F.col("reviewerID").isNotNull()).groupBy("category").agg(
        F.expr(f"approx_top_k(reviewerID, {candidates}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n_rows"))
    return (top.select("category", "n_rows", F.inline("top").alias("reviewerid", "est"))
            .where(F.col("est") >= F.lit(share) * F.col("n_rows"))
            .select("category", "reviewerid", F.col("est").cast("double").alias("est_reviews")))
