"""How many stars a reviewer would give an average product of a category.

A rating is the category's mean plus the reviewer's leniency plus the product's
quality. Both are shrunk towards 0 by ``PRIOR`` ratings without a deviation, so
each depends on all others through a linear system with one solution. Product
qualities follow from the leniencies, which leaves one unknown per reviewer;
the conjugate gradient method finds them for all categories at once. A step
passes the unknowns to the products and back: two joins with the rating counts
per reviewer and product, and one row of sums per category for the driver.
Reviewers and products go by numbers meanwhile, since every step moves them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.session import stored

PRIOR = 5
TOLERANCE = 1e-10  # remaining error of the equations, relative to the first guess
REVIEWER = ["category", "reviewerid"]
PRODUCT = ["category", "productid"]


def _numbered(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with a number each in column ``name``, stored so that the numbers stay."""
    return stored(rows.withColumn(name, F.monotonically_increasing_id()), f"{name}-numbers")


def _through_products(pairs: DataFrame, amount) -> DataFrame:
    """Per reviewer, ``pull``: what the products they rated pass on of all their raters' ``amount``."""
    quality = pairs.groupBy("product").agg((F.sum(amount) / (F.sum("n") + PRIOR)).alias("quality"))
    return (pairs.select("reviewer", "product", "n").join(quality, "product")
            .groupBy("reviewer").agg(F.sum(F.col("n") * F.col("quality")).alias("pull")))


def reviewer_leniency(reviews: DataFrame) -> DataFrame:
    """(category, reviewerid, ratings, avg_star, fair_star) of every reviewer with a rating from 1 to 5."""
    spark = reviews.sparkSession
    rated = reviews.where("reviewerID IS NOT NULL AND asin IS NOT NULL AND overall BETWEEN 1 AND 5")
    counts = stored(rated.groupBy("category", F.col("reviewerID").alias("reviewerid"), F.col("asin").alias("productid"))
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("overall").alias("stars")), "rating-counts")
    means = counts.groupBy("category").agg((F.sum("stars") / F.sum("n")).alias("mean"))
    reviewers = _numbered(counts.groupBy(*REVIEWER).agg(F.sum("n").alias("ratings"), F.sum("stars").alias("stars"))
                          .join(means, "category"), "reviewer")
    products = _numbered(counts.select(*PRODUCT).distinct(), "product")
    pairs = stored(counts.join(reviewers.select(*REVIEWER, "reviewer", "mean"), REVIEWER).join(products, PRODUCT)
                   .select("reviewer", "product", "n", (F.col("stars") - F.col("mean") * F.col("n")).alias("excess")),
                   "rating-deviations")

    error = F.col("excess") - F.col("pull")
    weight = F.col("ratings") + PRIOR
    state = stored(
        pairs.groupBy("reviewer").agg(F.sum("excess").alias("excess"))
        .join(_through_products(pairs, F.col("excess")), "reviewer")
        .join(reviewers.select("category", "reviewer", "ratings"), "reviewer")
        .select("category", "reviewer", "ratings", F.lit(0.0).alias("leniency"), error.alias("error"),
                (error / weight).alias("direction")), "leniency")
    goal: dict[str, float] = {}
    while True:
        passed = _through_products(pairs.join(state.select("reviewer", "direction"), "reviewer"),
                                   F.col("n") * F.col("direction"))
        tried = stored(state.join(passed, "reviewer")
                       .withColumn("effect", weight * F.col("direction") - F.col("pull")).drop("pull"), "leniency")
        steps, open_categories = [], 0
        for s in tried.groupBy("category").agg(
                F.sum(F.col("error") ** 2 / weight).alias("size"),
                F.sum(F.col("direction") * F.col("effect")).alias("energy"),
                F.sum(F.col("error") * F.col("effect") / weight).alias("cross"),
                F.sum(F.col("effect") ** 2 / weight).alias("change")).collect():
            goal.setdefault(s.category, s.size * TOLERANCE ** 2)
            if s.size <= goal[s.category] or s.energy <= 0:
                steps.append((s.category, 0.0, 0.0))
                continue
            length = s.size / s.energy
            left = max(0.0, s.size - 2 * length * s.cross + length ** 2 * s.change)
            steps.append((s.category, length, left / s.size))
            open_categories += left > goal[s.category]
        error = F.col("error") - F.col("length") * F.col("effect")
        state = (tried.join(spark.createDataFrame(steps, "category string, length double, keep double"), "category")
                 .select("category", "reviewer", "ratings",
                         (F.col("leniency") + F.col("length") * F.col("direction")).alias("leniency"),
                         error.alias("error"), (error / weight + F.col("keep") * F.col("direction")).alias("direction")))
        if not open_categories:
            return state.select("reviewer", "leniency").join(reviewers, "reviewer").select(
                *REVIEWER, "ratings", (F.col("stars") / F.col("ratings")).alias("avg_star"),
                (F.col("mean") + F.col("leniency")).alias("fair_star"))
