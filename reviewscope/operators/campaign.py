"""Sending free products to relevant reviewers, fairly to products with few reviews.

The plan is the one that serving products one at a time would give, but all are
served at once, in a few passes. Every product asks its best reviewers that are
still open to it. A reviewer accepts the products whose turn is earliest and
turns down the rest for good, together with all later products that have not
asked yet: a full list only ever changes for earlier products. Products turned
down ask their next reviewers, until nobody has anyone new to ask.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.session import stored

REVIEWERS_PER_PRODUCT = 5
PRODUCTS_PER_REVIEWER = 3


def assign_free_products(rankings: DataFrame, reviews: DataFrame, per_product: int = REVIEWERS_PER_PRODUCT,
                         per_reviewer: int = PRODUCTS_PER_REVIEWER) -> DataFrame:
    """(category, productid, reviewerid, rank, reviews) of every product sent.

    ``rankings`` holds one ranking per product as (category, productid,
    reviewerid, rank). Products with the fewest reviews come first, then by
    category and id. Nobody gets a product id that they reviewed or were given,
    in whatever category.
    """
    volume = reviews.groupBy("category", F.col("asin").alias("productid")).agg(F.count(F.lit(1)).alias("reviews"))
    known = reviews.select(F.col("reviewerID").alias("reviewerid"), F.col("asin").alias("productid")).distinct()
    columns = ["category", "productid", "reviewerid", "rank", "reviews"]
    candidates = (rankings.join(known, ["reviewerid", "productid"], "left_anti")
                  .join(volume, ["category", "productid"], "left").na.fill(0, ["reviews"]).select(*columns))

    turn = F.struct("reviews", "category", "productid")
    by_rank = Window.partitionBy("category", "productid").orderBy("rank")
    candidates = candidates.withColumn("asked", F.lit(False))
    while True:
        asks = F.row_number().over(by_rank) <= per_product
        candidates = stored(candidates.withColumn("asks", asks), "free-products")
        if candidates.where("asks AND NOT asked").isEmpty():
            return candidates.where("asks").select(*columns)
        # The accepted products are few per reviewer, so each task keeps them in memory and lets the candidates pass by unsorted.
        judged = candidates.join(_accepted(candidates.where("asks"), per_reviewer).hint("shuffle_hash"), "reviewerid", "left")
        late = (F.size("accepted") == per_reviewer) & (turn > F.element_at("accepted", -1))
        given = F.exists("accepted", lambda a: (a["productid"] == F.col("productid")) & (a < turn))
        candidates = judged.where(F.col("accepted").isNull() | ~(late | given)).select(*columns, F.col("asks").alias("asked"))


def _accepted(asks: DataFrame, per_reviewer: int) -> DataFrame:
    """(reviewerid, accepted): the turns of the first products that ask each reviewer, in order; an id that asks twice counts once."""
    turns = asks.groupBy("reviewerid", "productid").agg(F.min(F.struct("reviews", "category", "productid")).alias("turn"))
    first = turns.withColumn("place", F.row_number().over(Window.partitionBy("reviewerid").orderBy("turn"))).where(
        F.col("place") <= per_reviewer)
    return first.groupBy("reviewerid").agg(F.sort_array(F.collect_list("turn")).alias("accepted"))
