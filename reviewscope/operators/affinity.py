"""Reviewer-by-tag affinity: how often a reviewer reviewed products carrying a tag.

Stored long, as ``(category, reviewerid, tag, n)``. For category ``c``, the
joined rows pair every review of ``c`` that has a reviewer id with every
*member* catalog row of ``c`` whose product id equals the review's ``asin``
(repeats on either side multiply). ``n`` counts tag occurrences over those
rows, so a product tagged ``[books, books]`` adds 2 to ``books``.

The plan explodes tags on the small product side, joins on
``(category, productid)`` and aggregates with map-side partial counts. A hot
product is handled by adaptive execution, which splits an oversized join
partition of the review side across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewscope.functions import tags as T


def member_product_tags(catalog: DataFrame, match: str = "canonical") -> DataFrame:
    """(category, productid, tag): one row per tag occurrence of every member catalog row."""
    return catalog.where(T.is_member("categories", "category", match)).select(
        "category", "productid", F.explode("categories").alias("tag"))


def review_keys(reviews: DataFrame) -> DataFrame:
    """(category, reviewerid, asin) of reviews that can join: both ids present."""
    return reviews.where(F.col("reviewerID").isNotNull() & F.col("asin").isNotNull()).select(
        "category", F.col("reviewerID").alias("reviewerid"), "asin")


def joined_review_tags(reviews: DataFrame, catalog: DataFrame, match: str = "canonical") -> DataFrame:
    """(category, reviewerid, tag) per tag occurrence of every joined review row."""
    members = member_product_tags(catalog, match)
    keys = review_keys(reviews).withColumnRenamed("asin", "productid")
    return keys.join(members, ["category", "productid"]).select("category", "reviewerid", "tag")


def all_category_affinity(reviews: DataFrame, catalog: DataFrame,
                          match: str = "canonical") -> DataFrame:
    """Affinity for every category in one job; each category joins only its own rows."""
    return (joined_review_tags(reviews, catalog, match)
            .groupBy("category", "reviewerid", "tag")
            .agg(F.count(F.lit(1)).alias("n")))


def category_affinity(reviews: DataFrame, catalog: DataFrame, category: str,
                      match: str = "canonical") -> DataFrame:
    """Affinity of one category; the category filter reaches both scans."""
    in_category = F.col("category") == category
    return all_category_affinity(reviews.where(in_category), catalog.where(in_category), match)


def affinity_as_of(reviews: DataFrame, versions: DataFrame, days: Column) -> DataFrame:
    """(as_of, category, reviewerid, tag, n): the affinity known at the start of each of several days.

    ``versions`` is a dated catalog, ``(category, productid, categories,
    valid_from, valid_to)``, and ``days`` an array of ``(as_of, start)``, a day
    and its first instant, in ascending order. Reviews are counted once, by the
    first day that knows them; each day's version of a product then adds up all
    counts up to that day under the tags the product had. So the reviews are
    read and grouped once, however many days there are.
    """
    first = F.get(F.filter(days, lambda d: d["start"] > F.col("ingest_time")), F.lit(0))["as_of"]
    known = (reviews.where(F.col("reviewerID").isNotNull() & F.col("asin").isNotNull())
             .groupBy("category", F.col("reviewerID").alias("reviewerid"), F.col("asin").alias("productid"), first.alias("first"))
             .agg(F.count(F.lit(1)).alias("n")).where(F.col("first").isNotNull()))
    tagged = (catalog_as_of(versions, days).where(T.is_member("categories", "category"))
              .select("as_of", "category", "productid", F.explode("categories").alias("tag"))
              .groupBy("as_of", "category", "productid", "tag").agg(F.count(F.lit(1)).alias("times")))
    return (known.join(tagged, ["category", "productid"]).where(F.col("first") <= F.col("as_of"))
            .groupBy("as_of", "category", "reviewerid", "tag").agg(F.sum(F.col("n") * F.col("times")).alias("n")))


def catalog_as_of(versions: DataFrame, days: Column) -> DataFrame:
    """(as_of, category, productid, categories): the version of each product that held at the start of each day."""
    held = lambda d: (F.col("valid_from") < d["start"]) & (F.col("valid_to").isNull() | (F.col("valid_to") >= d["start"]))
    return versions.select("category", "productid", "categories", F.explode(F.filter(days, held)).alias("day")).select(
        "day.as_of", "category", "productid", "categories")


def reviewer_tag_lists(affinity: DataFrame) -> DataFrame:
    """(category, reviewerid, tags): every joined tag occurrence, sorted by code point.

    Built from the long counts, so each reviewer gathers one entry per
    distinct tag (bounded by the tag vocabulary), not one per review.
    """
    gathered = affinity.groupBy("category", "reviewerid").agg(
        F.array_sort(F.collect_list(F.struct("tag", "n"))).alias("pairs"))
    return gathered.select(
        "category", "reviewerid",
        F.flatten(F.transform("pairs", lambda p: F.array_repeat(p.getField("tag"),
                                                                p.getField("n").cast("int"))))
        .alias("tags"))


def affinity_wide(affinity: DataFrame, tags: list[str]) -> DataFrame:
    """One row per (category, reviewerid) and one zero-filled count column per tag.

    ``tags`` fixes the columns (see ``tag_vocabulary``); giving them up front
    spares Spark a job to discover pivot values and keeps the schema stable. A
    tag named like a key column gets the column ``tag_<name>``, with more
    prefixes if another tag has that name.
    """
    keys = ["category", "reviewerid"]
    names = {}
    for key in set(keys).intersection(tags):
        names[key] = f"tag_{key}"
        while names[key] in tags:
            names[key] = f"tag_{names[key]}"
    column = F.col("tag")
    for tag, name in names.items():
        column = F.when(F.col("tag") == tag, F.lit(name)).otherwise(column)
    return (affinity.withColumn("tag", column).groupBy(*keys).pivot("tag", [names.get(t, t) for t in tags])
            .agg(F.sum("n")).na.fill(0))
