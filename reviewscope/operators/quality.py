"""Data-quality checks run before publishing.

Each check is one or two aggregations. Where a check must find rows that
repeat across the whole table (repeated review lines, primary-key
violations), it first counts compact fingerprints or keys, so that wide
columns such as review text only move for the rows that actually repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.functions.tags import UNICODE_WHITE_SPACE

_BLANK = rf"^[{UNICODE_WHITE_SPACE}]*$"

REVIEW_LINE_COLUMNS = ["reviewerID", "asin", "overall", "helpful", "reviewText", "summary",
                       "unixReviewTime", "reviewTime", "category"]

SECONDS_PER_DAY = 86_400


def review_quality_report(reviews: DataFrame) -> DataFrame:
    """Per category: review lines with each defect the jobs must tolerate."""
    helpful = F.col("helpful")
    pair = F.coalesce(F.size(helpful) == 2, F.lit(False))
    text = F.col("reviewText")
    return reviews.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("reviewerID").isNull()).alias("null_reviewer"),
        F.count_if(F.col("asin").isNull()).alias("null_asin"),
        F.count_if(F.col("overall").isNull()).alias("null_overall"),
        F.count_if((F.col("overall") < 1) | (F.col("overall") > 5)).alias("bad_overall"),
        F.count_if(~pair).alias("bad_helpful"),
        F.count_if(pair & (F.get(helpful, 0) > F.get(helpful, 1))).alias("helpful_over_total"),
        F.count_if(text.isNull()).alias("null_text"),
        F.count_if(text.rlike(_BLANK)).alias("blank_text"),
    )


def repeated_review_report(reviews: DataFrame) -> DataFrame:
    """Review lines equal in every column but ``ingest_time``, with copies and arrivals.

    Step one counts a 64-bit fingerprint of each line, which moves eight bytes
    per line. Only lines whose fingerprint repeats go on to the exact grouping
    on the full columns, which also discards fingerprint collisions. That
    grouping keeps the fingerprint as a key, so it reuses the join's
    partitioning and text moves at most once.
    """
    lines = reviews.select(*REVIEW_LINE_COLUMNS, "ingest_time").withColumn(
        "fingerprint", F.xxhash64(*REVIEW_LINE_COLUMNS))
    repeated = (lines.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("c"))
                .where(F.col("c") > 1).select("fingerprint"))
    candidates = lines.join(repeated, "fingerprint", "left_semi")
    return (candidates.groupBy("fingerprint", *REVIEW_LINE_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("ingest_time").alias("arrivals"))
            .where(F.col("copies") > 1).drop("fingerprint"))


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """(category, id, n) for values of ``key`` that are null or repeated within a category."""
    return (df.groupBy("category", F.col(key).alias("id"))
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("id").isNull() | (F.col("n") > 1)))


def primary_key_violations(catalog: DataFrame, profiles: DataFrame) -> DataFrame:
    """(table_name, category, id, n) for ids that are null or repeated within a category."""
    columns = ["table_name", "category", "id", "n"]
    products = repeated_keys(catalog, "productid").withColumn("table_name", F.lit("products"))
    reviewers = repeated_keys(profiles, "reviewerid").withColumn("table_name", F.lit("profiles"))
    return products.select(*columns).unionByName(reviewers.select(*columns))


def orphan_reviews(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Reviews whose product is missing from their own category's catalog.

    Lines are first counted per (category, asin), which collapses a hot
    product to one row per task before anything is joined.
    """
    counted = (reviews.where(F.col("reviewerID").isNotNull())
               .groupBy("category", "asin").agg(F.count(F.lit(1)).alias("n")))
    ids = catalog.select("category", F.col("productid").alias("asin")).distinct()
    orphans = counted.join(ids, ["category", "asin"], "left_anti")
    anywhere = catalog.select(F.col("productid").alias("asin")).distinct() \
        .withColumn("listed", F.lit(True))
    return orphans.join(anywhere, "asin", "left").select(
        "category", "asin", "n",
        F.coalesce(F.col("listed"), F.lit(False)).alias("in_other_category"))


def late_review_arrivals(reviews: DataFrame, lateness_days: int = 7) -> DataFrame:
    """Per category: dated lines, lines landing later than the allowed lateness, and the worst lag."""
    lag_micros = F.unix_micros("ingest_time") - F.col("unixReviewTime") * F.lit(1_000_000)
    dated = reviews.where(F.col("unixReviewTime").isNotNull()).select("category", lag_micros.alias("lag"))
    allowed = lateness_days * SECONDS_PER_DAY * 1_000_000
    return dated.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag") > allowed).alias("late_rows"),
        (F.max("lag") / F.lit(float(SECONDS_PER_DAY * 1_000_000))).alias("max_lag_days"),
    )
