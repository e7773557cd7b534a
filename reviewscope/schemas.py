"""Declared schemas of the input and published tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw review line as delivered in a category's JSON-lines file.
REVIEW_LINE = T.StructType([
    T.StructField("reviewerID", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("overall", T.DoubleType()),
    T.StructField("helpful", T.ArrayType(T.LongType())),
    T.StructField("reviewText", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("unixReviewTime", T.LongType()),
    T.StructField("reviewTime", T.StringType()),
])

# Stored review table: a review line plus its category and landing time.
REVIEWS = T.StructType(REVIEW_LINE.fields + [
    T.StructField("category", T.StringType()),
    T.StructField("ingest_time", T.TimestampType()),
])

# Raw product metadata line as delivered in a category's JSON-lines file.
PRODUCT_LINE = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("brand", T.StringType()),
    T.StructField("categories", T.ArrayType(T.ArrayType(T.StringType()))),
])

PRODUCT_META = T.StructType(PRODUCT_LINE.fields + [
    T.StructField("category", T.StringType()),
])

CATALOG_DELIVERIES = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("ingest_time", T.TimestampType()),
] + PRODUCT_META.fields)

RANKING_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("category", T.StringType()),
    T.StructField("productid", T.StringType()),
])

CATEGORY_STEMS = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("stem", T.StringType()),
    T.StructField("root_label", T.StringType()),
])

SENTIMENT_LEXICON = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("polarity", T.DoubleType()),
    T.StructField("subjectivity", T.DoubleType()),
    T.StructField("role", T.StringType()),
    T.StructField("multiplier", T.DoubleType()),
])

CATALOG = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("productid", T.StringType()),
    T.StructField("productname", T.StringType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
])

PROFILE_COLUMNS = [
    "category", "reviewerid", "avg_star", "count", "helpful", "unhelpful", "avg_pol",
    "pos", "pos_review_count", "neg", "neg_review_count", "subjectivity",
]

PROFILES = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("reviewerid", T.StringType()),
    T.StructField("avg_star", T.DoubleType()),
    T.StructField("count", T.LongType()),
    T.StructField("helpful", T.LongType()),
    T.StructField("unhelpful", T.LongType()),
    T.StructField("avg_pol", T.DoubleType()),
    T.StructField("pos", T.DoubleType()),
    T.StructField("pos_review_count", T.LongType()),
    T.StructField("neg", T.DoubleType()),
    T.StructField("neg_review_count", T.LongType()),
    T.StructField("subjectivity", T.DoubleType()),
])

AFFINITY = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("reviewerid", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("n", T.LongType()),
])

TABLE_SCHEMAS = {
    "reviews": REVIEWS,
    "product_meta": PRODUCT_META,
    "catalog_deliveries": CATALOG_DELIVERIES,
    "ranking_requests": RANKING_REQUESTS,
    "category_stems": CATEGORY_STEMS,
    "sentiment_lexicon": SENTIMENT_LEXICON,
}
