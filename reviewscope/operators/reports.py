"""Summary reports over reviews, catalog and ranking requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.functions import votes as V
from reviewscope.functions.sentiment import with_sentiment
from reviewscope.functions.tags import is_member
from reviewscope.operators.ranking import single_rank_key


def category_overview(reviews: DataFrame, catalog: DataFrame, category_stems: DataFrame,
                      lexicon: DataFrame) -> DataFrame:
    """One line per category key: volume, reach, catalog size, membership, stars, positivity."""
    scored = with_sentiment(
        reviews.select("category", "reviewerID", "asin", "overall", "reviewText"), lexicon)
    review_side = scored.groupBy("category").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.count_distinct("reviewerID").alias("reviewers"),
        F.count_distinct("asin").alias("reviewed_products"),
        F.avg("overall").alias("avg_star"),
        F.try_divide(F.count_if(F.col("polarity") > 0), F.count("polarity")).alias("positive_share"),
    )
    catalog_side = catalog.groupBy("category").agg(
        F.count_distinct("productid").alias("catalog_products"),
        F.count_distinct(F.when(is_member("categories", "category"), F.col("productid")))
        .alias("member_products"),
    )
    keys = category_stems.select("category").distinct()
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return (keys.join(review_side, "category", "left").join(catalog_side, "category", "left")
            .select("category", zero("review_rows"), zero("reviewers"), zero("reviewed_products"),
                    zero("catalog_products"), zero("member_products"),
                    F.col("avg_star"), F.col("positive_share").cast("double").alias("positive_share")))


def product_review_summary(reviews: DataFrame, catalog: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per (category, asin): volume, stars, sentiment, votes, reviewers, catalog presence."""
    scored = with_sentiment(
        reviews.where(F.col("asin").isNotNull())
        .select("category", "asin", "reviewerID", "overall", "helpful", "reviewText"), lexicon)
    summary = scored.groupBy("category", "asin").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("overall").alias("rated"),
        F.avg("overall").alias("avg_star"),
        F.avg("polarity").alias("avg_polarity"),
        F.sum(V.helpful_vote("helpful")).alias("helpful_votes"),
        F.sum(V.unhelpful_vote("helpful")).alias("total_votes"),
        F.count_distinct("reviewerID").alias("reviewers"),
    )
    listed = catalog.select("category", F.col("productid").alias("asin")).distinct() \
        .withColumn("listed", F.lit(True))
    return summary.join(listed, ["category", "asin"], "left").select(
        "category", "asin", "reviews", "rated", "avg_star", "avg_polarity", "helpful_votes",
        "total_votes", "reviewers", F.coalesce(F.col("listed"), F.lit(False)).alias("in_catalog"))


def sentiment_rating_agreement(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per (category, star value): mean sentiment and shares of positive and negative reviews."""
    scored = with_sentiment(
        reviews.where(F.col("reviewText").isNotNull()).select("category", "overall", "reviewText"),
        lexicon)
    n = F.count(F.lit(1))
    return scored.groupBy("category", "overall").agg(
        n.alias("n"),
        F.avg("polarity").alias("avg_polarity"),
        F.avg("subjectivity").alias("avg_subjectivity"),
        (F.count_if(F.col("polarity") > 0) / n).alias("pos_share"),
        (F.count_if(F.col("polarity") < 0) / n).alias("neg_share"),
    )


def reviewer_category_footprint(reviews: DataFrame) -> DataFrame:
    """Per reviewer: categories, review lines, products and first and last review dates (UTC)."""
    day = lambda c: F.date_from_unix_date(F.floor(c / F.lit(86_400)).cast("int"))
    return (reviews.where(F.col("reviewerID").isNotNull())
            .groupBy(F.col("reviewerID").alias("reviewerid"))
            .agg(F.count_distinct("category").alias("categories"),
                 F.count(F.lit(1)).alias("reviews"),
                 F.count_distinct("asin").alias("products"),
                 F.min("unixReviewTime").alias("first_s"),
                 F.max("unixReviewTime").alias("last_s"))
            .select("reviewerid", "categories", "reviews", "products",
                    day(F.col("first_s")).alias("first_review"),
                    day(F.col("last_s")).alias("last_review")))


def request_demand_by_product(requests: DataFrame, catalog: DataFrame,
                              affinity: DataFrame) -> DataFrame:
    """Per requested (category, productid): distinct requests, time range, answerable flag."""
    demand = requests.groupBy("category", "productid").agg(
        F.count_distinct("request_id").alias("requests"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
    )
    answerable = (single_rank_key(catalog).select("category", "productid")
                  .join(affinity.select("category").distinct(), "category", "left_semi")
                  .withColumn("ok", F.lit(True)))
    return demand.join(answerable, ["category", "productid"], "left").select(
        "category", "productid", "requests", "first_at", "last_at",
        F.coalesce(F.col("ok"), F.lit(False)).alias("answerable"))
