"""Batch jobs over the stored tables under one base folder.

Each function takes ``(spark, base_dir)`` (plus optional parameters), reads
the tables it needs from ``base_dir`` and returns the result as a lazy
DataFrame; nothing is collected. Single-product jobs default to category
``books`` and, when no product id is given, to the lowest product id of that
category's catalog holding at least two distinct tags, chosen inside the plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.operators import affinity as A
from reviewscope.operators import approx as AP
from reviewscope.operators import learned as L
from reviewscope.operators import campaign
from reviewscope.operators import catalog as C
from reviewscope.operators import leniency
from reviewscope.operators import profiles as P
from reviewscope.operators import quality as Q
from reviewscope.operators import ranking as R
from reviewscope.operators import reports as RP
from reviewscope.operators import tradeoffs
from reviewscope.session import run_scoped_dir
from reviewscope.sources import tables as S

DEFAULT_CATEGORY = "books"
# Rankings are compared before and after this instant.
SPLIT_TIME = dt.datetime(2014, 1, 1, tzinfo=dt.timezone.utc)


def _catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.build_product_catalog(S.product_meta(spark, base_dir))


def _target(spark: SparkSession, catalog: DataFrame, category: str,
            productid: str | None) -> DataFrame:
    if productid is None:
        return C.products_with_distinct_tags(catalog, category)
    return spark.createDataFrame([(category, productid)], "category string, productid string")


# Catalog -------------------------------------------------------------------

def build_product_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return _catalog(spark, base_dir)


def list_category_products(spark: SparkSession, base_dir: str,
                           category: str = DEFAULT_CATEGORY) -> DataFrame:
    return C.list_category_products(_catalog(spark, base_dir), category)


def lookup_product_tags(spark: SparkSession, base_dir: str, category: str = DEFAULT_CATEGORY,
                        productid: str | None = None) -> DataFrame:
    catalog = _catalog(spark, base_dir)
    if productid is not None:
        return C.lookup_product_tags(catalog, category, productid)
    target = F.broadcast(C.products_with_distinct_tags(catalog, category))
    return catalog.join(target, ["category", "productid"]).select("categories")


def tag_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.tag_vocabulary(_catalog(spark, base_dir))


def dropped_tag_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.dropped_tag_labels(S.product_meta(spark, base_dir))


def category_membership_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.category_membership_audit(_catalog(spark, base_dir), S.category_stems(spark, base_dir))


def catalog_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.catalog_quality_report(S.product_meta(spark, base_dir))


def category_tag_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.category_tag_drift(S.catalog_deliveries(spark, base_dir), S.category_stems(spark, base_dir))


# Sentiment and profiles ----------------------------------------------------

def score_distinct_review_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    from reviewscope.functions.sentiment import with_sentiment
    texts = S.reviews(spark, base_dir).where(F.col("reviewText").isNotNull()).select("reviewText").distinct()
    return with_sentiment(texts, S.sentiment_lexicon(spark, base_dir))


def scored_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.scored_reviews(S.reviews(spark, base_dir), S.sentiment_lexicon(spark, base_dir))


def build_reviewer_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.build_reviewer_profiles(S.reviews(spark, base_dir), S.sentiment_lexicon(spark, base_dir))


def reviewer_profiles_all_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.reviewer_profiles_all_categories(S.reviews(spark, base_dir),
                                              S.sentiment_lexicon(spark, base_dir))


# Affinity ------------------------------------------------------------------

def build_category_affinity(spark: SparkSession, base_dir: str,
                            category: str = DEFAULT_CATEGORY) -> DataFrame:
    return A.category_affinity(S.reviews(spark, base_dir), _catalog(spark, base_dir), category)


def build_all_category_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.all_category_affinity(S.reviews(spark, base_dir), _catalog(spark, base_dir))


def all_category_affinity_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.all_category_affinity(S.reviews(spark, base_dir), _catalog(spark, base_dir), "exact")


def affinity_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Affinity pivoted to one row per (category, reviewerid) and one count column per tag."""
    members = A.member_product_tags(_catalog(spark, base_dir))
    tags = [r.tag for r in members.select("tag").distinct().orderBy("tag").collect()]
    return A.affinity_wide(build_all_category_affinity(spark, base_dir), tags)


def reviewer_tag_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.reviewer_tag_lists(build_all_category_affinity(spark, base_dir))


# Rankings ------------------------------------------------------------------

def top_reviewers_for_product(spark: SparkSession, base_dir: str, category: str = DEFAULT_CATEGORY,
                              productid: str | None = None, k: int = R.DEFAULT_K) -> DataFrame:
    catalog = _catalog(spark, base_dir)
    affinity = A.category_affinity(S.reviews(spark, base_dir), catalog, category)
    return R.top_reviewers_for_product(catalog, affinity, _target(spark, catalog, category, productid), k)


def recommend_reviewers(spark: SparkSession, base_dir: str, category: str = DEFAULT_CATEGORY,
                        productid: str | None = None, k: int = R.DEFAULT_K) -> DataFrame:
    """A product's top reviewers with mean stars and mean helpful votes, by volume."""
    reviews = S.reviews(spark, base_dir).where(F.col("category") == category)
    catalog = _catalog(spark, base_dir).where(F.col("category") == category)
    affinity = A.all_category_affinity(reviews, catalog)
    return R.recommend_for_product(catalog, affinity, reviews,
                                   _target(spark, catalog, category, productid), k)


def reviewer_positivity_subjectivity(spark: SparkSession, base_dir: str,
                                     category: str = DEFAULT_CATEGORY,
                                     productid: str | None = None,
                                     k: int = R.DEFAULT_K) -> DataFrame:
    """For a product's top reviewers: mean polarity of their positive reviews, and subjectivity."""
    reviews = S.reviews(spark, base_dir).where(F.col("category") == category)
    catalog = _catalog(spark, base_dir).where(F.col("category") == category)
    affinity = A.all_category_affinity(reviews, catalog)
    chosen = R.top_reviewers_for_product(
        catalog, affinity, _target(spark, catalog, category, productid), k).select("rank", "reviewerid")
    chosen_reviews = reviews.join(F.broadcast(chosen.withColumnRenamed("reviewerid", "reviewerID")),
                                  "reviewerID", "left_semi")
    profiles = P.build_reviewer_profiles(chosen_reviews, S.sentiment_lexicon(spark, base_dir))
    return chosen.join(profiles, "reviewerid").select(
        "rank", "reviewerid",
        F.try_divide(F.col("pos"), F.col("pos_review_count")).alias("positivity"),
        "subjectivity")


def reviewer_tradeoffs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tag, the reviewers whom no other beats at once on relevance, stars, helpful votes and positivity."""
    return tradeoffs.reviewer_tradeoffs(build_all_category_affinity(spark, base_dir), build_reviewer_profiles(spark, base_dir))


def top_reviewers_all_products(spark: SparkSession, base_dir: str, k: int = R.DEFAULT_K) -> DataFrame:
    catalog = _catalog(spark, base_dir)
    return R.top_reviewers_all_products(catalog, A.all_category_affinity(S.reviews(spark, base_dir), catalog), k)


def top_reviewers_all_products_exact(spark: SparkSession, base_dir: str,
                                     k: int = R.DEFAULT_K) -> DataFrame:
    catalog = _catalog(spark, base_dir)
    affinity = A.all_category_affinity(S.reviews(spark, base_dir), catalog, "exact")
    return R.top_reviewers_all_products(catalog, affinity, k)


def publish_top_reviewers(spark: SparkSession, base_dir: str, out_dir: str,
                          k: int = R.DEFAULT_K) -> dict[str, int]:
    """Write every product's top reviewers partitioned by category; return rows per category.

    Every category of ``category_stems`` is in scope, so a category that no
    longer has rankings is emptied rather than left stale.
    """
    from reviewscope.sources.publish import publish_by_category
    scope = sorted(r.category for r in
                   S.category_stems(spark, base_dir).select("category").distinct().collect())
    return publish_by_category(top_reviewers_all_products(spark, base_dir, k), out_dir, scope)


def serve_ranking_requests(spark: SparkSession, base_dir: str, k: int = R.DEFAULT_K) -> DataFrame:
    reviews = S.reviews(spark, base_dir)
    catalog = _catalog(spark, base_dir)
    affinity = A.all_category_affinity(reviews, catalog)
    answers = R.answer_requests(S.ranking_requests(spark, base_dir), catalog, affinity, reviews, k)
    return answers.select("request_id", "rank", "reviewerid", "avg_star", "avg_helpful", "position")


def unanswered_ranking_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    reviews = S.reviews(spark, base_dir)
    catalog = _catalog(spark, base_dir)
    return R.unanswered_requests(S.ranking_requests(spark, base_dir), catalog,
                                 A.all_category_affinity(reviews, catalog))


def reviewer_rank_stability(spark: SparkSession, base_dir: str, since: dt.datetime = SPLIT_TIME) -> DataFrame:
    """How many of each product's top reviewers stay once the reviews that landed from ``since`` on are added."""
    reviews, catalog = S.reviews(spark, base_dir), _catalog(spark, base_dir)
    before = A.all_category_affinity(reviews.where(F.col("ingest_time") < F.lit(since)), catalog)
    return R.rank_stability(catalog, before, A.all_category_affinity(reviews, catalog))


def backtest_rankings(spark: SparkSession, base_dir: str, since: dt.datetime = SPLIT_TIME) -> DataFrame:
    """Whether rankings built before ``since`` foretell who reviews a product afterwards."""
    reviews, catalog = S.reviews(spark, base_dir), _catalog(spark, base_dir)
    known = A.all_category_affinity(reviews.where(F.col("ingest_time") < F.lit(since)), catalog)
    return R.backtest(reviews, catalog, known, F.lit(since))


def assign_free_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which reviewers get which free products; each product goes by its least rank key."""
    reviews, catalog = S.reviews(spark, base_dir), _catalog(spark, base_dir)
    keys = R.single_rank_key(catalog)
    ranked = R.rank_reviewers(A.all_category_affinity(reviews, catalog), keys).join(keys, ["category", "rank_key"])
    return campaign.assign_free_products(ranked.select("category", "productid", "reviewerid", "rank"), reviews)


# Quality and reports -------------------------------------------------------

def review_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.review_quality_report(S.reviews(spark, base_dir))


def repeated_review_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.repeated_review_report(S.reviews(spark, base_dir))


def primary_key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    profiles = P.build_reviewer_profiles(S.reviews(spark, base_dir), S.sentiment_lexicon(spark, base_dir))
    return Q.primary_key_violations(_catalog(spark, base_dir), profiles)


def orphan_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.orphan_reviews(S.reviews(spark, base_dir), _catalog(spark, base_dir))


def late_review_arrivals(spark: SparkSession, base_dir: str, lateness_days: int = 7) -> DataFrame:
    return Q.late_review_arrivals(S.reviews(spark, base_dir), lateness_days)


def category_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.category_overview(S.reviews(spark, base_dir), _catalog(spark, base_dir),
                                S.category_stems(spark, base_dir), S.sentiment_lexicon(spark, base_dir))


def product_review_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.product_review_summary(S.reviews(spark, base_dir), _catalog(spark, base_dir),
                                     S.sentiment_lexicon(spark, base_dir))


def sentiment_rating_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.sentiment_rating_agreement(S.reviews(spark, base_dir), S.sentiment_lexicon(spark, base_dir))


def reviewer_category_footprint(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.reviewer_category_footprint(S.reviews(spark, base_dir))


def reviewer_leniency(spark: SparkSession, base_dir: str) -> DataFrame:
    return leniency.reviewer_leniency(S.reviews(spark, base_dir))


def request_demand_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    reviews = S.reviews(spark, base_dir)
    catalog = _catalog(spark, base_dir)
    return RP.request_demand_by_product(S.ranking_requests(spark, base_dir), catalog,
                                        A.all_category_affinity(reviews, catalog))


# Approximate statistics -----------------------------------------------------

def approx_distinct_reviewers_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return AP.approx_distinct_reviewers(S.reviews(spark, base_dir))


def approx_polarity_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    from reviewscope.functions.sentiment import with_sentiment
    scored = with_sentiment(S.reviews(spark, base_dir).select("category", "reviewText"),
                            S.sentiment_lexicon(spark, base_dir))
    return AP.approx_quantiles(scored)


def approx_heavy_reviewers(spark: SparkSession, base_dir: str) -> DataFrame:
    return AP.approx_heavy_reviewers(S.reviews(spark, base_dir))


# Learned sentiment ----------------------------------------------------------

def learned_review_sentiment(spark: SparkSession, base_dir: str,
                             model_path: str | None = None) -> DataFrame:
    """Scores of the held-out reviews; the model is saved and its ROC AUC logged."""
    path = model_path or run_scoped_dir(spark, "review-sentiment-model")
    result = L.learn_review_sentiment(S.reviews(spark, base_dir), model_path=path)
    print(f"learned_review_sentiment: area under ROC {result.area_under_roc:.4f}; model at {path}")
    return result.scores


def learned_vs_lexicon_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often the learned classifier and the lexicon agree per category; the classifier's ROC AUC is logged."""
    reviews = S.reviews(spark, base_dir)
    learned = L.learn_review_sentiment(reviews)
    print(f"learned_vs_lexicon_agreement: area under ROC {learned.area_under_roc:.4f}")
    return L.agreement_with_lexicon(reviews, learned.model, S.sentiment_lexicon(spark, base_dir))
