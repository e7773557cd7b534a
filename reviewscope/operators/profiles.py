"""Per-review scores and per-reviewer profiles.

A profile summarises one reviewer's reviews within a category: mean stars,
number of ratings, vote totals and sentiment. It is one aggregation grouped by
``(category, reviewerid)``; every measure is algebraic, so Spark combines
partial aggregates map-side and a heavy reviewer costs one small row per task
in the shuffle.

Profiles are also kept in a *mergeable* form (sums and counts rather than
means) so that new review lines can be folded into stored profiles without a
rebuild; ``finalize_profiles`` turns that form into the published one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewscope.functions import votes as V
from reviewscope.functions.sentiment import with_sentiment
from reviewscope.schemas import PROFILE_COLUMNS


def scored_reviews(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Every review line with split votes, sentiment and its signed parts (no row dropped)."""
    base = reviews.select("category", "reviewerID", "asin", "overall", "ingest_time",
                          "helpful", "reviewText")
    scored = with_sentiment(base, lexicon)
    return scored.select(
        "category", "reviewerID", "asin", "overall", "ingest_time",
        V.helpful_vote("helpful").alias("helpful_vote"),
        V.unhelpful_vote("helpful").alias("unhelpful_vote"),
        "polarity", "subjectivity",
        V.positive_part("polarity").alias("pos_polarity"),
        V.negative_part("polarity").alias("neg_polarity"),
        V.positive_flag("polarity").alias("pos_review_count"),
        V.negative_flag("polarity").alias("neg_review_count"),
    )


def _profile_inputs(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Rows with a reviewer id, reduced to what a profile needs, scored in place."""
    base = reviews.where(F.col("reviewerID").isNotNull()).select(
        "category", F.col("reviewerID").alias("reviewerid"), "overall",
        V.helpful_vote("helpful").alias("up"), V.unhelpful_vote("helpful").alias("total"),
        "reviewText")
    return with_sentiment(base, lexicon).drop("reviewText")


def partial_profiles(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Mergeable profile state: sums and counts per key (nulls kept out of means)."""
    p = F.col("polarity")
    return scored.groupBy(*keys).agg(
        F.sum("overall").alias("star_sum"),
        F.count("overall").alias("star_n"),
        F.sum("up").alias("helpful"),
        F.sum("total").alias("unhelpful"),
        F.sum(p).alias("pol_sum"),
        F.count(p).alias("pol_n"),
        F.sum(V.positive_part(p)).alias("pos"),
        F.count_if(p > 0).alias("pos_review_count"),
        F.sum(V.negative_part(p)).alias("neg"),
        F.count_if(p < 0).alias("neg_review_count"),
        F.sum("subjectivity").alias("subj_sum"),
        F.count("subjectivity").alias("subj_n"),
    )


STATE_SUMS = ["star_sum", "helpful", "unhelpful", "pol_sum", "pos", "neg", "subj_sum"]
STATE_COUNTS = ["star_n", "pol_n", "pos_review_count", "neg_review_count", "subj_n"]


def merge_partial_profiles(states: DataFrame, keys: list[str]) -> DataFrame:
    """Combine several mergeable states of the same keys (e.g. stored + increment)."""
    return states.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in STATE_SUMS],
        *[F.sum(c).cast("bigint").alias(c) for c in STATE_COUNTS],
    )


def _mean(total: Column, n: Column) -> Column:
    return F.when(n > 0, total / n)


def finalize_profiles(state: DataFrame, keys: list[str]) -> DataFrame:
    """Published profile columns from mergeable state."""
    return state.select(
        *keys,
        _mean(F.col("star_sum"), F.col("star_n")).alias("avg_star"),
        F.col("star_n").cast("bigint").alias("count"),
        F.col("helpful").cast("bigint").alias("helpful"),
        F.col("unhelpful").cast("bigint").alias("unhelpful"),
        _mean(F.col("pol_sum"), F.col("pol_n")).alias("avg_pol"),
        F.coalesce(F.col("pos"), F.lit(0.0)).alias("pos"),
        F.col("pos_review_count").cast("bigint").alias("pos_review_count"),
        F.coalesce(F.col("neg"), F.lit(0.0)).alias("neg"),
        F.col("neg_review_count").cast("bigint").alias("neg_review_count"),
        _mean(F.col("subj_sum"), F.col("subj_n")).alias("subjectivity"),
    )


def profile_state(reviews: DataFrame, lexicon: DataFrame,
                  keys: tuple[str, ...] = ("category", "reviewerid")) -> DataFrame:
    return partial_profiles(_profile_inputs(reviews, lexicon), list(keys))


def build_reviewer_profiles(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Profile of every (category, reviewerid): stars, votes and sentiment of their reviews."""
    keys = ["category", "reviewerid"]
    return finalize_profiles(profile_state(reviews, lexicon), keys).select(*PROFILE_COLUMNS)


def reviewer_profiles_all_categories(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One profile per reviewer pooled over every category."""
    keys = ["reviewerid"]
    return finalize_profiles(profile_state(reviews, lexicon, tuple(keys)), keys) \
        .select(*PROFILE_COLUMNS[1:])


def rating_measures(reviews: DataFrame) -> DataFrame:
    """(category, reviewerid, avg_star, count, helpful): the sentiment-free part of a profile.

    Needs only ids, stars and votes, so it reads three small columns and no
    review text.
    """
    return (reviews.where(F.col("reviewerID").isNotNull())
            .groupBy("category", F.col("reviewerID").alias("reviewerid"))
            .agg(F.avg("overall").alias("avg_star"),
                 F.count("overall").alias("count"),
                 F.sum(V.helpful_vote("helpful")).alias("helpful")))
