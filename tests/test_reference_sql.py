"""Each batch job against its DuckDB reference SQL, on the stored test tables."""

import os

import pytest

from compare import diff, duckdb_rows
from reviewscope.plans import jobs
from reviewscope.plans import reference_sql as ref

CASES = [
    (jobs.build_product_catalog, ref.PRODUCT_CATALOG_SQL),
    (jobs.list_category_products, ref.LIST_BOOKS_PRODUCTS_SQL),
    (jobs.tag_vocabulary, ref.TAG_VOCABULARY_SQL),
    (jobs.dropped_tag_labels, ref.DROPPED_TAG_LABELS_SQL),
    (jobs.category_membership_audit, ref.MEMBERSHIP_AUDIT_SQL),
    (jobs.catalog_quality_report, ref.CATALOG_QUALITY_SQL),
    (jobs.score_distinct_review_texts, ref.TEXT_SCORES_SQL),
    (jobs.scored_reviews, ref.SCORED_REVIEWS_SQL),
    (jobs.build_reviewer_profiles, ref.REVIEWER_PROFILES_SQL),
    (jobs.reviewer_profiles_all_categories, ref.POOLED_REVIEWER_PROFILES_SQL),
    (jobs.build_category_affinity, ref.BOOKS_AFFINITY_SQL),
    (jobs.build_all_category_affinity, ref.ALL_CATEGORY_AFFINITY_SQL),
    (jobs.all_category_affinity_exact, ref.EXACT_CATEGORY_AFFINITY_SQL),
    (jobs.reviewer_tag_lists, ref.REVIEWER_TAG_LISTS_SQL),
    (jobs.top_reviewers_for_product, ref.BOOKS_PRODUCT_TOP_REVIEWERS_SQL),
    (jobs.recommend_reviewers, ref.BOOKS_PRODUCT_RECOMMENDATION_SQL),
    (jobs.top_reviewers_all_products, ref.ALL_PRODUCT_RANKINGS_SQL),
    (jobs.top_reviewers_all_products_exact, ref.EXACT_ALL_PRODUCT_RANKINGS_SQL),
    (jobs.reviewer_tradeoffs, ref.REVIEWER_TRADEOFFS_SQL),
    (jobs.review_quality_report, ref.REVIEW_QUALITY_SQL),
    (jobs.repeated_review_report, ref.REPEATED_REVIEWS_SQL),
    (jobs.primary_key_violations, ref.PRIMARY_KEY_VIOLATIONS_SQL),
    (jobs.orphan_reviews, ref.ORPHAN_REVIEWS_SQL),
    (jobs.late_review_arrivals, ref.LATE_ARRIVALS_SQL),
    (jobs.category_overview, ref.CATEGORY_OVERVIEW_SQL),
    (jobs.product_review_summary, ref.PRODUCT_REVIEW_SUMMARY_SQL),
    (jobs.sentiment_rating_agreement, ref.SENTIMENT_RATING_AGREEMENT_SQL),
    (jobs.reviewer_category_footprint, ref.REVIEWER_FOOTPRINT_SQL),
    (jobs.serve_ranking_requests, ref.SERVED_REQUESTS_SQL),
    (jobs.request_demand_by_product, ref.REQUEST_DEMAND_SQL),
    (jobs.lookup_product_tags, ref.BOOKS_PRODUCT_TAGS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"{base} is missing")
    result = job(spark, base)
    cols, expected = duckdb_rows(base, sql)
    assert [c.lower() for c in result.columns] == [c.lower() for c in cols]
    problem = diff(result.collect(), expected)
    assert not problem, problem
