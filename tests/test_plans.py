"""Plan shape of the core jobs: no Python in the data path, no cartesian products, bounded ranking shuffle."""

import os

import pytest

from reviewscope.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    jobs.build_product_catalog, jobs.scored_reviews, jobs.build_reviewer_profiles,
    jobs.build_all_category_affinity, jobs.top_reviewers_all_products, jobs.recommend_reviewers,
    jobs.serve_ranking_requests, jobs.category_overview,
], ids=lambda j: j.__name__)
def test_no_python_or_cartesian(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in plan


def test_rankings_limit_per_key_before_shuffle(spark, sf001):
    plan = _plan(jobs.top_reviewers_all_products(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.build_all_category_affinity(spark, sf001))
    assert "reviewText" not in plan


def test_learned_sentiment_auc(spark, sf001, scratch):
    from reviewscope.operators.learned import learn_review_sentiment
    from reviewscope.sources import tables as S
    result = learn_review_sentiment(S.reviews(spark, sf001), model_path=os.path.join(scratch, "model"))
    assert result.area_under_roc >= 0.85
    scores = result.scores.collect()
    assert scores and all(0.0 <= r.probability <= 1.0 for r in scores)
