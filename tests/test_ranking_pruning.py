"""Rankings with candidate pruning against a brute-force ranking computed in Python."""

import os

import pytest

from reviewscope.operators import ranking as R
from reviewscope.plans import jobs


def brute_force(affinity_rows, keys, k):
    by_category = {}
    for r in affinity_rows:
        by_category.setdefault(r.category, {}).setdefault(r.reviewerid, {})[r.tag] = r.n
    out = set()
    for category, rank_key in keys:
        reviewers = by_category.get(category, {})
        vectors = [(tuple(-reviewers[rid].get(t, 0) for t in rank_key), rid) for rid in reviewers]
        for rank, (_, rid) in enumerate(sorted(vectors)[:k], start=1):
            out.add((category, tuple(rank_key), rank, rid))
    return out


@pytest.mark.parametrize("k", [1, 3, 10, 40])
def test_pruned_ranking_equals_brute_force(spark, data_root, k):
    base = os.path.join(data_root, "sf0.001")
    catalog = jobs.build_product_catalog(spark, base)
    affinity = jobs.build_all_category_affinity(spark, base)
    keys = R.product_rank_keys(catalog).select("category", "rank_key").distinct()
    pruned = {(r.category, tuple(r.rank_key), r.rank, r.reviewerid)
              for r in R.rank_reviewers(affinity, keys, k).collect()}
    expected = brute_force(affinity.collect(), [(r.category, r.rank_key) for r in keys.collect()], k)
    assert pruned == expected


def test_rare_tags_ties_and_unheld_tags(spark):
    # Made-up counts: "rare" has one holder, "tied" is held equally by all, nobody holds "none".
    rows = [("c", f"r{i:02d}", "tied", 1) for i in range(12)]
    rows += [("c", "r07", "rare", 2)] + [("c", f"r{i:02d}", "common", i % 5 + 1) for i in range(3, 12)]
    affinity = spark.createDataFrame(rows, "category string, reviewerid string, tag string, n bigint")
    keys = [("c", key) for key in (["rare", "common"], ["none"], ["none", "rare"], ["rare", "tied", "common"],
                                   ["tied", "common"], ["common", "none"])]
    key_rows = spark.createDataFrame(keys, "category string, rank_key array<string>")
    for k in (1, 2, 4, 20):
        got = {(r.category, tuple(r.rank_key), r.rank, r.reviewerid)
               for r in R.rank_reviewers(affinity, key_rows, k).collect()}
        assert got == brute_force(affinity.collect(), keys, k)


def test_planning_runs_no_job(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    jobs.build_product_catalog(spark, base)
    spark.sparkContext.setJobGroup("plan-only", "building a ranking plan")
    try:
        jobs.top_reviewers_all_products(spark, base)
        jobs.serve_ranking_requests(spark, base)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("plan-only")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize("k", [2, 25])
def test_ranking_of_odd_tables_equals_brute_force(spark, data_root, k):
    base = os.path.join(data_root, "odd")
    affinity = jobs.build_all_category_affinity(spark, base)
    keys = R.product_rank_keys(jobs.build_product_catalog(spark, base)).select("category", "rank_key").distinct()
    got = {(r.category, tuple(r.rank_key), r.rank, r.reviewerid)
           for r in R.rank_reviewers(affinity, keys, k).collect()}
    assert got == brute_force(affinity.collect(), [(r.category, r.rank_key) for r in keys.collect()], k)
