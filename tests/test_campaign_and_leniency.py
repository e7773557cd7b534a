"""Free products against serving them one at a time, leniency against a dense solver, and agreement of the two scorers."""

import os
from collections import defaultdict

import numpy as np
import pytest

from reviewscope.operators import campaign, leniency
from reviewscope.plans import jobs
from reviewscope.session import stored
from reviewscope.sources import tables as S


def _one_at_a_time(rankings, reviews):
    known, volume, held = set(), defaultdict(int), defaultdict(int)
    for r in reviews:
        known.add((r.reviewerID, r.asin))
        volume[r.category, r.asin] += 1
    out = set()
    for (category, product), ranked in sorted(rankings.items(), key=lambda item: (volume[item[0]], item[0])):
        taken = 0
        for rank, reviewer in sorted(ranked):
            if taken < 5 and held[reviewer] < 3 and (reviewer, product) not in known:
                taken += 1
                held[reviewer] += 1
                known.add((reviewer, product))
                out.add((category, product, reviewer, rank, volume[category, product]))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_free_products_equal_serving_one_at_a_time(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    least_key = {}
    for r in jobs.top_reviewers_all_products(spark, base).collect():
        if r.productid is not None:
            least_key.setdefault((r.category, r.productid), {}).setdefault(tuple(r.rank_key), []).append((r.rank, r.reviewerid))
    rankings = {product: keys[min(keys)] for product, keys in least_key.items()}
    expected = _one_at_a_time(rankings, S.reviews(spark, base).select("category", "reviewerID", "asin").collect())
    got = [tuple(r) for r in jobs.assign_free_products(spark, base).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_the_same_product_in_two_categories(spark):
    # Made-up rankings over few reviewers, so that nearly all are full and ids clash between categories.
    rng = np.random.default_rng(3)
    rankings = {(c, f"P{p:02}"): [(rank + 1, f"R{r}") for rank, r in enumerate(rng.permutation(14)[:12])]
                for c in ("baby", "books") for p in range(18)}
    rows = [(c, p, reviewer, rank) for (c, p), ranked in rankings.items() for rank, reviewer in ranked]
    reviews = spark.createDataFrame([("books", f"R{rng.integers(14)}", f"P{rng.integers(18):02}") for _ in range(40)],
                                    "category string, reviewerID string, asin string")
    got = campaign.assign_free_products(spark.createDataFrame(rows, "category string, productid string, reviewerid string, rank int"), reviews)
    assert {tuple(r) for r in got.collect()} == _one_at_a_time(rankings, reviews.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_leniency_solves_its_equations(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    rows = defaultdict(list)
    for r in S.reviews(spark, base).where("reviewerID IS NOT NULL AND asin IS NOT NULL AND overall BETWEEN 1 AND 5").collect():
        rows[r.category].append((r.reviewerID, r.asin, r.overall))
    expected = {}
    for category, rated in rows.items():
        mean = np.mean([stars for _, _, stars in rated])
        place = {}
        for reviewer, product, _ in rated:
            place.setdefault(("reviewer", reviewer), len(place))
            place.setdefault(("product", product), len(place))
        matrix, right = 5.0 * np.eye(len(place)), np.zeros(len(place))
        of = defaultdict(list)
        for reviewer, product, stars in rated:
            a, b = place["reviewer", reviewer], place["product", product]
            for i, j in ((a, b), (b, a)):
                matrix[i, i] += 1
                matrix[i, j] += 1
                right[i] += stars - mean
            of[reviewer].append(stars)
        solved = np.linalg.solve(matrix, right)
        for reviewer, stars in of.items():
            expected[category, reviewer] = (len(stars), np.mean(stars), mean + solved[place["reviewer", reviewer]])
    got = {(r.category, r.reviewerid): (r.ratings, r.avg_star, r.fair_star) for r in jobs.reviewer_leniency(spark, base).collect()}
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == pytest.approx(values, abs=1e-7)


def test_steps_of_leniency_move_no_ids(spark, monkeypatch):
    # Made-up ratings; the same ids stand for others in the other category.
    rows = [(c, f"R{i % 5}", f"P{i % 3}", float(i % 5 + 1)) for c in ("baby", "books") for i in range(12)]
    steps = []
    monkeypatch.setattr(leniency, "stored", lambda df, purpose: steps.append((purpose, set(df.columns))) or stored(df, purpose))
    got = leniency.reviewer_leniency(spark.createDataFrame(rows, "category string, reviewerID string, asin string, overall double"))
    assert len({(r.category, r.reviewerid) for r in got.collect()}) == got.count() == 10
    moved = [columns for purpose, columns in steps if purpose in ("leniency", "rating-deviations")]
    assert len(moved) > 2 and not any(columns & {"reviewerid", "productid"} for columns in moved)


def test_learned_and_lexicon_signs_agree_better_than_calling_all_positive(spark, sf001):
    rows = jobs.learned_vs_lexicon_agreement(spark, sf001).collect()
    assert sum(r.both_negative for r in rows) > sum(r.lexicon_positive - r.both_positive for r in rows)
    assert all(r.texts >= r.lexicon_positive + r.lexicon_negative for r in rows)


def test_candidates_of_one_reviewer_are_not_sorted_together(spark, monkeypatch):
    # Made-up rankings: all products have the same reviewers, who take three each.
    rankings = spark.createDataFrame([("books", f"P{p:02d}", f"R{r}", r) for p in range(12) for r in range(1, 9)],
                                     "category string, productid string, reviewerid string, rank int")
    plans = []

    def planned(df, purpose):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return stored(df, purpose)

    monkeypatch.setattr(campaign, "stored", planned)
    got = campaign.assign_free_products(rankings, spark.createDataFrame([], "category string, reviewerID string, asin string"))
    assert got.count() == 24 and {r["count"] for r in got.groupBy("reviewerid").count().collect()} == {3}
    assert len(plans) > 1 and all("ShuffledHashJoin" in plan and "SortMergeJoin" not in plan for plan in plans[1:])
