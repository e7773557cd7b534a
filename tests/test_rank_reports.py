"""Ranking stability and backtest against plain Python, the second chart's measures, and unreadable JSON lines."""

import os

import pytest

import fixtures
from reviewscope.operators import ranking as R
from reviewscope.plans import jobs
from reviewscope.sources import jsonl
from reviewscope.sources import tables as S


def _rankings(spark, base, reviews):
    from reviewscope.operators import affinity as A
    catalog = jobs.build_product_catalog(spark, base)
    affinity = A.all_category_affinity(reviews, catalog)
    out = {}
    for r in R.top_reviewers_all_products(catalog, affinity).collect():
        out.setdefault((r.category, r.productid, tuple(r.rank_key)), set()).add(r.reviewerid)
    return out, {(r.category, r.reviewerid) for r in affinity.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stability_and_backtest_equal_plain_python(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    reviews = S.reviews(spark, base)
    split = "ingest_time < timestamp'2014-01-01 00:00:00 UTC'"
    before, candidates = _rankings(spark, base, reviews.where(split))
    after, _ = _rankings(spark, base, reviews)
    got = {(r.category, r.productid, tuple(r.rank_key)): (r.ranked_before, r.ranked_after, r.stayed)
           for r in jobs.reviewer_rank_stability(spark, base).collect()}
    assert got == {key: (len(before.get(key, ())), len(now), len(now & before.get(key, set())))
                   for key, now in after.items() if key[1] is not None}

    def pairs(rows):
        return {(r.category, r.reviewerID, r.asin) for r in rows.collect() if r.reviewerID is not None and r.asin is not None}

    tagged = {(r.category, r.productid) for r in jobs.build_product_catalog(spark, base).collect() if r.categories}
    new = {p for p in pairs(reviews) - pairs(reviews.where(split)) if (p[0], p[2]) in tagged}
    ranked = {(c, reviewer, product) for (c, product, _), chosen in before.items() for reviewer in chosen}
    expected = {}
    for category in {p[0] for p in new}:
        mine = [p for p in new if p[0] == category]
        known = sum(p[:2] in candidates for p in mine)
        size = sum(c == category for c, _ in candidates)
        expected[category] = (len(mine), known, sum(p in ranked for p in mine),
                              pytest.approx(known * min(1, 100 / size) if size else 0.0))
    assert {r.category: tuple(r)[1:] for r in jobs.backtest_rankings(spark, base).collect()} == expected


def test_positivity_of_chosen_reviewers(spark, scratch):
    # Made-up reviews: R1 wrote one positive text (great, 0.75) and R2 none.
    rows = [("R1", "B2", 5.0, [0, 0], "great"), ("R1", "B2", 1.0, [0, 0], "bad"), ("R2", "B2", 1.0, [0, 0], "terrible")]
    fixtures.reviews(spark, rows).write.parquet(f"{scratch}/reviews.parquet")
    fixtures.product_meta(spark).write.parquet(f"{scratch}/product_meta.parquet")
    fixtures.lexicon(spark).write.parquet(f"{scratch}/sentiment_lexicon.parquet")
    got = {r.reviewerid: (r.rank, r.positivity, r.subjectivity)
           for r in jobs.reviewer_positivity_subjectivity(spark, scratch, productid="B2").collect()}
    assert got == {"R1": (1, 0.75, 0.625), "R2": (2, None, 1.0)}


def test_unreadable_lines_are_quarantined_with_their_text(spark, scratch):
    # Made-up lines: one good, one with a word for a number, one that is no JSON.
    lines = ['{"reviewerID": "R1", "asin": "B1", "overall": 5.0}', '{"reviewerID": "R2", "asin": "B1", "overall": "five"}', "{oops"]
    os.makedirs(f"{scratch}/reviews_Books.json")
    with open(f"{scratch}/reviews_Books.json/part-0.json", "w") as out:
        out.write("\n".join(lines))
    stems = spark.createDataFrame([("books", "Books")], "category string, stem string")
    result = jsonl.ingest_reviews(spark, scratch, stems)
    assert [(r.reviewerID, r.category) for r in result.kept.collect()] == [("R1", "books")]
    assert {r.raw_line for r in result.quarantine.collect()} == set(lines[1:])
