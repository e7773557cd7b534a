"""Approximate statistics against brute-force answers on made-up skewed data."""

import random

from pyspark.sql import functions as F

from reviewscope.operators import approx as AP


def _skewed(spark, n=20_000, seed=7):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        category = "a" if rng.random() < 0.7 else "b"
        roll = rng.random()
        if roll < 0.2:
            reviewer = "HOT"
        elif roll < 0.26:
            reviewer = "WARM"
        elif roll < 0.27:
            reviewer = f"R{rng.randrange(3)}"
        else:
            reviewer = f"U{rng.randrange(5_000)}"
        rows.append((category, reviewer if rng.random() > 0.01 else None, rng.uniform(-1, 1)))
    return spark.createDataFrame(rows, "category string, reviewerID string, polarity double").repartition(7)


def test_heavy_reviewers_bounds(spark):
    df = _skewed(spark)
    got = {(r.category, r.reviewerid): r.est_reviews for r in AP.approx_heavy_reviewers(df).collect()}
    keyed = df.where(F.col("reviewerID").isNotNull())
    totals = {r.category: r["count"] for r in keyed.groupBy("category").count().collect()}
    exact = {(r.category, r.reviewerID): r["count"] for r in keyed.groupBy("category", "reviewerID").count().collect()}
    for (category, reviewer), c in exact.items():
        n = totals[category]
        if c >= 0.01 * n:
            assert (category, reviewer) in got
        if c < 0.005 * n:
            assert (category, reviewer) not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.002 * totals[key[0]]


def test_heavy_reviewers_with_few_counters(spark):
    df = _skewed(spark)
    got = {(r.category, r.reviewerid): r.est_reviews
           for r in AP.approx_heavy_reviewers(df, share=0.05, tracked=500).collect()}
    assert ("a", "HOT") in got and ("b", "HOT") in got and ("a", "WARM") in got


def test_distinct_and_quantiles(spark):
    df = _skewed(spark)
    exact = {r.category: r.n for r in df.groupBy("category").agg(F.count_distinct("reviewerID").alias("n")).collect()}
    for r in AP.approx_distinct_reviewers(df).collect():
        assert abs(r.approx_reviewers - exact[r.category]) <= 0.05 * exact[r.category]
    values = {}
    for r in df.select("category", "polarity").collect():
        values.setdefault(r.category, []).append(r.polarity)
    for r in AP.approx_quantiles(df).collect():
        xs = sorted(values[r.category])
        n = len(xs)
        positions = [i + 1 for i, x in enumerate(xs) if x == r.polarity]
        assert positions and min(abs(i - r.q * n) for i in positions) <= 0.01 * n + 1
