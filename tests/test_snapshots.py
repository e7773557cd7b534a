"""Snapshots of the serving tables: complete or invisible, and never changed."""

import os

import pytest
from pyspark.sql import functions as F

import fixtures
from compare import diff
from reviewscope.operators.catalog import build_product_catalog
from reviewscope.plans import jobs, snapshots
from reviewscope.plans.serving import recommend_from_tables
from reviewscope.sources.publish import read_serving_table


def _tables(spark, reviews):
    return snapshots.serving_tables(reviews, build_product_catalog(fixtures.product_meta(spark)), fixtures.lexicon(spark))


def test_stopped_publication_stays_invisible(spark, scratch):
    store = snapshots.Snapshots(spark, f"{scratch}/serving")
    reviews = fixtures.reviews(spark)
    store.publish(1, _tables(spark, reviews.where("reviewerID = 'R1'")))
    first = store.folder()
    before = read_serving_table(spark, first, "affinity").collect()

    broken = _tables(spark, reviews)
    broken["affinity"] = broken["affinity"].withColumn("n", F.raise_error(F.lit("stopped")).cast("bigint"))
    with pytest.raises(Exception, match="stopped"):
        store.publish(2, broken)
    assert store.folder() == first

    store.publish(2, _tables(spark, reviews))
    second = store.folder()
    store.publish(2, _tables(spark, reviews.limit(0)))
    assert store.folder() == second != first and store.folder(1) == first
    assert not diff(read_serving_table(spark, first, "affinity").collect(), before)
    assert recommend_from_tables(spark, first, productid="B2").count() == 1
    assert recommend_from_tables(spark, second, productid="B2").count() == 3


def test_sizes_of_published_tables(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    rows = {(r.snapshot, r.category): r for r in snapshots.publish_serving_snapshots(spark, base).collect()}
    assert len(rows) == 48
    profiles = {r.category: r["count"] for r in jobs.build_reviewer_profiles(spark, base).groupBy("category").count().collect()}
    assert {c: r.profile_rows for (s, c), r in rows.items() if s == 2 and r.profile_rows} == profiles
    assert all(rows[1, c].profile_rows <= rows[2, c].profile_rows for _, c in rows)
