"""Catalog versions from deliveries that come in any order and more than once."""

import datetime as dt

from pyspark.sql import functions as F

from compare import diff
from reviewscope.operators import affinity as A
from reviewscope.operators import ranking as R
from reviewscope.plans import history
from reviewscope.plans.history import CatalogHistory
from reviewscope.schemas import PRODUCT_META
from reviewscope.sources import tables as S

COLUMNS = "delivery_id long, ingest_time timestamp, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PRODUCT_META)


def _day(n):
    return dt.datetime(2014, 1, n)


def _rows(spark, rows):
    return spark.createDataFrame([(i, _day(day), asin, title, None, None, [["Books"]], "books")
                                  for i, day, asin, title in rows], COLUMNS)


def test_late_and_repeated_deliveries(spark, scratch):
    # Made-up deliveries: product B1 is renamed and named back, B2 never has a name.
    store = CatalogHistory(spark, f"{scratch}/history")
    first = _rows(spark, [(1, 1, "B1", "Old"), (2, 2, "B1", "Old"), (4, 5, "B1", "Old"), (5, 5, "B2", None), (6, 6, "B2", None), (7, 6, None, "x")])
    late = _rows(spark, [(3, 3, "B1", "New"), (8, 3, "B1", "Newer"), (8, 3, "B1", "Newer")])
    store.merge(first)

    def versions():
        return sorted((r.productid, r.productname, r.valid_from.day, r.valid_to and r.valid_to.day) for r in store.versions().collect())

    assert versions() == [("B1", "Old", 1, None), ("B2", None, 5, None)]
    expected = [("B1", "Newer", 3, 5), ("B1", "Old", 1, 3), ("B1", "Old", 5, None), ("B2", None, 5, None)]
    for again in (late, late, first):
        store.merge(again)
        assert versions() == expected
    stored = spark.read.parquet(f"{scratch}/history")
    assert stored.count() == stored.select("delivery_id").distinct().count()


def test_past_rankings_use_only_what_was_known(spark, sf001):
    days = [dt.date(2013, 9, 1), dt.date(2014, 1, 1), dt.date(2014, 7, 1)]
    got = history.rankings_as_of(spark, sf001, days).cache()
    reviews, versions = S.reviews(spark, sf001), history.catalog_history(spark, sf001).cache()
    for day in days:
        start = F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))
        catalog = versions.where((F.col("valid_from") < start) & (F.col("valid_to").isNull() | (F.col("valid_to") >= start)))
        affinity = A.all_category_affinity(reviews.where(F.col("ingest_time") < start), catalog)
        expected = R.rank_reviewers(affinity, R.product_rank_keys(catalog)).select("category", "rank_key", "rank", "reviewerid")
        problem = diff(got.where(F.col("as_of") == day).drop("as_of").collect(), expected.collect())
        assert not problem, (day, problem)
        assert not expected.isEmpty()
