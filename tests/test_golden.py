"""The worked example: a handful of books, reviews and expected outputs, end to end."""

from pyspark.sql import functions as F

import fixtures
from reviewscope.operators import affinity as A
from reviewscope.operators import catalog as C
from reviewscope.operators import profiles as P
from reviewscope.operators import quality as Q
from reviewscope.operators import ranking as R


def test_catalog(spark):
    catalog = C.build_product_catalog(fixtures.product_meta(spark))
    got = {r.productid: (r.productname, r.categories) for r in catalog.collect()}
    assert got == {
        "B1": ("Novel", ["books"]),
        "B2": ("Film guide", ["books", "movies__tv"]),
        "B3": ("Atlas", ["books", "books"]),
        "B4": ("Rattle", ["baby"]),
        "B5": (None, []),
    }


def test_profiles(spark):
    profiles = P.build_reviewer_profiles(fixtures.reviews(spark), fixtures.lexicon(spark))
    got = {r.reviewerid: tuple(r)[2:] for r in profiles.collect()}
    assert got == {
        "R1": (4.5, 2, 3, 5, 0.25, 0.75, 1, -0.25, 1, 0.625),
        "R2": (2.5, 2, 1, 5, -0.375, 0.0, 0, -0.75, 1, 0.375),
        "R3": (5.0, 1, 6, 6, 0.25, 0.75, 1, -0.25, 1, 0.75),
        "R4": (None, 0, 1, 1, 0.0, 0.0, 0, 0.0, 0, 0.0),
    }


def test_affinity_counts_tag_occurrences(spark):
    catalog = C.build_product_catalog(fixtures.product_meta(spark))
    affinity = A.category_affinity(fixtures.reviews(spark), catalog, "books")
    got = {(r.reviewerid, r.tag): r.n for r in affinity.collect()}
    assert got == {("R1", "books"): 3, ("R2", "books"): 1, ("R2", "movies__tv"): 1,
                   ("R3", "books"): 2, ("R3", "movies__tv"): 1}


def test_rankings(spark):
    catalog = C.build_product_catalog(fixtures.product_meta(spark))
    affinity = A.all_category_affinity(fixtures.reviews(spark), catalog)
    ranked = R.top_reviewers_all_products(catalog, affinity)
    order = {}
    for r in ranked.orderBy("productid", "rank").collect():
        order.setdefault(r.productid, []).append(r.reviewerid)
    assert order == {"B1": ["R1", "R3", "R2"], "B3": ["R1", "R3", "R2"],
                     "B2": ["R3", "R2", "R1"], "B4": ["R1", "R2", "R3"]}


def test_single_product_equals_batch(spark):
    catalog = C.build_product_catalog(fixtures.product_meta(spark))
    affinity = A.all_category_affinity(fixtures.reviews(spark), catalog)
    target = spark.createDataFrame([("books", "B2")], "category string, productid string")
    single = [(r.rank, r.reviewerid, r.counts) for r in
              R.top_reviewers_for_product(catalog, affinity, target).orderBy("rank").collect()]
    assert single == [(1, "R3", [1, 2]), (2, "R2", [1, 1]), (3, "R1", [0, 3])]
    batch = (R.top_reviewers_all_products(catalog, affinity).where(F.col("productid") == "B2")
             .orderBy("rank").select("rank", "reviewerid").collect())
    assert [tuple(r) for r in batch] == [(rank, rid) for rank, rid, _ in single]


def test_requests_and_unanswered(spark):
    catalog = C.build_product_catalog(fixtures.product_meta(spark))
    reviews = fixtures.reviews(spark)
    affinity = A.all_category_affinity(reviews, catalog)
    # Made-up requests: a retried one, an untagged product, an unknown one, a wrong category.
    requests = spark.createDataFrame(
        [(1, "books", "B2"), (1, "books", "B2"), (2, "books", "B5"), (3, "books", "B9"),
         (4, "baby", "B2"), (5, "", "B1"), (6, "books", None)],
        "request_id long, category string, productid string")
    answers = R.answer_requests(requests, catalog, affinity, reviews)
    rows = [tuple(r) for r in answers.orderBy("position").collect()]
    assert rows == [(1, 1, "R3", 5.0, 1, 6.0, 1), (1, 3, "R1", 4.5, 2, 1.5, 2),
                    (1, 2, "R2", 2.5, 2, 0.5, 3)]
    unanswered = sorted(r.request_id for r in R.unanswered_requests(requests, catalog, affinity).collect())
    assert unanswered == [2, 3, 4, 5, 6]


def test_key_checks(spark):
    rows = fixtures.PRODUCT_ROWS + [("B1", "Novel again", None, None, [["Books"]], "books")]
    catalog = C.build_product_catalog(fixtures.product_meta(spark, rows))
    profiles = P.build_reviewer_profiles(fixtures.reviews(spark), fixtures.lexicon(spark))
    got = [tuple(r) for r in Q.primary_key_violations(catalog, profiles).collect()]
    assert got == [("products", "books", "B1", 2)]
