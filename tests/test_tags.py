"""Tag normalization, membership and rank keys on hand-built category paths."""

import pytest
from pyspark.sql import functions as F

from reviewscope.functions import tags as T


def tags_of(spark, paths):
    df = spark.createDataFrame([(paths,)], "categories array<array<string>>")
    return df.select(T.catalog_tags("categories").alias("t")).first().t


@pytest.mark.parametrize("paths, expected", [
    (None, []),
    ([], []),
    ([[]], []),
    ([None], []),
    ([[None, "x"]], []),
    ([["Clothing, Shoes & Jewelry"]], ["clothing_shoes__jewelry"]),
    ([["\tBaby "]], ["baby"]),
    ([["Men's T-Shirts"]], ["men's_t-shirts"]),
    ([[""]], [""]),
    ([["Café"], ["Books"]], ["books"]),
    ([[" Baby "], ["Café"]], ["baby"]),
    ([["a"], None, [None, "x"]], ["a"]),
    ([["Books", "Fiction"], ["Books"], ["Movies & TV"]], ["books", "books", "movies__tv"]),
    ([[" Books\n"]], ["books"]),
    ([["Books Club"]], []),
    ([["& Books"]], ["_books"]),
])
def test_catalog_tags(spark, paths, expected):
    assert tags_of(spark, paths) == expected


def test_flatten_tag_lists(spark):
    df = spark.createDataFrame([([["a"], None, ["a", "b"]],), (None,)], "x array<array<string>>")
    got = [r.f for r in df.select(T.flatten_tag_lists("x").alias("f")).collect()]
    assert got == [["a", "a", "b"], []]


def test_rank_key_keeps_first_occurrence_of_reversed(spark):
    df = spark.createDataFrame([(["a", "b", "a"],), (["x", "y"],)], "t array<string>")
    assert [r.k for r in df.select(T.rank_key("t").alias("k")).collect()] == [["a", "b"], ["y", "x"]]


def test_membership_modes(spark):
    df = spark.createDataFrame([(["kindle_store"], "kindlestore"), (["books"], "books"),
                                ([], "books"), (["movies__tv"], "moviestv")],
                               "t array<string>, c string")
    got = df.select(T.is_member("t", "c", "exact").alias("e"),
                    T.is_member("t", "c", "canonical").alias("k")).collect()
    assert [(r.e, r.k) for r in got] == [(False, True), (True, True), (False, False), (False, True)]
    with pytest.raises(ValueError):
        T.is_member(F.col("t"), F.col("c"), "fuzzy")
