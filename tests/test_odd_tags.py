"""Tags with unusual characters or names."""

from pyspark.sql import functions as F

from reviewscope.functions import tags as T
from reviewscope.operators.affinity import affinity_wide


def test_line_separator_before_a_comma_is_not_ascii(spark):
    paths = spark.createDataFrame([([["Books\u2028,"], ["Toys"]],)], "categories array<array<string>>")
    assert paths.select(T.catalog_tags(F.col("categories"))).first()[0] == ["toys"]


def test_wide_affinity_takes_any_tag_name(spark):
    rows = [("books", "A", "dr._seuss", 2), ("books", "A", "a`b", 1), ("books", "B", "category", 3)]
    wide = affinity_wide(spark.createDataFrame(rows, "category string, reviewerid string, tag string, n long"),
                         ["a`b", "category", "dr._seuss"])
    assert wide.columns == ["category", "reviewerid", "a`b", "tag_category", "dr._seuss"]
    assert sorted(map(tuple, wide.collect())) == [("books", "A", 1, 0, 2), ("books", "B", 0, 3, 0)]


def test_wide_affinity_keeps_tags_named_like_a_key_apart(spark):
    rows = [("books", "A", "category", 2), ("books", "A", "tag_category", 1), ("books", "B", "tag_tag_category", 3)]
    wide = affinity_wide(spark.createDataFrame(rows, "category string, reviewerid string, tag string, n long"), sorted({r[2] for r in rows}))
    assert wide.columns == ["category", "reviewerid", "tag_tag_tag_category", "tag_category", "tag_tag_category"]
    assert sorted(map(tuple, wide.collect())) == [("books", "A", 2, 1, 0), ("books", "B", 0, 0, 3)]
