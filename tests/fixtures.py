"""Small hand-built tables shared by the tests.

Every row is made up for the tests: product ids, reviewer ids, titles and
review texts are invented to exercise one rule each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewscope.schemas import PRODUCT_META, REVIEWS, SENTIMENT_LEXICON

# Test lexicon: four score words, one intensifier (x1.5), three negators.
LEXICON_ROWS = [
    ("great", 0.75, 0.75, "score", None),
    ("good", 0.5, 0.5, "score", None),
    ("bad", -0.5, 0.5, "score", None),
    ("terrible", -1.0, 1.0, "score", None),
    ("very", None, None, "intensifier", 1.5),
    ("not", None, None, "negator", None),
    ("no", None, None, "negator", None),
    ("never", None, None, "negator", None),
]

PRODUCT_ROWS = [
    ("B1", "Novel", None, None, [["Books", "Fiction"]], "books"),
    ("B2", "Film guide", None, None, [["Books", "Arts"], ["Movies & TV"]], "books"),
    ("B3", "Atlas", None, None, [["Books", "Maps"], ["Books", "Travel"]], "books"),
    ("B4", "Rattle", None, None, [[" Baby "], ["Café"]], "books"),
    ("B5", None, None, None, None, "books"),
    (None, "No key", None, None, [["Books"]], "books"),
]

REVIEW_ROWS = [
    ("R1", "B1", 5.0, [3, 4], "Great book"),
    ("R1", "B3", 4.0, [0, 1], "not good"),
    ("R2", "B2", 2.0, [1, 5], "very bad"),
    ("R2", "B4", 3.0, [0, 0], "plain"),
    ("R3", "B2", 5.0, [2, 2], "good but terrible"),
    ("R3", "B1", None, [4, 4], "very good"),
    ("R4", "B9", None, [1, 1], ""),
]


def lexicon(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(LEXICON_ROWS, SENTIMENT_LEXICON)


def product_meta(spark: SparkSession, rows=PRODUCT_ROWS) -> DataFrame:
    return spark.createDataFrame(rows, PRODUCT_META)


def reviews(spark: SparkSession, rows=REVIEW_ROWS, category: str = "books") -> DataFrame:
    full = [(r, a, o, h, t, None, 1_400_000_000, None, category, None) for r, a, o, h, t in rows]
    return spark.createDataFrame(full, REVIEWS)
