"""Lexicon scoring of hand-written texts, with the test lexicon of fixtures.py."""

import time

import pytest

import fixtures
from reviewscope.functions.sentiment import Lexicon, with_sentiment


@pytest.mark.parametrize("text, polarity, subjectivity", [
    ("Great book", 0.75, 0.75),
    ("not good", -0.25, 0.5),
    ("very bad", -0.75, 0.75),
    ("plain", 0.0, 0.0),
    ("good but terrible", -0.25, 0.75),
    ("very good", 0.75, 0.75),
    ("", 0.0, 0.0),
    (None, None, None),
    ("NOT VERY GOOD", -0.375, 0.75),
    ("not, good", 0.5, 0.5),
    ("very very terrible", -1.0, 1.0),
    ("never very great!", -0.5, 1.0),
    ("good’s not bad", 0.375, 0.5),
    ("café good", 0.5, 0.5),
    ("no goodness", 0.0, 0.0),
])
def test_scores(spark, text, polarity, subjectivity):
    df = spark.createDataFrame([(text,)], "reviewText string")
    row = with_sentiment(df, fixtures.lexicon(spark)).first()
    assert (row.polarity, row.subjectivity) == (polarity, subjectivity)


def test_case_does_not_matter(spark):
    texts = ["Very Good and NOT bad.", "very good and not bad."]
    df = spark.createDataFrame([(t,) for t in texts], "reviewText string")
    rows = with_sentiment(df, fixtures.lexicon(spark)).collect()
    assert rows[0].polarity == rows[1].polarity and rows[0].subjectivity == rows[1].subjectivity


def test_large_lexicons_plan_quickly(spark):
    """Ten thousand made-up score words, each looked up in its own bucket."""
    words = {f"word{'abcdefghij'[i % 10]}{''.join(chr(97 + int(d)) for d in str(i))}": (i / 10_000, 0.5) for i in range(10_000)}
    texts = spark.createDataFrame([(f"very {w} thing",) for w in list(words)[::997]], "reviewText string")
    lexicon = Lexicon(words, {"very": 1.0}, frozenset({"not"}))
    start = time.monotonic()
    scored = with_sentiment(texts, lexicon)
    scored._jdf.queryExecution().executedPlan()
    assert time.monotonic() - start < 2
    assert [r.polarity for r in scored.collect()] == [p for p, _ in list(words.values())[::997]]


def test_score_words_with_an_apostrophe(spark):
    df = spark.createDataFrame([("It's top-o'range quality",)], "reviewText string")
    assert with_sentiment(df, Lexicon({"o'range": (0.5, 0.25)}, {}, frozenset())).first().polarity == 0.5
