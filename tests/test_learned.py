"""Sentiment learned from ratings: texts are not worked through again when the scores are read."""

from pyspark.sql import functions as F

from reviewscope.operators import learned


def test_reading_scores_does_not_score_again(spark):
    # Made-up reviews: even rows praise, odd ones complain; half are dated before the cut-off day.
    rows = [("books", f"R{i}", "P1", (1_300_000_000, 1_400_000_000)[i // 2 % 2], (5.0, 1.0)[i % 2], ("good fun", "bad, dull")[i % 2]) for i in range(48)]
    texts_read = spark.sparkContext.accumulator(0)

    def counted(text):
        texts_read.add(1)
        return text

    reviews = (spark.createDataFrame(rows, "category string, reviewerID string, asin string, unixReviewTime long, overall double, text string")
               .withColumn("reviewText", F.udf(counted, "string")("text")))
    result = learned.learn_review_sentiment(reviews)
    assert result.area_under_roc == 1.0
    before = texts_read.value
    scores = {r.reviewerID: r.probability for r in result.scores.collect()}
    assert len(scores) == 24 and all((p > 0.5) == (int(reviewer[1:]) % 2 == 0) for reviewer, p in scores.items())
    assert before > 0 and texts_read.value == before


def test_terms_are_words_and_pairs_made_without_functions_outside_sql(spark):
    # Made-up texts.
    terms = spark.createDataFrame([("Don't buy, BAD",), ("fine",), ("123",)], "reviewText string")
    for stage in learned.sentiment_pipeline().getStages()[:-2]:
        terms = stage.transform(terms)
    assert [r.terms for r in terms.collect()] == [["don't", "buy", ",", "bad", "don't buy", "buy ,", ", bad"], ["fine"], []]
    assert "UDF" not in terms._jdf.queryExecution().optimizedPlan().toString()
