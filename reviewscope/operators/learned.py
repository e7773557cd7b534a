"""Review sentiment learned from star ratings instead of a lexicon.

Ratings of 4 and 5 are positive, 1 and 2 negative; 3, missing ratings and
blank texts take no part. A Spark ML pipeline is trained on reviews dated
before a cut-off day and scores every labelled review on or after it. Its
features are the most frequent words and word pairs (pairs carry negation and
intensity: "not good", "very bad"), present or absent, fed to an
L2-regularised logistic regression. Capping the vocabulary keeps rare,
noisy words out of the model. Training and
scoring are distributed; the model is saved for reuse and its area under the
ROC curve on the scored reviews is reported.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.functions.sentiment import TOKEN_PATTERN, with_sentiment
from reviewscope.functions.tags import UNICODE_WHITE_SPACE
from reviewscope.session import stored

DEFAULT_CUTOFF = dt.date(2013, 1, 1)
_BLANK = rf"^[{UNICODE_WHITE_SPACE}]*$"


@dataclass
class LearnedSentiment:
    scores: DataFrame
    model: PipelineModel
    area_under_roc: float
    model_path: str | None


def labelled_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with a usable text and a clear rating, with label 1.0 (positive) or 0.0."""
    text = F.col("reviewText")
    return (reviews.where(text.isNotNull() & ~text.rlike(_BLANK)
                          & ((F.col("overall") >= 4) | (F.col("overall") <= 2)))
            .withColumn("label", F.when(F.col("overall") >= 4, 1.0).otherwise(0.0)))


def sentiment_pipeline(vocabulary: int = 5000, min_docs: int = 5,
                       reg_param: float = 0.01) -> Pipeline:
    pattern = TOKEN_PATTERN.replace("'", r"\'")
    return Pipeline(stages=[
        # Done in SQL because RegexTokenizer and NGram turn every word into a Java object and back.
        SQLTransformer(statement=f"SELECT *, regexp_extract_all(lower(reviewText), '{pattern}', 0) AS words FROM __THIS__"),
        SQLTransformer(statement="SELECT *, concat(words, transform(slice(words, 2, size(words)), (word, i) -> concat(words[i], ' ', word))) AS terms "
                                 "FROM __THIS__"),
        CountVectorizer(inputCol="terms", outputCol="features", vocabSize=vocabulary,
                        minDF=min_docs, binary=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                           regParam=reg_param),
    ])


def learn_review_sentiment(reviews: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF,
                           model_path: str | None = None) -> LearnedSentiment:
    """Train on labelled reviews dated before ``cutoff`` and score those dated on or after it."""
    cutoff_s = int(dt.datetime(cutoff.year, cutoff.month, cutoff.day,
                               tzinfo=dt.timezone.utc).timestamp())
    labelled = labelled_reviews(reviews.select(
        "category", "reviewerID", "asin", "unixReviewTime", "overall", "reviewText"))
    train = labelled.where(F.col("unixReviewTime") < cutoff_s)
    test = labelled.where(F.col("unixReviewTime") >= cutoff_s)
    # Texts are split into terms once for the fit and once for the scores; what comes of it is stored.
    *preparation, classifier = sentiment_pipeline().getStages()
    prepared = Pipeline(stages=preparation).fit(train)
    features = stored(prepared.transform(train).select("features", "label"), "review-terms")
    model = PipelineModel([*prepared.stages, classifier.fit(features)])
    if model_path:
        model.write().overwrite().save(model_path)
    predicted = stored(model.transform(test).select(
        "category", "reviewerID", "asin", "unixReviewTime", "overall", "label",
        vector_to_array("probability").getItem(1).alias("probability")), "review-scores")
    area = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label",
                                         metricName="areaUnderROC").evaluate(predicted)
    return LearnedSentiment(predicted.drop("label"), model, area, model_path)


def agreement_with_lexicon(reviews: DataFrame, model: PipelineModel, lexicon: DataFrame) -> DataFrame:
    """Per category: texts, those the lexicon finds positive or negative, and how many of these the model does too."""
    texts = reviews.where(F.col("reviewText").isNotNull() & ~F.col("reviewText").rlike(_BLANK))
    learned = model.transform(texts.select("category", "reviewText")).select(
        "category", "reviewText", (vector_to_array("probability").getItem(1) >= 0.5).alias("positive"))
    signs = with_sentiment(learned, lexicon).select("category", "positive", F.signum("polarity").alias("sign"))
    counts = signs.groupBy("category").agg(
        F.count(F.lit(1)).alias("texts"),
        F.count_if(F.col("sign") > 0).alias("lexicon_positive"),
        F.count_if(F.col("sign") < 0).alias("lexicon_negative"),
        F.count_if((F.col("sign") > 0) & F.col("positive")).alias("both_positive"),
        F.count_if((F.col("sign") < 0) & ~F.col("positive")).alias("both_negative"))
    return counts.withColumn("agreement", F.try_divide(F.col("both_positive") + F.col("both_negative"),
                                                       F.col("lexicon_positive") + F.col("lexicon_negative")))
