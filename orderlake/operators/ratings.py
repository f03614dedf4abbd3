"""Predict star ratings from review text with a Spark ML pipeline.

Text is lower-cased and trimmed, split on anything that is not a letter or
digit in any script, extended with word pairs, hashed into a fixed feature
space, weighted by IDF and fed to multinomial logistic regression.  The
prediction is the median of the predicted rating distribution, which is the
choice that minimises the expected absolute error.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_FEATURES = 1 << 16


def has_text() -> Column:
    return F.col("review_text").isNotNull() & (F.trim(F.col("review_text")) != "")


def training_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews used for fitting: id not a multiple of 5, rating 1-5, some text."""
    return reviews.where((F.col("review_id") % 5 != 0) & F.col("rating").between(1, 5) & has_text())


def held_out_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews used for scoring: id a multiple of 5, some text."""
    return reviews.where((F.col("review_id") % 5 == 0) & has_text())


def rating_pipeline() -> Pipeline:
    return Pipeline(stages=[
        SQLTransformer(statement="SELECT *, coalesce(lower(trim(review_text)), '') AS _text, "
                                 "CAST(rating AS DOUBLE) - 1 AS _label FROM __THIS__"),
        RegexTokenizer(inputCol="_text", outputCol="_words", pattern="[^\\p{L}\\p{N}]+", toLowercase=False),
        NGram(n=2, inputCol="_words", outputCol="_pairs"),
        SQLTransformer(statement="SELECT *, concat(_words, _pairs) AS _terms FROM __THIS__"),
        HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=HASH_FEATURES),
        IDF(inputCol="_tf", outputCol="_features", minDocFreq=2),
        LogisticRegression(featuresCol="_features", labelCol="_label", family="multinomial",
                           maxIter=30, regParam=0.002, elasticNetParam=0.0,
                           probabilityCol="_probability", predictionCol="_prediction",
                           rawPredictionCol="_raw"),
    ])


def fit_rating_model(reviews: DataFrame) -> PipelineModel:
    """Fit on the training reviews only."""
    return rating_pipeline().fit(training_reviews(reviews).select("review_id", "review_text", "rating"))


def predict_ratings(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """(review_id, predicted_rating) for the held-out reviews."""
    scored = model.transform(held_out_reviews(reviews).select("review_id", "review_text",
                                                              F.lit(None).cast("tinyint").alias("rating")))
    p = vector_to_array(F.col("_probability"))
    cumulative = F.transform(F.sequence(F.lit(1), F.lit(5)),
                             lambda i: F.aggregate(F.slice(p, 1, i), F.lit(0.0), lambda a, x: a + x) >= 0.5)
    return scored.select("review_id", F.array_position(cumulative, True).cast("int").alias("predicted_rating"))
