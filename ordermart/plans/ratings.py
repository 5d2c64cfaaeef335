"""Predict a review's rating from its comment text and product.

A Spark ML pipeline: comment words in any script hashed into term frequencies
and weighted by inverse document frequency, the product id hashed likewise, and
a linear regression on both.  The regularization strength is chosen on a
validation split of the training reviews, so a table whose ratings carry little
signal gets a model close to the mean instead of an over-fitted one.  One review
in five is held out from training by a hash of the review itself, so the split is
repeatable and independent of partitioning.

Words are split and hashed once. The search for the regularization then reads only
the counts, however many models it fits.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit, TrainValidationSplitModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.session import checkpoint_dir

HELD_OUT_BUCKETS = 5
#: With fewer rated reviews to learn from, their mean is predicted.
LEAST_RATED = 100
REG_PARAMS = (0.01, 0.3, 10.0)
WORD = r"[\p{L}\p{M}\p{N}]+"


def review_features(reviews: DataFrame) -> DataFrame:
    """All reviews with their features, the rating as ``label`` if it is usable, and a held-out flag."""
    rating = F.col("review_rating").cast("double")
    return reviews.select(
        "review_id", "product_id",
        F.array(F.coalesce(F.col("product_id").cast("string"), F.lit("none"))).alias("product"),
        F.coalesce(F.col("review_comment"), F.lit("")).alias("comment"),
        rating.alias("rating"), F.when(rating.between(0, 5), rating).alias("label"),
        (F.pmod(F.xxhash64("review_id", "product_id", "review_comment"), F.lit(HELD_OUT_BUCKETS)) == 0)
        .alias("held_out"))


def hash_words(features: DataFrame) -> DataFrame:
    """Replace each comment by its word counts ``tf`` and each product by ``product_vec``, written once for all readers."""
    checkpoint_dir(features.sparkSession)
    words = RegexTokenizer(inputCol="comment", outputCol="words", pattern=WORD, gaps=False).transform(features)
    counts = HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 14).transform(words)
    products = HashingTF(inputCol="product", outputCol="product_vec", numFeatures=1 << 14, binary=True).transform(counts)
    return products.drop("comment", "words", "product").checkpoint()


def rating_pipeline(regression: LinearRegression) -> Pipeline:
    return Pipeline(stages=[
        IDF(inputCol="tf", outputCol="tfidf"),
        VectorAssembler(inputCols=["tfidf", "product_vec"], outputCol="features"),
        regression,
    ])


def training_reviews(features: DataFrame) -> DataFrame:
    """The rated reviews that are not held out."""
    return features.where(~F.col("held_out") & F.col("label").isNotNull())


def train_rating_model(hashed: DataFrame) -> TrainValidationSplitModel:
    """Fit on the training reviews of ``hash_words``."""
    regression = LinearRegression(featuresCol="features", labelCol="label", maxIter=50)
    search = TrainValidationSplit(
        estimator=rating_pipeline(regression),
        estimatorParamMaps=ParamGridBuilder().addGrid(regression.regParam, list(REG_PARAMS)).build(),
        evaluator=RegressionEvaluator(labelCol="label", metricName="rmse"),
        trainRatio=0.8, seed=11)
    return search.fit(training_reviews(hashed))


def predict_review_rating(reviews: DataFrame) -> DataFrame:
    """Every review with its received rating, the predicted one (0 to 5), and whether it was held out.

    The predicted rating is null where no review is rated.
    """
    features = review_features(reviews)
    few = training_reviews(features).select("label").limit(LEAST_RATED).agg(F.count("label"), F.avg("label")).first()
    if few[0] < LEAST_RATED:
        return features.select("review_id", "product_id", "rating", F.lit(few[1]).cast("double").alias("predicted_rating"), "held_out")
    hashed = hash_words(features)
    scored = train_rating_model(hashed).transform(hashed)
    return scored.select(
        "review_id", "product_id", "rating",
        F.least(F.lit(5.0), F.greatest(F.lit(0.0), F.col("prediction"))).alias("predicted_rating"), "held_out")
