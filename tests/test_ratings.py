"""The rating model: it learns a planted signal and does not over-fit a table without one."""

import math
import random

from pyspark.sql import functions as F

from ordermart.plans import ratings, warehouse
from ordermart.sources.tables import read_order_docs
from tests.helpers import data_dir


def rmse_and_mean_rmse(reviews):
    data = ratings.review_features(reviews)
    mean = data.where(~F.col("held_out")).agg(F.avg("label")).first()[0]
    out = ratings.predict_review_rating(reviews).collect()
    assert len(out) == reviews.count()
    assert all(0.0 <= r["predicted_rating"] <= 5.0 for r in out)
    held = [r for r in out if r["held_out"] and r["rating"] is not None and 0 <= r["rating"] <= 5]
    rmse = math.sqrt(sum((r["rating"] - r["predicted_rating"]) ** 2 for r in held) / len(held))
    base = math.sqrt(sum((r["rating"] - mean) ** 2 for r in held) / len(held))
    return rmse, base


def test_learns_planted_signal(spark):
    # Made-up reviews: the rating follows the words used, plus noise words.
    rng = random.Random(3)
    noise = ["box", "size", "color", "daily", "light", "strap", "handle"]
    rows = []
    for i in range(1500):
        rating = rng.choice([1, 2, 3, 4, 5])
        word = {1: "awful", 2: "poor", 3: "okay", 4: "good", 5: "superb"}[rating]
        comment = " ".join([word] + rng.sample(noise, 3))
        rows.append((i, i % 20, rating, comment))
    reviews = spark.createDataFrame(rows, "review_id bigint, product_id bigint, r int, review_comment string") \
        .select("review_id", "product_id", F.col("r").cast("decimal(3,2)").alias("review_rating"), "review_comment")
    rmse, base = rmse_and_mean_rmse(reviews)
    assert rmse < 0.5 * base


def test_no_overfit_on_landing_reviews(spark):
    reviews = warehouse.build_dim_product_review(read_order_docs(spark, data_dir("sf0.01")))
    rmse, base = rmse_and_mean_rmse(reviews)
    assert rmse <= 1.02 * base


def test_every_word_and_every_review_counts(spark):
    # Made-up reviews: the rating hangs on a one-character word or on a non-Latin one, each with a rare companion.
    rows = [(i, i % 3, [5, 1, 4, 2][i % 4], ["x", "y", "отлично", "плохо"][i % 4] + f" only{i}") for i in range(400)]
    rows += [(1000, 1, None, "x"), (1001, None, None, "плохо"), (1002, 1, None, None)]
    reviews = spark.createDataFrame(rows, "review_id bigint, product_id bigint, review_rating int, review_comment string")
    out = {r["review_id"]: r for r in ratings.predict_review_rating(reviews).collect()}
    assert len(out) == len(rows)
    assert out[1000]["rating"] is None
    assert out[1000]["predicted_rating"] > 4 > 3 > out[1001]["predicted_rating"]


def test_comments_are_split_once_for_all_models(spark):
    rows = [(i, i % 3, i % 5, f"word{i % 7}") for i in range(40)]
    reviews = spark.createDataFrame(rows, "review_id bigint, product_id bigint, review_rating int, review_comment string")
    hashed = ratings.hash_words(ratings.review_features(reviews))
    plan = hashed._jdf.queryExecution().optimizedPlan().toString()
    assert "UDF" not in plan and "comment" not in hashed.columns
    assert hashed.count() == len(rows)
