"""Jobs on tables without rows give typed tables without rows."""

from ordermart.plans import behaviour, ratings
from ordermart.schema import SPECS
from ordermart.session import scratch_path
from ordermart.streaming import jobs as streams
from tests.docs import to_df


def test_stream_readers_before_the_first_micro_batch(spark):
    folder = scratch_path(spark, "stream")
    for read in (streams.read_arrivals_by_day, streams.read_dedup_documents, streams.read_ingested, streams.read_sales_by_category,
                 streams.read_sales_by_customer, streams.read_load_progress):
        assert read(spark, folder).collect() == [], read.__name__


def test_ratings_of_no_and_of_few_reviews(spark):
    schema = SPECS["dim_product_review"].struct_type()
    assert ratings.predict_review_rating(spark.createDataFrame([], schema)).collect() == []
    reviews = spark.createDataFrame([(n, 1, None, "made up", None, None, None) for n in range(3)], schema)
    assert [r.predicted_rating for r in ratings.predict_review_rating(reviews).collect()] == [None] * 3


def test_mart_of_no_documents(spark):
    assert behaviour.sales_mart(to_df(spark, []), scratch_path(spark, "mart")).collect() == []
