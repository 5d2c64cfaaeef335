"""The wide sales table as files."""

import pytest

from ordermart.plans import behaviour
from ordermart.session import scratch_path
from tests.docs import golden_docs, to_df

#: Small enough for the test's day to count as a large one.
SMALL_PARTITIONS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def small_partitions(spark):
    for name, value in SMALL_PARTITIONS.items():
        spark.conf.set(name, value)
    yield
    for name in SMALL_PARTITIONS:
        spark.conf.unset(name)


def test_a_large_day_gives_several_files(spark, small_partitions):
    docs = to_df(spark, golden_docs()[:1]).selectExpr("explode(sequence(1L, 20000L)) AS id", "* EXCEPT (id)")
    mart = behaviour.sales_mart(docs, scratch_path(spark, "mart"))
    assert mart.count() == 40_000
    assert mart.select("sale_date").distinct().count() == 1
    assert len(mart.inputFiles()) > 1
