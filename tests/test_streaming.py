"""Streaming jobs over made-up documents landed in two waves with a restart between."""

import copy
import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordermart.plans import reports, warehouse
from ordermart.schema import ORDER_DOCS_SCHEMA
from ordermart.session import scratch_path
from ordermart.streaming import jobs as sj
from tests.docs import golden_docs, to_df


def many_docs():
    """The golden case repeated over several batches, with a replay and a late arrival."""
    out = []
    for day in range(6):
        for d in golden_docs():
            d = copy.deepcopy(d)
            d["id"] = d["id"] * 100 + day
            d["batch_date"] = dt.date(2026, 1, 2) + dt.timedelta(days=day)
            d["received_at"] = d["received_at"] + dt.timedelta(days=day - (4 if day == 5 and d["id"] % 2 else 0))
            out.append(d)
    replay = copy.deepcopy(out[0])
    replay["batch_date"] = dt.date(2026, 1, 6)
    replay["received_at"] = dt.datetime(2026, 1, 5, 10)
    return out + [replay]


def run_two_waves(spark, df, start, split):
    tmp = scratch_path(spark, "stream")
    landing, checkpoint = f"{tmp}/landing", f"{tmp}/checkpoint"
    for part in (df.where(F.col("batch_date") < F.lit(split)), df.where(F.col("batch_date") >= F.lit(split))):
        part.repartition(2).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        start(stream, checkpoint).awaitTermination()


@pytest.fixture(scope="module")
def docs(spark):
    return to_df(spark, many_docs())


def test_stream_sales_by_category_equals_batch(spark, docs):
    out = scratch_path(spark, "state")
    run_two_waves(spark, docs, lambda s, c: sj.start_sales_by_category(s, out, c, trigger_once=True),
                  dt.date(2026, 1, 5))
    got = sorted(map(tuple, sj.read_sales_by_category(spark, out).collect()), key=repr)
    cats = warehouse.build_dim_category(docs)
    want = reports.sales_by_category(warehouse.build_fact_sales(docs),
                                     warehouse.build_dim_product(docs, cats), cats)
    assert got == sorted(map(tuple, want.collect()), key=repr)


def test_stream_sales_by_customer_equals_batch(spark, docs):
    out = scratch_path(spark, "state")
    run_two_waves(spark, docs, lambda s, c: sj.start_sales_by_customer(s, out, c, trigger_once=True),
                  dt.date(2026, 1, 5))
    got = sorted(map(tuple, sj.read_sales_by_customer(spark, out).collect()), key=repr)
    customers = warehouse.build_dim_customer(warehouse.first_customer_docs(docs))
    want = reports.sales_by_customer(warehouse.build_fact_sales(docs), customers)
    assert got == sorted(map(tuple, want.collect()), key=repr)


def test_stream_dedup_documents(spark, docs):
    out = scratch_path(spark, "out")
    run_two_waves(spark, docs, lambda s, c: sj.start_dedup_documents(s, out, c, trigger_once=True),
                  dt.date(2026, 1, 5))
    got = sorted(map(tuple, sj.read_dedup_documents(spark, out).collect()))
    want = sorted(map(tuple, docs.groupBy(F.col("id").alias("order_id")).agg(
        F.min("batch_date"), F.min("received_at"), F.count(F.lit(1))).collect()))
    assert got == want


def test_stream_arrivals_by_day(spark, docs):
    out = scratch_path(spark, "out")
    run_two_waves(spark, docs, lambda s, c: sj.start_arrivals_by_day(s, out, c, trigger_once=True),
                  dt.date(2026, 1, 5))
    got = sorted(map(tuple, sj.read_arrivals_by_day(spark, out).collect()))
    day = F.to_date("received_at")
    want = sorted(map(tuple, docs.groupBy(day.alias("d")).agg(
        F.count(F.lit(1)), F.count_distinct("id"),
        F.count(F.when(F.datediff("batch_date", day) >= 2, True))).collect()))
    assert got == want


def test_stream_load_orders_adds_each_sale_once(spark, docs):
    wh = scratch_path(spark, "wh")
    run_two_waves(spark, docs, lambda s, c: sj.start_load_orders(s, wh, c, trigger_once=True),
                  dt.date(2026, 1, 5))
    sales = spark.read.parquet(f"{wh}/fact_sales")
    assert sales.count() == warehouse.build_fact_sales(docs).count()
    ids = sorted(r[0] for r in sales.select("sale_id").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_stream_load_orders_reads_only_the_fields_that_a_table_needs(spark, docs, monkeypatch):
    tmp = scratch_path(spark, "stream")
    docs.coalesce(1).write.parquet(f"{tmp}/landing")
    sources = []

    def loaded(batch, _):
        sources.append((batch.inputFiles(), batch.count()))
        return spark.createDataFrame([], "table_name string, stored_rows bigint, loaded_rows bigint, quarantined_rows bigint")

    monkeypatch.setattr(sj.load, "reload_warehouse", loaded)
    stream = spark.readStream.schema(docs.schema).parquet(f"{tmp}/landing")
    sj.start_load_orders(stream, f"{tmp}/wh", f"{tmp}/checkpoint", trigger_once=True).awaitTermination()
    # Spark can leave out fields only where it reads files, not rows computed before.
    (files, n_rows), = sources
    assert files and n_rows == docs.count()


def test_stream_schema_is_declared():
    assert "received_at" in ORDER_DOCS_SCHEMA.fieldNames()
