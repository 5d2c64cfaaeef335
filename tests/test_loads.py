"""Loads into a folder warehouse: all or nothing, quarantine, reload, batches, create."""

import copy
import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ordermart.plans import increments, load
from ordermart.schema import SPECS, TABLES
from ordermart.session import scratch_path
from ordermart.sources.tables import read_order_docs
from tests.docs import golden_docs, to_df
from tests.helpers import data_dir


def stored(spark, wh, name):
    df = load.read_stored(spark, wh, name)
    return None if df is None else sorted(map(tuple, df.collect()), key=repr)


def test_clean_load_writes_all_tables(spark):
    wh = scratch_path(spark, "wh")
    violations = load.load_warehouse(to_df(spark, golden_docs()), wh)
    assert violations.count() == 0
    assert stored(spark, wh, "fact_sales") is not None and len(stored(spark, wh, "fact_sales")) == 3
    assert all(stored(spark, wh, s.name) is not None for s in TABLES)


def test_any_violation_writes_nothing(spark):
    docs = copy.deepcopy(golden_docs())
    docs[0]["products"][0]["title"] = None
    wh = scratch_path(spark, "wh")
    violations = load.load_warehouse(to_df(spark, docs), wh)
    assert [tuple(r) for r in violations.collect()] == [("dim_product", "not_null", "product_title", "5")]
    assert all(stored(spark, wh, s.name) is None for s in TABLES)


def test_quarantine_carries_to_children(spark):
    docs = copy.deepcopy(golden_docs())
    docs[0]["products"][0]["title"] = None       # product 5 breaks a rule
    wh = scratch_path(spark, "wh")
    counts = {r["table_name"]: (r["loaded_rows"], r["quarantined_rows"])
              for r in load.load_warehouse_quarantine(to_df(spark, docs), wh).collect()}
    assert counts["dim_product"] == (1, 1)
    # Its two reviews, two bridge pairs and one sale follow it into quarantine.
    assert counts["dim_product_review"] == (1, 2)
    assert counts["bridge_product_tag"] == (1, 2)
    assert counts["fact_sales"] == (2, 1)
    assert set(counts) == set(SPECS)
    q = spark.read.parquet(load.quarantine_location(wh, "fact_sales")).collect()
    assert [(r["product_id"], r["rule"]) for r in q] == [(5, "foreign_key")]


def test_reload_adds_nothing_and_new_keys_continue(spark):
    wh = scratch_path(spark, "wh")
    docs = to_df(spark, golden_docs())
    assert load.load_warehouse(docs, wh).count() == 0
    before = {s.name: stored(spark, wh, s.name) for s in TABLES}
    load.reload_warehouse(docs, wh)
    assert {s.name: stored(spark, wh, s.name) for s in TABLES} == before
    # A new one-line order placed first: old sales keep 1..3, the new one is 4.
    new = copy.deepcopy(golden_docs()[1])
    new["id"] = 40
    new["products"][0]["quantity"] = 9
    new["received_at"] = dt.datetime(2025, 12, 1)
    load.reload_warehouse(to_df(spark, [new]), wh)
    sales = stored(spark, wh, "fact_sales")
    assert [s[0] for s in sorted(sales)] == [1, 2, 3, 4]
    assert sorted(sales)[3][1] == "40"


def test_reload_keeps_stored_price(spark):
    wh = scratch_path(spark, "wh")
    load.load_warehouse(to_df(spark, golden_docs()), wh)
    docs = copy.deepcopy(golden_docs())
    docs[0]["products"][0]["price"] = 12.0
    load.reload_warehouse(to_df(spark, docs), wh)
    prices = {r[0]: r[3] for r in stored(spark, wh, "dim_product")}
    assert str(prices[5]) == "9.99"


def test_continue_keys_and_insert_if_absent(spark):
    cats = spark.createDataFrame([(4, "Audio"), (9, "garden")], "category_id int, category_name string")
    docs = to_df(spark, golden_docs())
    out = sorted(map(tuple, increments.continue_categories(cats, docs).collect()))
    assert out == [(4, "Audio"), (9, "garden"), (10, "beauty")]
    again = sorted(map(tuple, increments.continue_categories(
        spark.createDataFrame(out, "category_id int, category_name string"), docs).collect()))
    assert again == out
    products = spark.createDataFrame(
        [(5, "Old mascara", None, D("1.00"), None, None, None, None, None, None, None, 4)],
        SPECS["dim_product"].ddl())
    got = {r["product_id"]: r for r in increments.insert_if_absent(products, cats, docs).collect()}
    assert got[5]["product_title"] == "Old mascara"
    assert got[3]["category_id"] == 4          # audio matches the stored Audio


def test_daily_batches_resume_without_repeating(spark):
    docs = copy.deepcopy(golden_docs())
    docs[1]["batch_date"] = dt.date(2026, 1, 3)
    docs[2]["batch_date"] = dt.date(2026, 1, 4)
    df = to_df(spark, docs)
    wh = scratch_path(spark, "wh")
    load.load_daily_batches(df.where(F.col("batch_date") < F.lit(dt.date(2026, 1, 3))), wh)
    progress = load.load_daily_batches(df, wh)
    assert sorted({r["batch_date"] for r in progress.collect()}) == [
        dt.date(2026, 1, 2), dt.date(2026, 1, 3), dt.date(2026, 1, 4)]
    assert len(stored(spark, wh, "fact_sales")) == 3
    assert len(stored(spark, wh, "dim_customer")) == 2


def audit_rows(progress):
    return {(r["batch_date"], r["table_name"]): tuple(r)[2:] for r in progress.collect()}


def test_batches_together_equal_batches_one_by_one(spark):
    docs = read_order_docs(spark, data_dir("odd")).where("batch_date < DATE'2026-01-04'")
    together, apart = scratch_path(spark, "wh"), scratch_path(spark, "wh")
    got = audit_rows(load.load_daily_batches(docs, together))
    for (day,) in sorted(docs.select("batch_date").distinct().collect()):
        want = load.load_daily_batches(docs.where(F.col("batch_date") <= F.lit(day)), apart)
    assert got == audit_rows(want)
    assert sum(quarantined for *_, quarantined in got.values()) > 0
    assert all(offered == inserted + skipped + quarantined for offered, inserted, skipped, quarantined in got.values())
    for spec in TABLES:
        assert stored(spark, together, spec.name) == stored(spark, apart, spec.name), spec.name


def test_a_load_reads_the_documents_once_for_each_kind_of_row(spark):
    docs, read = to_df(spark, golden_docs()), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    load.reload_warehouse(docs.mapInArrow(counted, docs.schema), scratch_path(spark, "wh"))
    # Categories, tags, customers, products, reviews, sales and tagged products.
    assert read.value == 7 * len(golden_docs())


def test_reviews_and_sales_are_settled_where_they_became_distinct(spark, monkeypatch):
    docs, plans = to_df(spark, golden_docs()), []
    checkpoint = type(docs).checkpoint

    def noted(table, *args, **kwargs):
        plans.append(table._jdf.queryExecution().executedPlan().toString())
        return checkpoint(table, *args, **kwargs)

    monkeypatch.setattr(type(docs), "checkpoint", noted)
    load.reload_warehouse(docs, scratch_path(spark, "wh"))
    for column in ("review_comment", "sales_total"):
        assert max(plan.count("Exchange hashpartitioning") for plan in plans if column in plan) == 1


def test_rows_wait_for_a_valid_parent_and_need_none_for_null(spark):
    docs = copy.deepcopy(golden_docs())
    late = copy.deepcopy(docs[0])
    late["id"], late["batch_date"] = 21, dt.date(2026, 1, 5)
    docs[0]["products"][0]["title"] = None
    docs[0]["customer"]["gender"] = "unknown"
    docs[1]["products"][0]["id"] = None
    docs[1]["customer"]["id"] = None
    wh = scratch_path(spark, "wh")
    got = audit_rows(load.load_daily_batches(to_df(spark, [*docs, late]), wh))
    assert got[(dt.date(2026, 1, 2), "fact_sales")] == (3, 1, 0, 2)
    assert got[(dt.date(2026, 1, 5), "fact_sales")] == (2, 2, 0, 0)
    assert {(row[1], row[2]) for row in stored(spark, wh, "fact_sales")} == {("10", None), ("21", 3), ("21", 5)}


def test_later_loads_lose_no_review_and_no_sale(spark):
    docs = copy.deepcopy(golden_docs())
    later = copy.deepcopy(docs[0])
    later["batch_date"] = dt.date(2026, 1, 9)
    line = later["products"][0]
    line["reviews"][0]["date"] = line["reviews"][0]["date"].replace("T0", "T1")  # another time of the same day
    line["total"] += 0.000001
    assert line["reviews"][0]["date"] != docs[0]["products"][0]["reviews"][0]["date"]
    once, twice = scratch_path(spark, "wh"), scratch_path(spark, "wh")
    load.reload_warehouse(to_df(spark, [*docs, later]), once)
    load.reload_warehouse(to_df(spark, docs), twice)
    load.reload_warehouse(to_df(spark, [later]), twice)
    for name, key in (("dim_product_review", "review_id"), ("fact_sales", "sale_id")):
        rows = [sorted(map(tuple, load.read_stored(spark, wh, name).drop(key).collect()), key=repr) for wh in (once, twice)]
        assert rows[0] == rows[1]
    assert load.read_stored(spark, twice, "fact_sales").count() == 4


def test_a_repeated_load_adds_nothing_to_the_quarantine(spark):
    docs = copy.deepcopy(golden_docs())
    docs[0]["products"][0]["title"] = None
    wh = scratch_path(spark, "wh")
    load.reload_warehouse(to_df(spark, docs), wh)
    held = [spark.read.parquet(load.quarantine_location(wh, name)).count() for name in ("dim_product", "fact_sales")]
    again = load.reload_warehouse(to_df(spark, docs), wh)
    assert held == [1, 1] == [spark.read.parquet(load.quarantine_location(wh, name)).count() for name in ("dim_product", "fact_sales")]
    assert again.agg(F.sum("loaded_rows")).first()[0] == 0


def test_first_loads_refuse_a_filled_warehouse(spark):
    wh = scratch_path(spark, "wh")
    docs = to_df(spark, golden_docs())
    load.load_warehouse(docs, wh)
    for first_load in (load.load_warehouse, load.load_warehouse_quarantine):
        with pytest.raises(ValueError, match="holds rows"):
            first_load(docs, wh)


def test_create_tables_only_when_absent(spark):
    wh = scratch_path(spark, "wh")
    load.seed_warehouse({"dim_category": spark.createDataFrame([(1, "x")], "category_id int, category_name string")}, wh)
    desc = load.create_tables(spark, wh).collect()
    load.create_tables(spark, wh)
    assert stored(spark, wh, "dim_category") == [(1, "x")]
    assert stored(spark, wh, "fact_sales") == []
    cols = {(r["table_name"], r["column_name"]): (r["data_type"], r["nullable"]) for r in desc}
    assert cols[("dim_product", "product_price")] == ("decimal(10,2)", False)
    assert cols[("dim_product", "product_rating")] == ("decimal(3,2)", True)
    assert cols[("bridge_product_tag", "tag_id")] == ("int", False)
    assert len(desc) == sum(len(s.columns) for s in TABLES)
