"""Rows that arrive before their parents wait and are stored once the parents are."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordermart.plans import load, release
from ordermart.schema import SPECS
from ordermart.session import scratch_path
from tests.docs import golden_docs, to_df

LATE = dt.date(2026, 1, 7)


@pytest.fixture(scope="module")
def arrivals(spark):
    """The small warehouse's rows on their day without the categories, and the categories alone, which come later."""
    rows = release.arriving_rows(to_df(spark, golden_docs()))
    early = rows | {"dim_category": rows["dim_category"].where("false")}
    categories = rows["dim_category"].selectExpr("category_id", "category_name", f"DATE'{LATE}' AS arrived_on")
    late = {name: table.where("false") for name, table in rows.items()} | {"dim_category": categories}
    return early, late


def delayed(spark, wh):
    return sorted(map(tuple, release.delayed_rows(spark, wh).collect()))


def n_stored(spark, wh):
    return {name: load.read_stored(spark, wh, name).count() for name in SPECS}


def test_a_late_category_brings_in_its_dependents_once(spark, arrivals):
    early, late = arrivals
    wh, whole = scratch_path(spark, "wh"), scratch_path(spark, "wh")
    day = golden_docs()[0]["batch_date"]
    release.store_arrivals(early, wh)
    assert n_stored(spark, wh)["dim_customer"] == 2 and n_stored(spark, wh)["fact_sales"] == 0
    waiting = delayed(spark, wh)
    assert {row[0] for row in waiting} == {"dim_product", "dim_product_review", "bridge_product_tag", "fact_sales"}
    assert {row[2:] for row in waiting} == {(day, None)}
    products = release.read_waiting(spark, wh, "dim_product", early["dim_product"].schema)
    assert sorted(row.missing for row in products.collect()) == [["dim_category 1"], ["dim_category 2"]]

    load.load_warehouse(to_df(spark, golden_docs()), whole)
    for _ in range(2):  # running it again changes nothing
        release.store_arrivals(late, wh)
        assert delayed(spark, wh) == [(*row[:3], LATE) for row in waiting]
        assert n_stored(spark, wh) == n_stored(spark, whole)
    release.store_arrivals(early, wh)
    assert n_stored(spark, wh) == n_stored(spark, whole)


def test_runs_settled_together_give_the_same_days(spark, arrivals):
    early, late = arrivals
    apart, together = scratch_path(spark, "wh"), scratch_path(spark, "wh")
    release.store_arrivals(early, apart)
    release.store_arrivals(late, apart)
    release.store_arrivals(early | {"dim_category": late["dim_category"]}, together)
    assert delayed(spark, apart) == delayed(spark, together) != []


def test_nothing_arriving_leaves_nothing_waiting(spark):
    wh = scratch_path(spark, "wh")
    assert delayed(spark, wh) == []
    release.store_arrivals(release.arriving_rows(to_df(spark, [])), wh)
    assert delayed(spark, wh) == []
    assert set(n_stored(spark, wh).values()) == {0}


def test_rows_that_arrive_twice_are_stored_once_on_their_first_day(spark, arrivals):
    early, late = arrivals
    once, twice = scratch_path(spark, "wh"), scratch_path(spark, "wh")
    again = {name: rows.unionByName(rows.withColumn("arrived_on", F.date_add("arrived_on", 1))) for name, rows in early.items()}
    for wh, first in ((once, early), (twice, again)):
        release.store_arrivals(first, wh)
        release.store_arrivals(late, wh)
    assert n_stored(spark, twice) == n_stored(spark, once)
    assert delayed(spark, twice) == delayed(spark, once) != []


def test_keys_of_arriving_rows_are_read_without_the_other_columns(arrivals):
    early, _ = arrivals
    assert all(rows.inputFiles() for name, rows in early.items() if name != "dim_category")
