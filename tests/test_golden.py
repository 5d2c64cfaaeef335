"""The nine tables built from a small hand-made case with known results."""

from decimal import Decimal as D
import datetime as dt

import pytest

from ordermart.plans import warehouse
from ordermart.schema import SPECS
from tests.docs import golden_docs, to_df


@pytest.fixture(scope="module")
def tables(spark):
    built = warehouse.build_warehouse(to_df(spark, golden_docs()))
    return {name: [tuple(r) for r in warehouse.public(df, SPECS[name]).collect()] for name, df in built.items()}


def test_dim_category(tables):
    assert sorted(tables["dim_category"]) == [(1, "beauty"), (2, "audio")]


def test_dim_tag_numbered_by_name(tables):
    assert sorted(tables["dim_tag"]) == [(1, "beauty"), (2, "mascara")]


def test_dim_product_first_line_wins(tables):
    assert sorted(tables["dim_product"]) == [
        (3, "Cable", None, D("4.00"), None, None, None, None, None, None, None, 2),
        (5, "Mascara", "Black", D("9.99"), D("4.50"), 8, D("2.00"), D("2.50"), D("1.50"), D("3.50"), "M5", 1)]


def test_bridge_covers_every_appearance(tables):
    assert sorted(tables["bridge_product_tag"]) == [(3, 1), (5, 1), (5, 2)]


def test_reviews_keep_time_of_day_duplicates_and_empty_lines(tables):
    day = dt.date(2024, 5, 23)
    assert sorted(tables["dim_product_review"]) == [
        (1, 5, D("5.00"), "Good", day, "Kim", "kim@example.com"),
        (2, 5, D("5.00"), "Good", day, "Kim", "kim@example.com"),
        (3, 3, None, None, None, None, None)]


def test_customer_tables_take_first_document(tables):
    assert sorted(tables["dim_customer_demo"]) == [
        (0, dt.date(1980, 12, 1), "Male", None), (7, dt.date(1996, 5, 30), "Female", "R\\D Lead")]
    assert sorted(tables["dim_address"]) == [
        (0, None, None, None, None, None, None, None),
        (7, "1 Elm St", "Boston", "MA", "02134", "US", D("42.360083"), D("-71.058880"))]
    assert sorted(tables["dim_customer"]) == [
        (0, "Bo", "NA", "bo@example.com", 0, 0), (7, "Ada", "O'Neil", "first@example.com", 7, 7)]


def test_fact_dedups_identical_lines_and_rounds_half_up(tables):
    assert sorted(tables["fact_sales"]) == [
        (1, "20", 5, 7, 2, D("19.98"), D("18.55")),
        (2, "20", 3, 7, 1, D("4.00"), D("4.00")),
        (3, "10", 3, 7, 3, D("15.00"), D("13.50"))]


def test_sensitive_fields_reach_no_table(spark):
    built = warehouse.build_warehouse(to_df(spark, golden_docs()))
    for name, df in built.items():
        for row in warehouse.public(df, SPECS[name]).collect():
            assert "made-up-secret" not in map(str, row)
            assert "000-00-0000" not in map(str, row)


def test_empty_input_gives_typed_empty_tables(spark):
    built = warehouse.build_warehouse(to_df(spark, []))
    for name, df in built.items():
        out = warehouse.public(df, SPECS[name])
        assert out.count() == 0
        assert [f.name for f in out.schema.fields] == SPECS[name].column_names
