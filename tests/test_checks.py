"""Integrity rules, each fault injected into the small made-up case."""

import copy

import pytest

from ordermart.operators import checks
from ordermart.plans import warehouse
from tests.docs import golden_docs, to_df


def faults(spark, mutate):
    docs = copy.deepcopy(golden_docs())
    mutate(docs)
    built = warehouse.build_warehouse(to_df(spark, docs))
    return sorted(map(tuple, checks.check_all(built).collect()), key=repr)


def test_clean_case_has_no_violation(spark):
    assert faults(spark, lambda d: None) == []


def test_null_title_is_not_null_violation(spark):
    def m(d):
        d[0]["products"][0]["title"] = None
    assert faults(spark, m) == [("dim_product", "not_null", "product_title", "5")]


@pytest.mark.parametrize("rating,bad", [(-1.0, True), (5.01, True), (5.004, False), (None, False)])
def test_rating_range(spark, rating, bad):
    def m(d):
        d[0]["products"][0]["reviews"][0]["rating"] = rating
    got = faults(spark, m)
    want = [("dim_product_review", "rating_range", "review_rating", "1")] if bad else []
    assert got == want


def test_gender_domain(spark):
    def m(d):
        d[2]["customer"]["gender"] = "non binARY"
    assert faults(spark, m) == [("dim_customer_demo", "gender_domain", "customer_gender", "0")]


def test_value_fits(spark):
    def m(d):
        d[0]["customer"]["address"]["postalCode"] = "1" * 21
        d[0]["products"][0]["price"] = 100000000.0
        d[2]["customer"]["birthDate"] = "1996-2-30"
    assert faults(spark, m) == sorted([
        ("dim_address", "value_fits", "postal_code", "7"),
        ("dim_product", "value_fits", "product_price", "5"),
        ("dim_customer_demo", "value_fits", "customer_birthdate", "0")], key=repr)


def test_null_customer_birth_date_is_not_null(spark):
    def m(d):
        d[2]["customer"]["birthDate"] = None
    assert faults(spark, m) == [("dim_customer_demo", "not_null", "customer_birthdate", "0")]


def test_foreign_keys(spark):
    built = warehouse.build_warehouse(to_df(spark, golden_docs()))
    fact = built["fact_sales"]
    orphan = fact.limit(1).drop("sale_id").selectExpr("999 AS sale_id", "*").drop("product_id") \
        .selectExpr("*", "CAST(999 AS BIGINT) AS product_id")
    nulled = fact.limit(1).drop("sale_id", "product_id") \
        .selectExpr("998 AS sale_id", "*", "CAST(NULL AS BIGINT) AS product_id")
    built["fact_sales"] = fact.unionByName(orphan).unionByName(nulled)
    got = sorted(map(tuple, checks.check_foreign_keys(built).collect()))
    assert got == [("fact_sales", "foreign_key", "product_id", "999")]
