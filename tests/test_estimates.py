"""Sketch estimates against exact answers on a landing folder."""

import pytest
from pyspark.sql import functions as F

from ordermart.plans import estimates, warehouse
from ordermart.sources.tables import read_order_docs
from tests.helpers import data_dir


@pytest.fixture(scope="module")
def model(spark):
    docs = read_order_docs(spark, data_dir("sf0.01"))
    cats = warehouse.build_dim_category(docs)
    fact = warehouse.build_fact_sales(docs).checkpoint()
    products = warehouse.build_dim_product(docs, cats)
    joined = (fact.join(products.select(F.col("product_id").alias("_p"), "category_id"),
                        F.col("product_id").eqNullSafe(F.col("_p")), "left")
              .join(cats, "category_id", "left"))
    return fact, products, cats, joined


def test_distinct_customers_within_error(spark, model):
    fact, products, cats, joined = model
    exact = {r[0]: r[1] for r in joined.groupBy("category_name").agg(F.count_distinct("customer_id")).collect()}
    est = {r[0]: r[1] for r in estimates.approx_distinct_customers_by_category(fact, products, cats).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        if n <= 100:
            assert est[k] == n
        else:
            assert abs(est[k] - n) <= 0.05 * n


def test_quantiles_are_values_within_rank_error(spark, model):
    fact, products, cats, joined = model
    values = {}
    for r in joined.where(F.col("discount_total").isNotNull()).select("category_name", "discount_total").collect():
        values.setdefault(r[0], []).append(float(r[1]))
    est = {r[0]: r[1:] for r in estimates.approx_net_quantiles_by_category(fact, products, cats).collect()}
    assert set(est) == set(values)
    for k, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, v in zip((0.5, 0.9, 0.99), est[k]):
            assert v in vs
            lo = sum(1 for x in vs if x < v)
            hi = sum(1 for x in vs if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n + 1


def test_heavy_products(spark, model):
    fact = model[0]
    units = {r[0]: r[1] for r in fact.where(F.col("product_id").isNotNull())
             .groupBy("product_id").agg(F.sum("quantity")).collect() if r[1] is not None}
    total = sum(units.values())
    got = {r[0]: r[1] for r in estimates.approx_top_products_by_units(fact).collect()}
    for p, u in units.items():
        if u >= 0.01 * total:
            assert p in got and abs(got[p] - u) <= 0.005 * total
        if u < 0.005 * total:
            assert p not in got
