"""Approximate answers from mergeable sketches.

Distinct counts use HLL sketches built per product first (one small binary
value per product), joined to the product's category and merged per
category, so the join sees one row per product instead of one per sale.
Quantiles use Spark's mergeable ``percentile_approx`` summary per category
after a narrow (product, amount) join: a per-product quantile sketch would
be larger than the few amounts most products have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HLL sketch size: 2^14 buckets, a relative standard error near 0.8%; small
# counts are held exactly in the sketch's list mode.
HLL_LG_K = 14
# percentile_approx accuracy: relative rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10000


def _with_category(per_product: DataFrame, dim_product: DataFrame, dim_category: DataFrame) -> DataFrame:
    products = dim_product.select(F.col("product_id").alias("_pid"), "category_id")
    return (per_product.join(products, F.col("product_id").eqNullSafe(F.col("_pid")), "left")
            .drop("_pid"))


def approx_distinct_customers_by_category(fact: DataFrame, dim_product: DataFrame,
                                          dim_category: DataFrame) -> DataFrame:
    """Estimated distinct non-null customers per category (HLL sketches)."""
    per_product = fact.groupBy("product_id").agg(
        F.hll_sketch_agg("customer_id", HLL_LG_K).alias("sk"), F.count(F.lit(1)).alias("n"))
    per_cat = (_with_category(per_product, dim_product, dim_category)
               .groupBy("category_id").agg(F.hll_union_agg("sk").alias("sk")))
    return (per_cat.join(dim_category, "category_id", "left")
            .select("category_name", F.hll_sketch_estimate("sk").cast("double").alias("est_customers")))


def approx_net_quantiles_by_category(fact: DataFrame, dim_product: DataFrame,
                                     dim_category: DataFrame) -> DataFrame:
    """Estimated 0.5, 0.9 and 0.99 quantiles of the net amount per sale per category.

    Each estimate is an amount of the category whose rank is within
    1 / QUANTILE_ACCURACY of the requested rank.
    """
    net = fact.where(F.col("discount_total").isNotNull()).select(
        "product_id", F.col("discount_total").cast("double").alias("v"))
    per_cat = (_with_category(net, dim_product, dim_category)
               .groupBy("category_id")
               .agg(F.percentile_approx("v", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q")))
    return (per_cat.join(dim_category, "category_id", "left")
            .select("category_name", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_top_products_by_units(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of all units, with their units.

    One scan of the fact: units per product are combined map-side, and the
    grand total is taken from those per-product sums rather than a second
    scan.  The per-product sums are exact, which meets any error bound.
    """
    per_product = (fact.where(F.col("product_id").isNotNull())
                   .groupBy("product_id").agg(F.sum("quantity").alias("units"))
                   .where(F.col("units").isNotNull())
                   .checkpoint(eager=True))
    total = per_product.agg(F.sum("units")).first()[0] or 0
    return (per_product.where(F.col("units") >= F.lit(share * total))
            .select("product_id", F.col("units").cast("double").alias("est_units")))
