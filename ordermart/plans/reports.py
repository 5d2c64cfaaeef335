"""Reports over the warehouse tables.

The fact is the large table.  Every report first aggregates it to the grain
of the dimension it joins (product or customer), so the joins see one row
per product or customer instead of one per sale, and a hot product or
customer is combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(20,2)"


def _sales_per(fact: DataFrame, key: str) -> DataFrame:
    return fact.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").alias("units"),
        F.sum("sales_total").alias("gross"),
        F.sum("discount_total").alias("net"))


def sales_by_category(fact: DataFrame, dim_product: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Sales lines, units, gross and net per category name.

    A sale with a null product id belongs to the null-id product row, so the
    totals over all categories equal the fact's own totals.
    """
    per_product = _sales_per(fact, "product_id")
    products = dim_product.select(F.col("product_id").alias("_pid"), "category_id")
    per_category = (per_product
                    .join(products, F.col("product_id").eqNullSafe(F.col("_pid")), "left")
                    .groupBy("category_id")
                    .agg(F.sum("n_lines").alias("n_lines"), F.sum("units").alias("units"),
                         F.sum("gross").alias("gross"), F.sum("net").alias("net")))
    return (per_category.join(dim_category, "category_id", "left")
            .select("category_name",
                    F.col("n_lines").cast("bigint").alias("n_lines"),
                    F.col("units").cast("bigint").alias("units"),
                    F.col("gross").cast(MONEY).alias("gross"),
                    F.col("net").cast(MONEY).alias("net")))


def sales_by_customer(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Orders, lines, units, gross and net per non-null customer.

    The distinct-order count is planned by Spark as an aggregation on
    (customer, order) first, so a customer with a tenth of all orders is
    spread over many tasks.
    """
    per_customer = (fact.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count_distinct("order_id").alias("n_orders"),
                         F.count(F.lit(1)).alias("n_lines"),
                         F.sum("quantity").alias("units"),
                         F.sum("sales_total").alias("gross"),
                         F.sum("discount_total").alias("net")))
    names = dim_customer.select("customer_id", "first_name", "last_name")
    return (per_customer.join(names, "customer_id", "left")
            .select("customer_id", "first_name", "last_name",
                    F.col("n_orders").cast("bigint").alias("n_orders"),
                    F.col("n_lines").cast("bigint").alias("n_lines"),
                    F.col("units").cast("bigint").alias("units"),
                    F.col("gross").cast(MONEY).alias("gross"),
                    F.col("net").cast(MONEY).alias("net")))


def top_products_by_revenue(fact: DataFrame, dim_product: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the largest net amount, ties to the smaller id.

    Spark runs the ordered limit as a per-partition top-k and a merge of
    ``k`` rows per partition; only those ``k`` rows meet the product table.
    """
    net = (fact.where(F.col("product_id").isNotNull())
           .groupBy("product_id").agg(F.sum("discount_total").alias("net"))
           .where(F.col("net").isNotNull()))
    top = net.orderBy(F.col("net").desc(), F.col("product_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("net").desc(), F.col("product_id").asc())))
    titles = dim_product.select("product_id", "product_title")
    return (ranked.join(titles, "product_id", "left")
            .select(F.col("rank").cast("int").alias("rank"), "product_id", "product_title",
                    F.col("net").cast(MONEY).alias("net")))


def sales_by_country(fact: DataFrame, dim_customer: DataFrame, dim_address: DataFrame) -> DataFrame:
    """Customers, sales lines and net amount per (country, state) of home addresses.

    Sales of a null customer, or of a customer without an address, fall in
    the (null, null) group.
    """
    per_customer = fact.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("discount_total").alias("net"))
    links = dim_customer.select("customer_id", "address_id")
    places = dim_address.select("address_id", "country", "state")
    joined = (per_customer.join(links, "customer_id", "left")
              .join(places, "address_id", "left"))
    return (joined.groupBy("country", "state")
            .agg(F.count("customer_id").alias("n_customers"),
                 F.sum("n_lines").alias("n_lines"),
                 F.sum("net").alias("net"))
            .select("country", "state",
                    F.col("n_customers").cast("bigint").alias("n_customers"),
                    F.col("n_lines").cast("bigint").alias("n_lines"),
                    F.col("net").cast(MONEY).alias("net")))


def tag_sales(fact: DataFrame, bridge: DataFrame, dim_tag: DataFrame) -> DataFrame:
    """Products, sales lines, units and net per tag through the product-tag bridge.

    A sale counts once for each tag of its product.  Tags whose products have
    no sales show zero counts and a zero amount.
    """
    per_product = _sales_per(fact.where(F.col("product_id").isNotNull()), "product_id")
    per_tag = (bridge.join(per_product, "product_id", "left")
               .groupBy("tag_id")
               .agg(F.count_distinct("product_id").alias("n_products"),
                    F.sum("n_lines").alias("n_lines"),
                    F.sum("units").alias("units"),
                    F.sum("net").alias("net")))
    return (per_tag.join(dim_tag, "tag_id", "inner")
            .select("tag_id", "tag_name",
                    F.col("n_products").cast("bigint").alias("n_products"),
                    F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
                    F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
                    F.coalesce(F.col("net"), F.lit(0)).cast(MONEY).alias("net")))


def review_summary_by_product(reviews: DataFrame) -> DataFrame:
    """Review rows, rated reviews, mean rating and first and last review date per product."""
    return reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_review_rows"),
        F.count("review_rating").cast("bigint").alias("n_reviews"),
        F.avg(F.col("review_rating").cast("double")).alias("avg_rating"),
        F.min("review_date").alias("first_review_date"),
        F.max("review_date").alias("last_review_date"))


def warehouse_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per warehouse table with its row count."""
    counts = [df.agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(name).alias("table_name"), F.col("n_rows").cast("bigint").alias("n_rows"))
              for name, df in tables.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
