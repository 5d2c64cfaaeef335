"""Who buys what again, and what changes about them: analyses over documents and sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.operators.nested import doc_position
from ordermart.plans import warehouse


def customer_retention(docs: DataFrame) -> DataFrame:
    """Customers of each week of first purchase who buy again in each later week.

    A purchase is an order of a customer, dated by its first arrival, so replays
    are no new purchases.  Weeks start on Monday.
    """
    bought = docs.where((F.size("products") > 0) & F.col("customer.id").isNotNull())
    purchases = (bought.groupBy("id", F.col("customer.id").alias("customer_id"))
                 .agg(F.to_date(F.date_trunc("week", F.min("received_at"))).alias("week")))
    weeks = purchases.select("customer_id", "week").distinct()
    cohorts = weeks.groupBy("customer_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = weeks.join(cohorts, "customer_id").groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("n_customers"))
    return active.join(sizes, "cohort_week").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        "n_customers", "cohort_size", (F.col("n_customers") / F.col("cohort_size")).alias("share"))


def products_bought_together(sales: DataFrame, least: int = 2) -> DataFrame:
    """Pairs of products that at least ``least`` orders hold together, and how far above chance.

    Products in fewer orders cannot be part of such a pair and are left out before
    pairs are made, so the number of pairs follows the size of orders.
    """
    held = sales.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct().checkpoint()
    n_orders = held.select(F.count_distinct("order_id")).first()[0]
    per_product = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    repeated = held.join(per_product.where(F.col("n") >= least), "product_id")
    a = repeated.select("order_id", F.col("product_id").alias("product_a"), F.col("n").alias("n_orders_a"))
    b = repeated.select("order_id", F.col("product_id").alias("product_b"), F.col("n").alias("n_orders_b"))
    pairs = (a.join(b, "order_id").where("product_a < product_b")
             .groupBy("product_a", "product_b", "n_orders_a", "n_orders_b").agg(F.count(F.lit(1)).alias("n_orders"))
             .where(F.col("n_orders") >= least))
    chance = F.col("n_orders_a").cast("double") * F.col("n_orders_b")
    return pairs.select("product_a", "product_b", "n_orders", "n_orders_a", "n_orders_b",
                        (F.col("n_orders") * F.lit(float(n_orders)) / chance).alias("lift"))


HISTORY = ["first_name", "last_name", "email", "address_line", "city", "state", "postal_code", "country",
           "coordinates_lat", "coordinates_lng"]


def customer_history(*docs: DataFrame) -> DataFrame:
    """Every version of a customer's names, e-mail and address, with the days it was valid.

    Consecutive documents with equal attributes form one version.  Documents that
    repeat the one before are dropped within each daily batch first, so a customer
    with a large share of all documents is small when the batches are put in order.
    """
    parts = [warehouse.customer_documents(part) for part in docs]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    rows = rows.where(F.col("customer_id").isNotNull()).withColumn("_day", F.col("pos.batch_date"))
    by_customer = Window.partitionBy("customer_id").orderBy("pos")
    versions = _first_of_runs(_first_of_runs(rows, Window.partitionBy("customer_id", "_day").orderBy("pos")), by_customer)
    before = F.lag(F.struct(*HISTORY)).over(by_customer)
    changes = F.array_compact(F.array(*(F.when(~F.col(c).eqNullSafe(F.col("_before")[c]), F.lit(c)) for c in HISTORY)))
    return (versions.withColumns({"_before": before, "version": F.row_number().over(by_customer),
                                  "valid_to": F.lead("_day").over(by_customer)})
            .select("customer_id", "version", *HISTORY,
                    F.when(F.col("version") == 1, F.array().cast("array<string>")).otherwise(changes).alias("changed"),
                    F.col("_day").alias("valid_from"), "valid_to"))


def _first_of_runs(rows: DataFrame, order: Window) -> DataFrame:
    """Rows whose attributes differ from those of the row before."""
    now = F.struct(*HISTORY)
    return (rows.withColumns({"_same": now.eqNullSafe(F.lag(now).over(order))}).where(~F.col("_same")).drop("_same"))


def sales_mart(docs: DataFrame, path: str) -> DataFrame:
    """One wide row per sale, written to ``path`` partitioned by day, and read back.

    Dimensions are reduced to the columns shown before they are joined.  A null
    product or customer id matches no dimension row.
    """
    sales = warehouse.build_fact_sales(docs, dated=True).select(
        "sale_id", "sale_date", "order_id", "product_id", "customer_id", "quantity", "sales_total", "discount_total")
    categories, tags = warehouse.build_dim_category(docs), warehouse.build_dim_tag(docs)
    products = (warehouse.lookup_category(warehouse.first_product_lines(docs), "category", categories)
                .select("product_id", "product_title", "category_id").join(categories, "category_id", "left").drop("category_id"))
    tag_names = (warehouse.build_bridge_product_tag(docs, tags).join(tags, "tag_id")
                 .groupBy("product_id").agg(F.sort_array(F.collect_set("tag_name")).alias("tags")))
    first = warehouse.first_customer_docs(docs).checkpoint()
    demo = warehouse.build_dim_customer_demo(first).select(F.col("demographics_id").alias("customer_id"), "customer_gender", "customer_job")
    home = warehouse.build_dim_address(first).select(F.col("address_id").alias("customer_id"), "city", "state", "country")
    wide = sales.join(products, "product_id", "left").join(tag_names, "product_id", "left").join(demo.join(home, "customer_id"), "customer_id", "left")
    columns = ["sale_id", "sale_date", "order_id", "product_id", "product_title", "category_name", "tags", "customer_id",
               "customer_gender", "customer_job", "city", "state", "country", "quantity", "sales_total", "discount_total"]
    filled = wide.withColumn("tags", F.coalesce("tags", F.array().cast("array<string>")))
    # Unlike a plain repartition, a rebalance lets Spark split a day with many sales over several tasks.
    filled.hint("rebalance", F.col("sale_date")).write.partitionBy("sale_date").parquet(path)
    schema = filled.select(*columns).schema
    return docs.sparkSession.read.schema(schema).parquet(path).select(*columns)
