"""Ready-to-run jobs over a folder of landing tables.

Each job takes a SparkSession and the folder that holds the landing tables
(``order_docs``, ``order_feed``, ``flat_stage`` and the stored warehouse
tables ``wh_category``, ``wh_tag``, ``wh_product``, one Parquet dataset each)
and returns a DataFrame.  Jobs that write take the target folder as an
argument and otherwise write under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators import checks
from ordermart.plans import (
    behaviour,
    estimates,
    identities,
    increments,
    load,
    profiling,
    ratings,
    reports,
    stage,
    steps,
    unnest,
    warehouse,
)
from ordermart.schema import SPECS
from ordermart.session import checkpoint_dir, scratch_path
from ordermart.sources import csv, jdbc, json_feed
from ordermart.sources.tables import read_order_docs, read_table


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_order_docs(spark, data_dir)


def _sales(docs: DataFrame) -> DataFrame:
    """The rows of the sales fact without their keys, which reports do not show."""
    return warehouse.type_sales(warehouse.sale_candidates(docs))


# --- warehouse tables -------------------------------------------------------

def dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct product categories keyed 1..N by first appearance."""
    return warehouse.build_dim_category(_docs(spark, data_dir))


def dim_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stripped tags keyed 1..N by name in binary order."""
    return warehouse.build_dim_tag(_docs(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with the attributes of their first line and their category key."""
    docs = _docs(spark, data_dir)
    staged = warehouse.build_dim_product(docs, warehouse.build_dim_category(docs))
    return warehouse.public(staged, SPECS["dim_product"])


def bridge_product_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct product and tag key pairs over every appearance of each product."""
    docs = _docs(spark, data_dir)
    return warehouse.build_bridge_product_tag(docs, warehouse.build_dim_tag(docs))


def dim_product_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct product reviews keyed by first appearance."""
    staged = warehouse.build_dim_product_review(_docs(spark, data_dir))
    return warehouse.public(staged, SPECS["dim_product_review"])


def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.first_customer_docs(_docs(spark, data_dir))


def dim_customer_demo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Birth date, capitalized gender and job per customer."""
    staged = warehouse.build_dim_customer_demo(_customers(spark, data_dir))
    return warehouse.public(staged, SPECS["dim_customer_demo"])


def dim_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home address per customer."""
    staged = warehouse.build_dim_address(_customers(spark, data_dir))
    return warehouse.public(staged, SPECS["dim_address"])


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names and e-mail per customer with the sub-dimension keys."""
    staged = warehouse.build_dim_customer(_customers(spark, data_dir))
    return warehouse.public(staged, SPECS["dim_customer"])


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct order lines as sales keyed 1..N by first appearance."""
    staged = warehouse.build_fact_sales(_docs(spark, data_dir))
    return warehouse.public(staged, SPECS["fact_sales"])


# --- reports ----------------------------------------------------------------

def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines, units, gross and net amounts per product category."""
    docs = _docs(spark, data_dir)
    cats = warehouse.build_dim_category(docs)
    products = warehouse.build_dim_product(docs, cats)
    return reports.sales_by_category(_sales(docs), products, cats)


def sales_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, lines, units, gross and net amounts per customer."""
    docs = _docs(spark, data_dir)
    customers = warehouse.build_dim_customer(warehouse.first_customer_docs(docs))
    return reports.sales_by_customer(_sales(docs), customers)


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the largest net sales amount."""
    docs = _docs(spark, data_dir)
    products = warehouse.first_product_lines(docs)
    return reports.top_products_by_revenue(_sales(docs), products)


def sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, sales lines and net amount per country and state."""
    docs = _docs(spark, data_dir)
    customers = warehouse.first_customer_docs(docs)
    return reports.sales_by_country(_sales(docs),
                                    warehouse.build_dim_customer(customers),
                                    warehouse.build_dim_address(customers))


def tag_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products, sales lines, units and net amount per product tag."""
    docs = _docs(spark, data_dir)
    tags = warehouse.build_dim_tag(docs)
    return reports.tag_sales(_sales(docs),
                             warehouse.build_bridge_product_tag(docs, tags), tags)


def review_summary_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review counts, mean rating and first and last review date per product."""
    reviews = warehouse.type_reviews(warehouse.review_candidates(_docs(spark, data_dir)))
    return reports.review_summary_by_product(reviews)


def warehouse_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the nine warehouse tables."""
    return reports.warehouse_row_counts(warehouse.distinct_rows(_docs(spark, data_dir)))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who come back, by week of first purchase and weeks since."""
    return behaviour.customer_retention(_docs(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products repeatedly bought in the same order, with their lift."""
    checkpoint_dir(spark)
    return behaviour.products_bought_together(_sales(_docs(spark, data_dir)))


def dim_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated versions of customers' names, e-mail and address over both quarters."""
    return behaviour.customer_history(_docs(spark, data_dir), read_table(spark, data_dir, "customer_docs"))


def sales_mart(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """One wide sales table partitioned by day, with its dimensions beside every sale."""
    return behaviour.sales_mart(_docs(spark, data_dir), path or scratch_path(spark, "sales-mart"))


# --- document profiles ------------------------------------------------------

def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose declared totals disagree with the sum of their own lines."""
    return profiling.order_total_reconciliation(_docs(spark, data_dir))


def document_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids received more than once, and whether the copies are identical."""
    return profiling.document_replays(_docs(spark, data_dir))


def late_arrivals_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and late documents per daily batch."""
    return profiling.late_arrivals_by_batch(_docs(spark, data_dir))


def product_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose lines carry more than one version of their attributes."""
    return profiling.product_attribute_conflicts(_docs(spark, data_dir))


def customer_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose documents carry more than one e-mail address."""
    return profiling.customer_attribute_conflicts(_docs(spark, data_dir))


def daily_batch_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, orders, lines, units and customers per daily batch."""
    return profiling.daily_batch_volume(_docs(spark, data_dir))


# --- unnesting and column steps --------------------------------------------

def flatten_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer object as underscore-named columns, beside the order fields."""
    return unnest.flatten_customers(_docs(spark, data_dir))


def explode_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order line."""
    return unnest.explode_products(_docs(spark, data_dir))


def explode_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per review of each order line."""
    return unnest.explode_reviews(_docs(spark, data_dir))


def strip_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw tags with their Unicode-stripped form."""
    return unnest.strip_tags(_docs(spark, data_dir))


def capitalize_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw genders, capitalized, with domain membership."""
    return unnest.capitalize_gender(_docs(spark, data_dir))


def review_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct review date texts with the calendar date written in them."""
    return unnest.review_dates(_docs(spark, data_dir))


# --- staged text extract ----------------------------------------------------

def _stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flat_stage")


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed numeric, id and date columns of the text extract."""
    return stage.coerce_types(_stage(spark, data_dir))


def parse_tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed tag lists of the text extract; malformed text fails the job."""
    return stage.parse_tag_lists(_stage(spark, data_dir))


def skip_bad_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed tag lists of the text extract, skipping malformed text."""
    return stage.skip_bad_tags(_stage(spark, data_dir))


def fact_sales_from_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact built from the text extract."""
    return stage.fact_sales_from_stage(_stage(spark, data_dir))


# --- checks -----------------------------------------------------------------

def _staged(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    # Numbered tables are already materialized by their key assignment; the
    # rest are cheap to rebuild, so a read-only check stages nothing more.
    return warehouse.build_warehouse(_docs(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose required column was received as null."""
    return checks.check_rows(_staged(spark, data_dir), ["not_null"])


def check_rating_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews rated outside 0..5 after rounding."""
    docs = _docs(spark, data_dir)
    return checks.check_rows({"dim_product_review": warehouse.build_dim_product_review(docs)},
                             ["rating_range"])


def check_gender_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demographics whose capitalized gender is neither Male nor Female."""
    demo = warehouse.build_dim_customer_demo(warehouse.first_customer_docs(_docs(spark, data_dir)))
    return checks.check_rows({"dim_customer_demo": demo}, ["gender_domain"])


def check_value_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values that do not fit their declared column."""
    return checks.check_rows(_staged(spark, data_dir), ["value_fits"])


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose non-null foreign key has no parent row."""
    return checks.check_foreign_keys(warehouse.build_keys(_docs(spark, data_dir)))


# --- loads ------------------------------------------------------------------

def load_warehouse(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load all documents all or nothing; returns the violations (none means written)."""
    target = warehouse_dir or scratch_path(spark, "warehouse")
    return load.load_warehouse(_docs(spark, data_dir), target)


def load_warehouse_quarantine(spark: SparkSession, data_dir: str,
                              warehouse_dir: str | None = None) -> DataFrame:
    """Load valid rows and quarantine violating rows with their dependents."""
    target = warehouse_dir or scratch_path(spark, "warehouse")
    return load.load_warehouse_quarantine(_docs(spark, data_dir), target)


def continue_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored categories plus new ones keyed after the stored maximum."""
    return increments.continue_categories(read_table(spark, data_dir, "wh_category"), _docs(spark, data_dir))


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored products plus incoming products whose id is not stored."""
    return increments.insert_if_absent(read_table(spark, data_dir, "wh_product"),
                                       read_table(spark, data_dir, "wh_category"),
                                       _docs(spark, data_dir))


def stored_snapshot(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The stored warehouse tables delivered with the landing tables."""
    return {"dim_category": read_table(spark, data_dir, "wh_category"),
            "dim_tag": read_table(spark, data_dir, "wh_tag"),
            "dim_product": read_table(spark, data_dir, "wh_product")}


def reload_warehouse(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load all documents into a warehouse already holding the stored snapshot.

    Without ``warehouse_dir`` a new warehouse is seeded with the snapshot
    first; with one, the warehouse is taken as it stands.
    """
    target = warehouse_dir
    if target is None:
        target = scratch_path(spark, "warehouse")
        load.seed_warehouse(stored_snapshot(spark, data_dir), target)
    return load.reload_warehouse(_docs(spark, data_dir), target)


def load_daily_batches(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the documents one daily batch after another, resumable."""
    target = warehouse_dir
    if target is None:
        target = scratch_path(spark, "warehouse")
        load.seed_warehouse(stored_snapshot(spark, data_dir), target)
    return load.load_daily_batches(_docs(spark, data_dir), target)


def load_audit(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Rows offered, inserted, skipped as already stored and quarantined, per daily load and table."""
    return load_daily_batches(spark, data_dir, warehouse_dir)


def compact_warehouse(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Merge the many small files of daily loads into few; without a warehouse, of one loaded here batch by batch."""
    if warehouse_dir is None:
        warehouse_dir = scratch_path(spark, "warehouse")
        load.seed_warehouse(stored_snapshot(spark, data_dir), warehouse_dir)
        load.load_daily_batches(_docs(spark, data_dir), warehouse_dir)
    return load.compact_warehouse(spark, warehouse_dir)


# --- sources and sinks ------------------------------------------------------

def scan_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every JSON line of the landing feed, marked corrupt or summarized."""
    return json_feed.scan_json(read_table(spark, data_dir, "order_feed"))


def ingest_order_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the landing feed, skip repeats, quarantine unreadable lines and write typed documents.

    Returns a summary of the written documents.
    """
    target = out_dir or scratch_path(spark, "ingest")
    docs, quarantine = json_feed.ingest_feed(read_table(spark, data_dir, "order_feed"))
    docs.write.mode("append").parquet(f"{target}/documents")
    quarantine.write.mode("append").parquet(f"{target}/quarantine")
    return json_feed.ingest_summary(spark.read.parquet(f"{target}/documents"))


def sink_csv(spark: SparkSession, data_dir: str, path: str | None = None,
             mode: str = "errorifexists") -> DataFrame:
    """Write the customer table as CSV and read it back with its own schema.

    Without ``path`` the folder is a new one under the checkpoint folder; the
    job writes it, then overwrites it with the rows it read back (the folder
    is its own, made in this run) and returns the second read, so the result
    also shows that a rewrite of read-back rows changes nothing.
    """
    schema = SPECS["dim_customer"].struct_type()
    customers = dim_customer(spark, data_dir)
    if path is not None:
        csv.write_csv(customers, path, mode)
        return csv.read_csv(spark, path, schema)
    target = scratch_path(spark, "dim_customer-csv")
    csv.write_csv(customers, target)
    first = csv.read_csv(spark, target, schema).checkpoint(eager=True)
    csv.write_csv(first, target, "overwrite")
    return csv.read_csv(spark, target, schema)


def sink_jdbc(spark: SparkSession, data_dir: str, url: str, properties: dict[str, str]) -> DataFrame:
    """Append the product table to the JDBC table ``dim_product``, skipping stored keys."""
    return jdbc.append_new_rows(dim_product(spark, data_dir), url, "dim_product",
                                ["product_id"], properties)


def create_tables(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Create absent warehouse tables; without a folder, start from the stored snapshot."""
    target = warehouse_dir
    if target is None:
        target = scratch_path(spark, "warehouse")
        load.seed_warehouse(stored_snapshot(spark, data_dir), target)
    return load.create_tables(spark, target)


# --- estimates, identities and models --------------------------------------

def _sales_model(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    docs = _docs(spark, data_dir)
    cats = warehouse.build_dim_category(docs)
    return _sales(docs), warehouse.build_dim_product(docs, cats), cats


def approx_distinct_customers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per product category."""
    return estimates.approx_distinct_customers_by_category(*_sales_model(spark, data_dir))


def approx_net_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of net amount per sale per category."""
    return estimates.approx_net_quantiles_by_category(*_sales_model(spark, data_dir))


def approx_top_products_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products taking at least one percent of all units sold."""
    return estimates.approx_top_products_by_units(_sales(_docs(spark, data_dir)))


def merge_customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids grouped transitively by shared e-mail address."""
    return identities.merge_identities(_docs(spark, data_dir))


def predict_review_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review with its received and its predicted rating."""
    rows = warehouse.build_dim_product_review(_docs(spark, data_dir))
    # A product without reviews has a row too, with nothing but its ids.
    said = F.array_compact(F.array(*(F.col(c).cast("string") for c in (
        "_src_review_rating", "review_comment", "_src_review_date", "reviewer_name", "reviewer_email"))))
    return ratings.predict_review_rating(rows.where(F.size(said) > 0))


# --- single build steps -----------------------------------------------------

def explode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tag of every order line."""
    return steps.explode_tags(_docs(spark, data_dir))


def flatten_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat extract: one row per order line x review with the declared flat columns."""
    return steps.flatten_orders(_docs(spark, data_dir))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat columns the warehouse uses."""
    return steps.project_columns(steps.flatten_orders(_docs(spark, data_dir)))


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text extract laid out exactly as the flat extract's columns (missing ones null)."""
    layout = tuple((name, "string") for name, _ in steps.FLAT_COLUMNS)
    return steps.conform_columns(_stage(spark, data_dir), layout)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text extract with warehouse column names."""
    return steps.rename_columns(_stage(spark, data_dir))


def copy_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer keys reused as demographics and address keys."""
    return steps.copy_key(warehouse.first_customer_docs(_docs(spark, data_dir)))


def drop_null_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rows whose tag-list text is present."""
    return steps.drop_null_tags(_stage(spark, data_dir))


def lookup_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with its category key."""
    docs = _docs(spark, data_dir)
    return steps.lookup_category(docs, warehouse.build_dim_category(docs))


def lookup_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stripped line tag with its tag key."""
    docs = _docs(spark, data_dir)
    return steps.lookup_tag(docs, warehouse.build_dim_tag(docs))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw sale tuples with their first position."""
    return steps.distinct_rows(_docs(spark, data_dir))


def distinct_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The set of stripped tags."""
    return steps.distinct_tags(_docs(spark, data_dir))


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids keyed 1..N by first appearance."""
    return steps.surrogate_keys(_docs(spark, data_dir))


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product id with its first line's raw attributes."""
    return steps.first_per_key(_docs(spark, data_dir))


def unique_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category names unique ignoring case and accents."""
    return steps.unique_names(_docs(spark, data_dir))
