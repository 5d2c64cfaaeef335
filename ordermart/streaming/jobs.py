"""Streaming jobs over arriving order documents and landing lines.

Each ``start_*`` function takes a streaming DataFrame, an output folder and
a checkpoint folder and starts the query; each ``read_*`` function returns
the current result from the output folder as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ordermart.functions import fold_key
from ordermart.operators.nested import doc_position, explode_line_fields
from ordermart.plans import load, reports, warehouse
from ordermart.schema import ORDER_SCHEMA
from ordermart.session import scratch_path
from ordermart.sources import json_feed
from ordermart.streaming import store

LATENESS = "15 days"

_POSITION = "pos struct<batch_date: date, received_at: timestamp_ntz, id: bigint"
#: What the sinks keep, for readers that come before the first micro-batch is finished.
DAY_ORDERS = "arrival_day date, id bigint, n_rows bigint, n_late bigint"
ORDERS = "order_id bigint, first_batch_date date, first_received_at timestamp_ntz, n_rows bigint"
DOCUMENTS = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()), *ORDER_SCHEMA.fields])
SALES = ("order_id string, product_id bigint, customer_id bigint, quantity int, sales_total decimal(10,2), "
         "discount_total decimal(10,2), _row_key string")
PRODUCTS = f"product_id bigint, {_POSITION}, line_pos: int>, category string"
SPELLINGS = f"name string, {_POSITION}, line_pos: int>"
CUSTOMERS = f"customer_id bigint, {_POSITION}>, first_name string, last_name string"
LOADS = "table_name string, stored_rows bigint, loaded_rows bigint, quarantined_rows bigint, batch_id int"


def event_time(c: str = "received_at") -> F.Column:
    """Arrival time as an event-time timestamp (wall-clock UTC values, UTC session)."""
    return F.col(c).cast("timestamp")


def _start(df: DataFrame, handler, checkpoint_dir: str, trigger_once: bool = False,
           output_mode: str = "update") -> StreamingQuery:
    writer = (df.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint_dir))
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# --- arrivals per day --------------------------------------------------------

def start_arrivals_by_day(docs: DataFrame, out_dir: str, checkpoint_dir: str,
                          trigger_once: bool = False) -> StreamingQuery:
    """Count arrivals per UTC day in event-time windows, allowing 15 days of lateness.

    State holds one row per (day, order id); windows older than the
    watermark are dropped from state.  Each micro-batch appends the changed
    (day, id) rows with their full current counts; readers keep the latest.
    """
    late = (F.datediff(F.col("batch_date"), F.to_date(F.col("received_at"))) >= 2).cast("int")
    per_day_id = (docs.withColumn("_t", event_time())
                  .withWatermark("_t", LATENESS)
                  .groupBy(F.window("_t", "1 day").alias("w"), "id")
                  .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(late).alias("n_late")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if store.is_committed(spark, out_dir, batch_id):
            return
        attempt = store.new_attempt()
        rows = batch.select(F.to_date(F.col("w.start")).alias("arrival_day"), "id", "n_rows", "n_late")
        store.write_batch(rows, out_dir, "day_orders", batch_id, attempt)
        store.commit(spark, out_dir, batch_id, attempt)

    return _start(per_day_id, handle, checkpoint_dir, trigger_once)


def read_arrivals_by_day(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = store.read_latest(spark, out_dir, "day_orders", ["arrival_day", "id"], DAY_ORDERS)
    return rows.groupBy("arrival_day").agg(
        F.sum("n_rows").cast("bigint").alias("n_documents"),
        F.count("id").cast("bigint").alias("n_orders"),
        F.sum("n_late").cast("bigint").alias("n_late"))


# --- document de-duplication -------------------------------------------------

def start_dedup_documents(docs: DataFrame, out_dir: str, checkpoint_dir: str,
                          trigger_once: bool = False) -> StreamingQuery:
    """Keep one row per order id: earliest batch, earliest arrival and copies seen.

    Each micro-batch appends what it saw of its own order ids and readers merge it,
    so the query holds no state and forgets no order, however late a copy comes.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if store.is_committed(spark, out_dir, batch_id):
            return
        attempt = store.new_attempt()
        seen = batch.groupBy(F.col("id").alias("order_id")).agg(
            F.min("batch_date").alias("first_batch_date"), F.min("received_at").alias("first_received_at"),
            F.count(F.lit(1)).alias("n_rows"))
        store.write_batch(seen, out_dir, "orders", batch_id, attempt)
        store.commit(spark, out_dir, batch_id, attempt)

    return _start(docs, handle, checkpoint_dir, trigger_once, output_mode="append")


def read_dedup_documents(spark: SparkSession, out_dir: str) -> DataFrame:
    return store.read_batches(spark, out_dir, "orders", schema=ORDERS).groupBy("order_id").agg(
        F.min("first_batch_date").alias("first_batch_date"), F.min("first_received_at").alias("first_received_at"),
        F.sum("n_rows").cast("bigint").alias("n_rows"))


# --- landing feed ingest -----------------------------------------------------

def start_ingest_feed(lines: DataFrame, out_dir: str, checkpoint_dir: str,
                      trigger_once: bool = False) -> StreamingQuery:
    """Ingest landing lines (file_name, line_no, body) exactly once.

    Repeats are also found where a landing file is split over micro-batches: the
    digests of its lines are kept.  Documents and quarantined lines of a batch go
    to that batch's folders; the batch commits last.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if store.is_committed(spark, out_dir, batch_id):
            return
        attempt = store.new_attempt()
        docs, quarantine = json_feed.ingest_feed(batch, store.read_batches(spark, out_dir, "lines"))
        store.write_batch(json_feed.line_digests(batch), out_dir, "lines", batch_id, attempt)
        store.write_batch(docs, out_dir, "documents", batch_id, attempt)
        store.write_batch(quarantine, out_dir, "quarantine", batch_id, attempt)
        store.commit(spark, out_dir, batch_id, attempt)

    return _start(lines, handle, checkpoint_dir, trigger_once, output_mode="append")


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    docs = store.read_batches(spark, out_dir, "documents", schema=DOCUMENTS)
    return json_feed.ingest_summary(docs)


# --- sales by category ---------------------------------------------------------

def _batch_sales(batch: DataFrame) -> DataFrame:
    """The distinct sales of a micro-batch, with the digests that tell replays."""
    return warehouse.type_sales(warehouse.sale_candidates(batch)).drop("_first")


def _all_sales(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every sale once, however many micro-batches brought it."""
    return store.read_batches(spark, state_dir, "sales", schema=SALES).dropDuplicates(["_row_key"])


def start_sales_by_category(docs: DataFrame, state_dir: str, checkpoint_dir: str,
                            trigger_once: bool = False) -> StreamingQuery:
    """Keep sales per category current as documents arrive.

    State: the distinct sale tuples of each batch (replays are told on reading,
    so a batch costs the same however much came before), each
    product's first line by document position, and each raw category
    spelling's first position.  Because "first" is by document position and
    not by arrival, the result equals the batch report whatever the order or
    size of micro-batches.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if store.is_committed(spark, state_dir, batch_id):
            return
        attempt = store.new_attempt()
        store.write_batch(_batch_sales(batch), state_dir, "sales", batch_id, attempt)
        lines = explode_line_fields(batch, {"id": "id", "category": "category"},
                                    ["batch_date", "received_at", "id"])
        firsts = lines.select(F.col("line.id").alias("product_id"), doc_position("line_pos").alias("pos"),
                              F.col("line.category").alias("category"))
        # Only each key's first row of this batch is kept; readers take the
        # first over all batches.
        product_first = firsts.groupBy("product_id").agg(F.min(F.struct("pos", "category")).alias("_m")) \
            .select("product_id", "_m.pos", "_m.category")
        store.write_batch(product_first, state_dir, "products", batch_id, attempt)
        spellings = (firsts.where(F.col("category").isNotNull())
                     .groupBy(F.col("category").alias("name")).agg(F.min("pos").alias("pos")))
        store.write_batch(spellings, state_dir, "spellings", batch_id, attempt)
        store.commit(spark, state_dir, batch_id, attempt)

    return _start(docs, handle, checkpoint_dir, trigger_once, output_mode="append")


def read_sales_by_category(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current sales-by-category result from the streaming state.

    Each product's category is the one on its first line by document
    position; categories equal ignoring case and accents form one group,
    named by the spelling with the smallest position.
    """
    sales = _all_sales(spark, state_dir)
    products = store.read_first(spark, state_dir, "products", ["product_id"], "pos", ["category"], PRODUCTS)
    spellings = store.read_first(spark, state_dir, "spellings", ["name"], "pos", [], SPELLINGS)
    names = (spellings.groupBy(fold_key(F.col("name")).alias("_k"))
             .agg(F.min(F.struct("pos", "name")).alias("_m"))
             .select("_k", F.col("_m.name").alias("category_name")))
    named = (products.join(names, fold_key(F.col("category")).eqNullSafe(F.col("_k")), "left")
             .select(F.col("product_id").alias("_pid"), "category_name"))
    per_product = sales.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("units"),
        F.sum("sales_total").alias("gross"), F.sum("discount_total").alias("net"))
    return (per_product.join(named, F.col("product_id").eqNullSafe(F.col("_pid")), "left")
            .groupBy("category_name")
            .agg(F.sum("n_lines").cast("bigint").alias("n_lines"),
                 F.sum("units").cast("bigint").alias("units"),
                 F.sum("gross").cast(reports.MONEY).alias("gross"),
                 F.sum("net").cast(reports.MONEY).alias("net")))


# --- sales by customer ---------------------------------------------------------

def start_sales_by_customer(docs: DataFrame, state_dir: str, checkpoint_dir: str,
                            trigger_once: bool = False) -> StreamingQuery:
    """Keep sales per customer current as documents arrive.

    State: the distinct sale tuples of each batch, and each customer's names on
    the first document by position.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if store.is_committed(spark, state_dir, batch_id):
            return
        attempt = store.new_attempt()
        store.write_batch(_batch_sales(batch), state_dir, "sales", batch_id, attempt)
        names = warehouse.first_customer_docs(batch).select("customer_id", F.col("_first").alias("pos"), "first_name", "last_name")
        store.write_batch(names, state_dir, "customers", batch_id, attempt)
        store.commit(spark, state_dir, batch_id, attempt)

    return _start(docs, handle, checkpoint_dir, trigger_once, output_mode="append")


def read_sales_by_customer(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current sales-by-customer result from the streaming state."""
    customers = store.read_first(spark, state_dir, "customers", ["customer_id"], "pos", ["first_name", "last_name"], CUSTOMERS)
    return reports.sales_by_customer(_all_sales(spark, state_dir), customers)


# --- continuous warehouse load ---------------------------------------------------

def start_load_orders(docs: DataFrame, warehouse_dir: str, checkpoint_dir: str,
                      trigger_once: bool = False) -> StreamingQuery:
    """Load each micro-batch into the warehouse: new rows only, continued keys.

    Every load inserts only absent rows, so a re-run batch adds nothing
    twice; the commit marker records finished batches.

    A load reads its documents once for each table. Spark reads a micro-batch whole each
    time, so it is written first; the load then reads only the fields that a table needs.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if store.is_committed(spark, f"{warehouse_dir}/_stream", batch_id):
            return
        attempt = store.new_attempt()
        arrived = scratch_path(spark, "arrived")
        batch.write.parquet(arrived)
        counts = load.reload_warehouse(spark.read.schema(batch.schema).parquet(arrived), warehouse_dir)
        store.write_batch(counts, f"{warehouse_dir}/_stream", "loads", batch_id, attempt)
        store.commit(spark, f"{warehouse_dir}/_stream", batch_id, attempt)

    return _start(docs, handle, checkpoint_dir, trigger_once, output_mode="append")


def read_load_progress(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Per committed micro-batch and table: stored, loaded and quarantined rows."""
    return store.read_batches(spark, f"{warehouse_dir}/_stream", "loads", keep_batch_id=True, schema=LOADS)
