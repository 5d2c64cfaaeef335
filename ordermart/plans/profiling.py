"""Profiles of the landed documents: volume, delays, replays and conflicts.

These read ``order_docs`` directly.  Totals over a document's own lines are
computed with array functions inside the row (no unnesting and no shuffle);
only the per-batch or per-id grouping shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import double_to_decimal
from ordermart.operators.keys import first_row_per_key
from ordermart.operators.nested import doc_position, explode_line_fields, sized
from ordermart.session import checkpoint_dir


def _line_quantity_sum():
    """Sum of line quantities of a document, nulls ignored, 0 when none.

    Works on the ``products.quantity`` array alone, so the scan reads only
    that nested column.
    """
    zero = F.lit(0).cast("bigint")
    return F.aggregate(F.coalesce(F.col("products.quantity"), F.array().cast("array<int>")), zero,
                       lambda acc, q: acc + F.coalesce(q.cast("bigint"), zero))


def _line_count():
    """Number of lines of a document, 0 when products is null."""
    return F.coalesce(sized(F.col("products.quantity")), F.lit(0))


def daily_batch_volume(docs: DataFrame) -> DataFrame:
    """Documents, orders, lines, units and customers per daily batch."""
    per_doc = docs.select("batch_date", "id", F.col("customer.id").alias("customer_id"),
                          _line_count().alias("n_lines"),
                          _line_quantity_sum().alias("units"))
    return per_doc.groupBy("batch_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_documents"),
        F.count_distinct("id").cast("bigint").alias("n_orders"),
        F.sum("n_lines").cast("bigint").alias("n_lines"),
        F.sum("units").cast("bigint").alias("units"),
        F.count_distinct("customer_id").cast("bigint").alias("n_customers"))


def late_arrivals_by_batch(docs: DataFrame) -> DataFrame:
    """Documents, late documents (2 or more days before the batch) and the longest delay per batch.

    The arrival date is the UTC calendar date of ``received_at``, a wall-clock
    UTC timestamp.
    """
    delay = F.datediff(F.col("batch_date"), F.to_date(F.col("received_at")))
    return (docs.select("batch_date", delay.alias("delay_days"))
            .groupBy("batch_date")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_documents"),
                 F.count(F.when(F.col("delay_days") >= 2, True)).cast("bigint").alias("n_late"),
                 F.max("delay_days").cast("int").alias("max_delay_days")))


#: Bits of the bitmap that ids are looked up in: 16 MB at most, however many ids there are.
ID_BITS = 1 << 27


def likely_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose id is in ``ids``, and a few others whose id has the same hash; nothing is shuffled."""
    place = F.pmod(F.xxhash64("id"), F.lit(ID_BITS))
    bitmaps = ids.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bitmap"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bitmap", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (bit % 8).cast("int")) == 1
    return docs.join(F.broadcast(bitmaps), (F.bitmap_bucket_number(place) == F.col("_bucket")) & is_set, "left_semi")


def document_replays(docs: DataFrame) -> DataFrame:
    """Order ids received more than once, with batches and whether all copies are identical.

    Copies are compared in full (nested values, nulls equal) apart from the
    batch columns.  A narrow first pass groups only ids, batch dates and two
    independent content hashes: copies whose hashes differ are not
    identical.  Only replayed ids whose hashes agree are then checked
    exactly, by comparing the smallest and largest full content of the id.
    A bitmap of those ids keeps nearly all other documents out of that
    shuffle.
    """
    checkpoint_dir(docs.sparkSession)
    content = F.struct(*[F.col(c) for c in docs.columns if c not in ("batch_date", "received_at", "id")])
    hashed = docs.select("id", "batch_date", F.xxhash64(content).alias("h1"), F.hash(content).alias("h2"))
    per_id = (hashed.groupBy("id")
              .agg(F.count(F.lit(1)).alias("n_rows"),
                   F.count_distinct("batch_date").alias("n_batches"),
                   F.min("batch_date").alias("first_batch"),
                   F.max("batch_date").alias("last_batch"),
                   ((F.min("h1") == F.max("h1")) & (F.min("h2") == F.max("h2"))).alias("same_hash"))
              .where(F.col("n_rows") > 1).checkpoint())
    candidates = per_id.where("same_hash").select("id")
    exact = (likely_among(docs, candidates).join(candidates, "id", "left_semi")
             .select("id", content.alias("content"))
             .groupBy("id")
             .agg(F.min("content").eqNullSafe(F.max("content")).alias("identical")))
    return (per_id.join(exact, "id", "left")
            .select(F.col("id").alias("order_id"),
                    F.col("n_rows").cast("bigint").alias("n_rows"),
                    F.col("n_batches").cast("bigint").alias("n_batches"),
                    "first_batch", "last_batch",
                    F.coalesce(F.col("identical"), F.lit(False)).alias("identical")))


def order_total_reconciliation(docs: DataFrame) -> DataFrame:
    """Orders whose declared total, quantity or line count disagree with their own lines.

    Each order id is judged on its first document.  Line totals are rounded
    to cents (half away from zero) before summing, as the declared total is.
    """
    # Summed in a wider type; a total that does not fit its column becomes null.
    wide = "decimal(30,2)"
    lines_total = F.aggregate(
        F.coalesce(F.col("products.total"), F.array().cast("array<double>")), F.lit(0).cast(wide),
        lambda acc, t: (acc + F.coalesce(double_to_decimal(t, 12, 2), F.lit(0))).cast(wide)).try_cast("decimal(12,2)")
    per_doc = docs.select(
        "id", doc_position().alias("pos"),
        double_to_decimal(F.col("total"), 12, 2).alias("declared_total"),
        lines_total.alias("lines_total"),
        F.col("totalQuantity").alias("declared_quantity"),
        _line_quantity_sum().alias("lines_quantity"),
        F.col("totalProducts").alias("declared_products"),
        _line_count().alias("n_lines"))
    values = ["declared_total", "lines_total", "declared_quantity", "lines_quantity",
              "declared_products", "n_lines"]
    first = first_row_per_key(per_doc, ["id"], "pos", values)
    differs = (~F.col("declared_total").eqNullSafe(F.col("lines_total"))
               | ~F.col("declared_quantity").cast("bigint").eqNullSafe(F.col("lines_quantity"))
               | ~F.col("declared_products").eqNullSafe(F.col("n_lines")))
    return first.where(differs).select(
        F.col("id").alias("order_id"), "declared_total", "lines_total",
        F.col("declared_quantity").cast("int").alias("declared_quantity"),
        F.col("lines_quantity").cast("bigint").alias("lines_quantity"),
        F.col("declared_products").cast("int").alias("declared_products"),
        F.col("n_lines").cast("int").alias("n_lines"))


_VERSION_FIELDS = ("title", "description", "category", "price", "rating", "stock", "sku",
                   "weight", "dimensions")


def product_attribute_conflicts(docs: DataFrame) -> DataFrame:
    """Products whose lines carry more than one version of their attributes.

    Versions are first reduced to distinct (product, version) pairs with the
    version's first position, so a hot product shuffles one row per version.
    """
    lines = explode_line_fields(docs, {"id": "id", **{f: f for f in _VERSION_FIELDS}},
                                ["batch_date", "received_at", "id"])
    versions = (lines.select(F.col("line.id").alias("product_id"),
                             doc_position("line_pos").alias("pos"),
                             F.struct(*[F.col(f"line.{f}").alias(f) for f in _VERSION_FIELDS]).alias("v"))
                .where(F.col("product_id").isNotNull())
                .groupBy("product_id", "v").agg(F.min("pos").alias("pos")))
    return (versions.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("n_versions"),
                 F.count_distinct(F.col("v.price")).alias("n_prices"),
                 F.min("v.price").alias("min_price"),
                 F.max("v.price").alias("max_price"),
                 F.min(F.struct("pos", F.col("v.price").alias("price"))).alias("_first"))
            .where(F.col("n_versions") > 1)
            .select("product_id",
                    F.col("n_versions").cast("bigint").alias("n_versions"),
                    F.col("n_prices").cast("bigint").alias("n_prices"),
                    "min_price", "max_price",
                    F.col("_first.price").alias("first_price")))


def customer_attribute_conflicts(docs: DataFrame) -> DataFrame:
    """Customers whose documents carry more than one e-mail, with the first and last seen.

    Documents are reduced to (customer, e-mail) pairs first, so the customer
    with a tenth of all documents shuffles one row per address.
    """
    pairs = (docs.select(F.col("customer.id").alias("customer_id"), F.col("customer.email").alias("email"),
                         doc_position().alias("pos"))
             .where(F.col("customer_id").isNotNull())
             .groupBy("customer_id", "email")
             .agg(F.count(F.lit(1)).alias("n"), F.min("pos").alias("lo"), F.max("pos").alias("hi")))
    has_email = F.col("email").isNotNull()
    return (pairs.groupBy("customer_id")
            .agg(F.count("email").alias("n_emails"),
                 F.sum("n").alias("n_documents"),
                 F.min(F.when(has_email, F.struct(F.col("lo").alias("p"), "email"))).alias("_first"),
                 F.max(F.when(has_email, F.struct(F.col("hi").alias("p"), "email"))).alias("_last"))
            .where(F.col("n_emails") > 1)
            .select("customer_id",
                    F.col("n_emails").cast("bigint").alias("n_emails"),
                    F.col("n_documents").cast("bigint").alias("n_documents"),
                    F.col("_first.email").alias("first_email"),
                    F.col("_last.email").alias("last_email")))
