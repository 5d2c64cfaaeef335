"""Unnesting jobs: the flat views of order documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import capitalize_first, iso_date_text, strip_unicode_space
from ordermart.operators.nested import explode_line_fields, explode_line_reviews, leaf_columns, sized

_ORDER_FIELDS = {"id": "order_id", "total": "order_total", "discountedTotal": "order_discountedTotal",
                 "totalProducts": "order_totalProducts", "totalQuantity": "order_totalQuantity"}


def flatten_customers(docs: DataFrame) -> DataFrame:
    """The customer object as ``customer_*`` columns at any depth, next to the order fields.

    The products array is left out; every value is copied unchanged.
    """
    customer_type = docs.schema["customer"].dataType
    leaves = leaf_columns(customer_type, "customer", "customer_")
    return docs.select(F.col("id").alias("order_id"), *leaves,
                       *[F.col(src).alias(dst) for src, dst in _ORDER_FIELDS.items() if src != "id"],
                       "batch_date", "received_at")


def explode_products(docs: DataFrame) -> DataFrame:
    """One row per order line; an order without lines keeps one row with null line columns."""
    fields = {f: f for f in ("id", "title", "category", "price", "quantity", "total", "discountedTotal",
                             "tags", "reviews")}
    lines = explode_line_fields(docs, fields, ["id", "customer", "batch_date", "received_at"], outer=True)
    return lines.select(
        F.col("id").alias("order_id"), F.col("line_pos").cast("int").alias("line_pos"),
        F.col("line.id").alias("product_id"), F.col("line.title").alias("product_title"),
        F.col("line.category").alias("product_category"), F.col("line.price").alias("product_price"),
        F.col("line.quantity").alias("product_quantity"), F.col("line.total").alias("product_total"),
        F.col("line.discountedTotal").alias("product_discountedTotal"),
        sized(F.col("line.tags")).alias("n_tags"), sized(F.col("line.reviews")).alias("n_reviews"),
        F.col("customer.id").alias("customer_id"), "batch_date", "received_at")


def explode_reviews(docs: DataFrame) -> DataFrame:
    """One row per review of each line; lines without reviews keep one row of nulls."""
    lines = explode_line_fields(docs, {"id": "id", "reviews": "reviews"}, ["id", "customer", "batch_date"],
                                outer=True)
    reviews = explode_line_reviews(lines)
    return reviews.select(
        F.col("id").alias("order_id"), F.col("line_pos").cast("int").alias("line_pos"),
        F.col("review_pos").cast("int").alias("review_pos"),
        F.col("line.id").alias("product_id"),
        F.col("review.rating").alias("review_rating"), F.col("review.comment").alias("review_comment"),
        F.col("review.date").alias("review_date"), F.col("review.reviewerName").alias("reviewer_name"),
        F.col("review.reviewerEmail").alias("reviewer_email"),
        F.col("customer.id").alias("customer_id"), "batch_date")


def strip_tags(docs: DataFrame) -> DataFrame:
    """Every distinct raw tag text (nulls left out) with its Unicode-stripped form."""
    raw = (docs.select(F.explode(F.col("products.tags")).alias("tags"))
           .select(F.explode("tags").alias("raw_tag"))
           .where(F.col("raw_tag").isNotNull())
           .distinct())
    return raw.select("raw_tag", strip_unicode_space(F.col("raw_tag")).alias("tag"))


def capitalize_gender(docs: DataFrame) -> DataFrame:
    """Every distinct raw gender (null included), capitalized, and whether it is allowed."""
    raw = docs.select(F.col("customer.gender").alias("raw_gender")).distinct()
    gender = capitalize_first(F.col("raw_gender"))
    return raw.select("raw_gender", gender.alias("gender"),
                      F.when(gender.isNotNull(), gender.isin("Male", "Female")).alias("allowed"))


def review_dates(docs: DataFrame) -> DataFrame:
    """Every distinct non-null review date text with the date written in it."""
    texts = (docs.select(F.explode(F.col("products.reviews")).alias("reviews"))
             .select(F.explode("reviews").alias("r"))
             .select(F.col("r.date").alias("date_text"))
             .where(F.col("date_text").isNotNull())
             .distinct())
    d = iso_date_text(F.col("date_text"))
    return texts.select("date_text", d.alias("review_date"), d.isNotNull().alias("valid"))
