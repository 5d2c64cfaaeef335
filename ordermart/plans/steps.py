"""Single steps of the warehouse build, runnable on their own.

The builders compose these steps; exposing them lets a data team inspect
each intermediate result (the flat extract, lookups, de-duplicated rows,
numbered keys) on the full tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.functions import fold_key, strip_unicode_space, unfold
from ordermart.operators.keys import first_appearance, number_rows
from ordermart.operators.nested import doc_position, explode_line_fields
from ordermart.plans import warehouse
from ordermart.schema import spark_type

# The flat extract of an order document: one row per order line x review, in
# this column order.  Names follow the document paths joined by underscores:
# order_<x> is the top-level <x>, product_review_<x> a field of a line's
# review, product_<x> a field of a line, customer_<x> a field of the customer.
FLAT_COLUMNS: tuple[tuple[str, str], ...] = (
    ("order_id", "bigint"), ("product_id", "bigint"), ("product_title", "string"),
    ("product_description", "string"), ("product_category", "string"), ("product_price", "double"),
    ("product_rating", "double"), ("product_stock", "int"), ("product_tags", "array<string>"),
    ("product_brand", "string"), ("product_sku", "string"), ("product_weight", "double"),
    ("product_dimensions_width", "double"), ("product_dimensions_height", "double"),
    ("product_dimensions_depth", "double"), ("product_warrantyInformation", "string"),
    ("product_shippingInformation", "string"), ("product_availabilityStatus", "string"),
    ("product_review_rating", "double"), ("product_review_comment", "string"),
    ("product_review_date", "string"), ("product_review_reviewerName", "string"),
    ("product_review_reviewerEmail", "string"), ("product_returnPolicy", "string"),
    ("product_minimumOrderQuantity", "int"), ("product_meta_createdAt", "string"),
    ("product_meta_updatedAt", "string"), ("product_meta_barcode", "string"),
    ("product_meta_qrCode", "string"), ("product_images", "array<string>"),
    ("product_thumbnail", "string"), ("product_quantity", "int"), ("product_total", "double"),
    ("product_discountedTotal", "double"), ("order_total", "double"),
    ("order_discountedTotal", "double"), ("order_totalProducts", "int"),
    ("order_totalQuantity", "int"), ("customer_id", "bigint"), ("customer_firstName", "string"),
    ("customer_lastName", "string"), ("customer_maidenName", "string"), ("customer_age", "int"),
    ("customer_gender", "string"), ("customer_email", "string"), ("customer_phone", "string"),
    ("customer_username", "string"), ("customer_password", "string"),
    ("customer_birthDate", "string"), ("customer_image", "string"),
    ("customer_bloodGroup", "string"), ("customer_height", "double"), ("customer_weight", "double"),
    ("customer_eyeColor", "string"), ("customer_hair_color", "string"),
    ("customer_hair_type", "string"), ("customer_ip", "string"),
    ("customer_address_address", "string"), ("customer_address_city", "string"),
    ("customer_address_state", "string"), ("customer_address_stateCode", "string"),
    ("customer_address_postalCode", "string"), ("customer_address_coordinates_lat", "double"),
    ("customer_address_coordinates_lng", "double"), ("customer_address_country", "string"),
    ("customer_macAddress", "string"), ("customer_university", "string"),
    ("customer_bank_cardExpire", "string"), ("customer_bank_cardNumber", "string"),
    ("customer_bank_cardType", "string"), ("customer_bank_currency", "string"),
    ("customer_bank_iban", "string"), ("customer_company_department", "string"),
    ("customer_company_name", "string"), ("customer_company_title", "string"),
    ("customer_company_address_address", "string"), ("customer_company_address_city", "string"),
    ("customer_company_address_state", "string"), ("customer_company_address_stateCode", "string"),
    ("customer_company_address_postalCode", "string"),
    ("customer_company_address_coordinates_lat", "double"),
    ("customer_company_address_coordinates_lng", "double"),
    ("customer_company_address_country", "string"), ("customer_ein", "string"),
    ("customer_ssn", "string"), ("customer_userAgent", "string"), ("customer_crypto_coin", "string"),
    ("customer_crypto_wallet", "string"), ("customer_crypto_network", "string"),
    ("customer_role", "string"),
)

# The flat columns the warehouse builders use.
USED_FLAT_COLUMNS = (
    "order_id", "product_id", "product_title", "product_description", "product_category",
    "product_price", "product_rating", "product_stock", "product_tags", "product_sku",
    "product_weight", "product_dimensions_width", "product_dimensions_height",
    "product_dimensions_depth", "product_review_rating", "product_review_comment",
    "product_review_date", "product_review_reviewerName", "product_review_reviewerEmail",
    "product_quantity", "product_total", "product_discountedTotal", "customer_id",
    "customer_firstName", "customer_lastName", "customer_gender", "customer_email",
    "customer_birthDate", "customer_address_address", "customer_address_city",
    "customer_address_state", "customer_address_postalCode", "customer_address_coordinates_lat",
    "customer_address_coordinates_lng", "customer_address_country", "customer_company_title",
)


def _resolve(dtype: T.DataType, parts: list[str]) -> list[str] | None:
    """Field path for underscore-joined ``parts`` inside a struct type, if it exists."""
    if not isinstance(dtype, T.StructType):
        return None
    names = {f.name: f.dataType for f in dtype.fields}
    for i in range(len(parts), 0, -1):
        name = "_".join(parts[:i])
        if name in names:
            if i == len(parts):
                return [name]
            rest = _resolve(names[name], parts[i:])
            if rest is not None:
                return [name, *rest]
    return None


def conform_columns(df: DataFrame, columns: tuple[tuple[str, str], ...]) -> DataFrame:
    """Exactly ``columns``, in order and typed: missing ones become typed nulls, extra ones go."""
    present = set(df.columns)
    return df.select(*[
        (F.col(n).cast(t) if n in present else F.lit(None).cast(spark_type_any(t))).alias(n)
        for n, t in columns])


def spark_type_any(name: str) -> T.DataType:
    if name == "array<string>":
        return T.ArrayType(T.StringType())
    if name == "double":
        return T.DoubleType()
    return spark_type(name)


def flatten_orders(docs: DataFrame) -> DataFrame:
    """The flat extract: one row per order line x review with the declared flat columns.

    Documents without lines keep one row, as do lines without reviews.  Every
    flat column that the document schema carries is filled from its path; the
    others are typed nulls.
    """
    lines = docs.select("*", F.posexplode_outer("products").alias("line_pos", "line"))
    rows = lines.select("*", F.posexplode_outer("line.reviews").alias("review_pos", "review"))
    roots = {"order": ("", docs.schema), "product_review": ("review", rows.schema["review"].dataType),
             "product": ("line", rows.schema["line"].dataType), "customer": ("customer", docs.schema["customer"].dataType)}
    cols = []
    for name, type_name in FLAT_COLUMNS:
        target = spark_type_any(type_name)
        expr = None
        for prefix in ("product_review", "product", "order", "customer"):
            if name.startswith(prefix + "_"):
                base, dtype = roots[prefix]
                path = _resolve(dtype, name[len(prefix) + 1:].split("_"))
                if path is not None:
                    expr = F.col(".".join([base, *path]) if base else ".".join(path))
                break
        cols.append((expr.cast(target) if expr is not None else F.lit(None).cast(target)).alias(name))
    return rows.select(*cols)


def project_columns(flat: DataFrame) -> DataFrame:
    """Only the flat columns the warehouse uses, in their flat order."""
    return flat.select(*USED_FLAT_COLUMNS)


_STAGE_RENAMES = {
    "product_review_rating": "review_rating", "product_review_comment": "review_comment",
    "product_review_date": "review_date", "product_review_reviewerName": "reviewer_name",
    "product_review_reviewerEmail": "reviewer_email", "customer_firstName": "first_name",
    "customer_lastName": "last_name", "customer_email": "email",
    "customer_address_address": "address_line", "customer_address_city": "city",
    "customer_address_state": "state", "customer_address_postalCode": "postal_code",
    "customer_address_country": "country", "customer_company_title": "customer_job",
    "product_quantity": "quantity",
}


def rename_columns(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename columns by mapping; names not present are ignored."""
    mapping = _STAGE_RENAMES if mapping is None else mapping
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def drop_null_tags(stage: DataFrame) -> DataFrame:
    """Rows of the extract whose tag-list text is present."""
    return stage.where(F.col("product_tags").isNotNull()).select("row_no", "product_id", "product_tags")


def explode_tags(docs: DataFrame) -> DataFrame:
    """One row per tag of every line, with its position; empty or null lists give no row."""
    lines = explode_line_fields(docs, {"id": "id", "tags": "tags"}, ["id"])
    return lines.select(F.col("id").alias("order_id"), F.col("line_pos").cast("int").alias("line_pos"),
                        F.col("line.id").alias("product_id"),
                        F.posexplode("line.tags").alias("tag_pos", "tag")) \
        .select("order_id", "line_pos", F.col("tag_pos").cast("int").alias("tag_pos"), "product_id", "tag")


def distinct_tags(docs: DataFrame) -> DataFrame:
    """The set of stripped, non-blank tags over all lines (exact text)."""
    tags = explode_tags(docs).select(strip_unicode_space(F.col("tag")).alias("tag"))
    return tags.where(F.col("tag").isNotNull() & (F.length("tag") > 0)).distinct()


def copy_key(first_customers: DataFrame) -> DataFrame:
    """Customer keys reused as the keys of the one-to-one sub-dimensions."""
    return first_customers.select("customer_id", F.col("customer_id").alias("demographics_id"),
                                  F.col("customer_id").alias("address_id"))


def lookup_category(docs: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Every order line with the key of its category (matched ignoring case and accents)."""
    lines = explode_line_fields(docs, {"id": "id", "category": "category"}, ["id"]).select(
        F.col("id").alias("order_id"), F.col("line_pos").cast("int").alias("line_pos"),
        F.col("line.id").alias("product_id"), F.col("line.category").alias("category"))
    return warehouse.lookup_category(lines, "category", dim_category)


def lookup_tag(docs: DataFrame, dim_tag: DataFrame) -> DataFrame:
    """Every stripped line tag with the key of its tag (matched ignoring case and accents)."""
    tags = explode_tags(docs).select("order_id", "line_pos", "tag_pos", "product_id",
                                     strip_unicode_space(F.col("tag")).alias("tag"))
    tags = tags.where(F.col("tag").isNotNull() & (F.length("tag") > 0))
    keys = dim_tag.select("tag_id", fold_key(F.col("tag_name")).alias("_tk"))
    return tags.join(keys, fold_key(F.col("tag")) == F.col("_tk"), "left").drop("_tk")


def distinct_rows(docs: DataFrame) -> DataFrame:
    """Distinct raw sale tuples (nulls equal) with the position where each first appears."""
    c = warehouse.sale_candidates(docs)
    return c.select(F.col("order_key").alias("order_id"), "product_id", "customer_id", "quantity",
                    "total", F.col("discounted_total").alias("discountedTotal"),
                    F.col("_first.batch_date").alias("first_batch_date"),
                    F.col("_first.received_at").alias("first_received_at"),
                    F.col("_first.line_pos").cast("int").alias("first_line_pos"))


def surrogate_keys(docs: DataFrame) -> DataFrame:
    """Order ids keyed 1..N, gapless, in order of first appearance."""
    first = first_appearance(docs.select("id", doc_position().alias("pos")), ["id"], "pos")
    keyed = number_rows(first, ["_first", "id"], "order_key")
    return keyed.select("order_key", F.col("id").alias("order_id"))


def first_per_key(docs: DataFrame) -> DataFrame:
    """One row per product id with the raw attributes of its first line."""
    return warehouse.first_product_lines(docs).drop("_first")


def unique_names(docs: DataFrame) -> DataFrame:
    """Category names unique ignoring case and accents: the first spelling and how many spellings."""
    cats = explode_line_fields(docs, {"category": "category"}, ["batch_date", "received_at", "id"]) \
        .select(doc_position("line_pos").alias("pos"), F.col("line.category").alias("name")) \
        .where(F.col("name").isNotNull())
    return (cats.groupBy(fold_key(F.col("name")).alias("_k"))
            .agg(F.min(F.struct("pos", "name")).alias("_m"), F.count_distinct("name").alias("n"))
            .select(unfold(F.col("_m.name")).alias("category_name"),
                    F.col("n").cast("bigint").alias("n_spellings")))
