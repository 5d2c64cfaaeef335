"""Build the nine warehouse tables from order documents.

Every builder takes the landed documents and returns a *staged* table: the
declared columns plus, for each column typed from a received value, the raw
value as ``_src_<column>``.  The integrity checks read the raw values to tell
"arrived null" from "lost in typing"; ``public`` drops them before writing.

Document order is (batch_date, received_at, id), then line, review or tag
position.  "First appearance" is the smallest such position, taken with a
map-side-combining aggregation so that hot keys (a customer with a tenth of
all documents, products with a third of all lines) are reduced before the
shuffle.  Keys numbered 1..N use ``number_rows``.

Builders can also work per load run: with ``by``, the names of columns of the
documents, they give what the documents of each run alone would.

Rows for documents without lines are kept by the unnesting steps but skipped
by the line-based builders; customers come from every document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions import (
    birth_date,
    capitalize_first,
    double_to_decimal,
    fold_key,
    iso_date_text,
    strip_unicode_space,
    unfold,
)
from ordermart.operators.keys import first_appearance, first_row_per_key, number_rows
from ordermart.operators.nested import doc_position, explode_line_fields
from ordermart.schema import SPECS, TableSpec


def tie_break(columns) -> Column:
    """A 64-bit hash of a tuple: orders rows that share a first position.

    Keeps the range partitioner's sampled keys small (review comments can be
    tens of kilobytes) while still ordering such rows deterministically.
    """
    return F.xxhash64(*[F.col(c) for c in columns])


def public(table: DataFrame, spec: TableSpec) -> DataFrame:
    """Only the declared columns, cast to their declared types."""
    return table.select(*[F.col(c.name).cast(c.type).alias(c.name) for c in spec.columns])


def _lines(docs: DataFrame, fields: dict[str, str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Order lines of documents that have any, with their document position and
    only the named line fields (``path -> name``), so scans stay narrow."""
    return explode_line_fields(docs, fields, ["batch_date", "received_at", "id", *keep])


def _clean_tag() -> Column:
    """The stripped text of ``raw_tag``, null if it is blank.

    Stripping and comparing without regard to case and accents cost far more than comparing
    texts as they are, so rows are reduced to distinct raw tags first. Blank tags are dropped after
    that, since Spark would move an earlier filter, and the stripping with it, to every line.
    """
    tag = strip_unicode_space(F.col("raw_tag"))
    return F.when(F.length(tag) > 0, tag)


def _product_tags(docs: DataFrame, by: tuple[str, ...] = (), keep: tuple[str, ...] = ()) -> DataFrame:
    """Every tag as received with its product id."""
    return _lines(docs, {"id": "id", "tags": "tags"}, by).select(
        *by, *keep, F.col("line.id").alias("product_id"), F.explode("line.tags").alias("raw_tag"))


def received_categories(docs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct category names as received, as ``name`` with the first position ``pos``."""
    cats = _lines(docs, {"category": "category"}, by).select(
        *by, doc_position("line_pos").alias("pos"), F.col("line.category").alias("name"))
    return first_appearance(cats, [*by, "name"], "pos", "pos")


def category_spellings(docs: DataFrame, by: tuple[str, ...] = (), received: DataFrame | None = None) -> DataFrame:
    """One ``category_name`` per category ignoring case and accents, with its first position.

    Spelled as first seen; a null category is one row with a null name. ``received`` are the
    names of ``received_categories``, if they are there already.
    """
    # Few spellings are left for the costly comparison without case and accents.
    return ((received_categories(docs, by) if received is None else received)
                .groupBy(*by, fold_key(F.col("name")).alias("_k"))
                .agg(F.min(F.struct("pos", "name")).alias("_m"))
                .select(*by, F.col("_m.pos").alias("_first"), F.col("_m.name").alias("category_name")))


def build_dim_category(docs: DataFrame, placed: bool = False) -> DataFrame:
    """Distinct categories; ``category_id`` is 1..N in order of first appearance, ``placed`` with that position as ``_first``."""
    keyed = number_rows(category_spellings(docs), ["_first", "category_name"], "category_id", type_name="int")
    return keyed.select("category_id", "category_name", *(["_first"] if placed else []))


def tag_spellings(docs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One ``tag_name`` per stripped tag ignoring case and accents, spelled as first seen."""
    tags = _lines(docs, {"tags": "tags"}, by).select(
        *by, "batch_date", "received_at", "id", "line_pos", F.posexplode("line.tags").alias("tag_pos", "raw_tag"))
    first = first_appearance(tags, [*by, "raw_tag"], doc_position("line_pos", "tag_pos"), "pos")
    cleaned = first.withColumn("tag", _clean_tag())
    return (cleaned.groupBy(*by, fold_key(F.col("tag")).alias("_k"))
                .agg(F.min(F.when(F.col("tag").isNotNull(), F.struct("pos", "tag"))).alias("_m")).where("_m IS NOT NULL")
                .select(*by, unfold(F.col("_m.tag")).alias("tag_name")))


def build_dim_tag(docs: DataFrame) -> DataFrame:
    """Distinct stripped tags, one per name ignoring case and accents.

    Spelled as first seen; ``tag_id`` is 1..N by that spelling in binary
    (UTF-8) order, so ids do not depend on input order beyond the spelling.
    """
    keyed = number_rows(tag_spellings(docs), ["tag_name"], "tag_id", type_name="int")
    return keyed.select("tag_id", "tag_name")


def lookup_category(df: DataFrame, category: str, dim_category: DataFrame) -> DataFrame:
    """Add ``category_id`` for the category name in column ``category``.

    Names match ignoring case and accents; a null name takes the id of the
    null-name row.  The category table is a small dimension: adaptive
    execution broadcasts it once its measured size allows.
    """
    cat = dim_category.select(F.col("category_id"), fold_key(F.col("category_name")).alias("_ck"))
    return (df.join(cat, fold_key(F.col(category)).eqNullSafe(F.col("_ck")), "left")
              .drop("_ck"))


_PRODUCT_FIELDS = {
    "title": "product_title", "description": "product_description", "category": "category",
    "price": "price", "rating": "rating", "stock": "product_stock", "sku": "product_sku",
    "weight": "weight", "height": "height", "width": "width", "depth": "depth",
}
_PRODUCT_PATHS = {"id": "id", "title": "title", "description": "description", "category": "category",
                  "price": "price", "rating": "rating", "stock": "stock", "sku": "sku", "weight": "weight",
                  "dimensions.height": "height", "dimensions.width": "width", "dimensions.depth": "depth"}


def first_product_lines(docs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per product id with the raw attributes of its first line."""
    lines = _lines(docs, _PRODUCT_PATHS, by).select(
        *by, F.col("line.id").alias("product_id"), doc_position("line_pos").alias("pos"),
        *[F.col(f"line.{src}").alias(dst) for src, dst in _PRODUCT_FIELDS.items()])
    return first_row_per_key(lines, [*by, "product_id"], "pos", list(_PRODUCT_FIELDS.values()))


def type_product(first: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Type raw product attributes as the warehouse stores them (staged form)."""
    dec = {"product_price": ("price", 10, 2), "product_rating": ("rating", 3, 2),
           "product_weight": ("weight", 10, 2), "product_height": ("height", 10, 2),
           "product_width": ("width", 10, 2), "product_depth": ("depth", 10, 2)}
    cols = [*map(F.col, by), F.col("product_id"), F.col("product_title"), F.col("product_description")]
    for name, (src, p, s) in dec.items():
        cols.append(double_to_decimal(F.col(src), p, s).alias(name))
    cols += [F.col("product_stock"), F.col("product_sku"), F.col("category_id")]
    cols += [F.col(src).alias(f"_src_{name}") for name, (src, _, _) in dec.items()]
    return first.select(*cols)


def build_dim_product(docs: DataFrame, dim_category: DataFrame, placed: bool = False) -> DataFrame:
    """One row per product id with the attributes of its first line and its category key, ``placed`` with that line's position as ``_first``."""
    first = first_product_lines(docs)
    return type_product(lookup_category(first, "category", dim_category), ("_first",) if placed else ())


def product_tag_names(docs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct pairs of product and tag name, as ``_k`` without regard to case and accents."""
    # Spark would merge two plain distincts into one, over every line; the count keeps them apart.
    raw = _product_tags(docs, by).groupBy(*by, "product_id", "raw_tag").agg(F.count(F.lit(1)).alias("_n")).where("_n > 0")
    return _fold_tags(raw, [*by, "product_id"])


def product_tag_days(docs: DataFrame) -> DataFrame:
    """The pairs of ``product_tag_names``, each with its first batch as ``arrived_on``."""
    days = _product_tags(docs, keep=("batch_date",)).groupBy("product_id", "raw_tag").agg(F.min("batch_date").alias("arrived_on"))
    return _fold_tags(days, ["product_id"], F.min("arrived_on").alias("arrived_on"))


def _fold_tags(raw: DataFrame, keys: list[str], *values: Column) -> DataFrame:
    """Distinct non-blank tags of each key, as ``_k`` without regard to case and accents."""
    merged = raw.withColumn("tag", _clean_tag()).groupBy(*keys, fold_key(F.col("tag")).alias("_same")).agg(F.min("tag").alias("tag"), *values)
    return merged.where("tag IS NOT NULL").withColumn("_k", fold_key(F.col("tag"))).drop("_same", "tag")


def build_bridge_product_tag(docs: DataFrame, dim_tag: DataFrame, dated: bool = False) -> DataFrame:
    """Distinct (product_id, tag_id) over every appearance of every product, ``dated`` with its first batch as ``arrived_on``.

    Pairs are reduced to distinct (product, tag name) map-side before the
    lookup, so hot products shuffle one row per tag.
    """
    pairs = product_tag_days(docs) if dated else product_tag_names(docs)
    tags = dim_tag.select("tag_id", fold_key(F.col("tag_name")).alias("_tk"))
    return (pairs.join(tags, F.col("_k") == F.col("_tk"), "inner")
                 .select("product_id", "tag_id", *(["arrived_on"] if dated else [])))


_REVIEW_TUPLE = ("product_id", "rating", "comment", "date", "reviewer_name", "reviewer_email")


def line_reviews(docs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Raw review tuples of every line with their position; a line without reviews gives (product id, five nulls)."""
    return (_lines(docs, {"id": "id", "reviews": "reviews"}, by)
               .select(*by, "batch_date", "received_at", "id", "line_pos",
                       F.col("line.id").alias("product_id"),
                       F.posexplode_outer("line.reviews").alias("review_pos", "r"))
               .select(*by, doc_position("line_pos", "review_pos").alias("pos"), "product_id",
                       F.col("r.rating").alias("rating"), F.col("r.comment").alias("comment"),
                       F.col("r.date").alias("date"), F.col("r.reviewerName").alias("reviewer_name"),
                       F.col("r.reviewerEmail").alias("reviewer_email")))


def review_candidates(docs: DataFrame, by: tuple[str, ...] = (), rows: DataFrame | None = None,
                      position: str | Column = "pos", more: tuple[Column, ...] = ()) -> DataFrame:
    """Distinct raw review tuples with their first position ``_first``, and ``more`` aggregates.

    Raw values are compared before typing, so reviews differing only in time of
    day stay two rows.  ``rows`` are those of ``line_reviews``, if the caller
    added columns to them.
    """
    return first_appearance(line_reviews(docs, by) if rows is None else rows, [*by, *_REVIEW_TUPLE], position, more=more)


def raw_digest(columns: tuple[str, ...]) -> Column:
    """A digest of values as received, which tells rows apart that typing makes equal."""
    return F.sha2(F.to_json(F.struct(*columns)), 256)


def type_reviews(df: DataFrame) -> DataFrame:
    """Typed review columns (staged form); other columns such as keys pass through."""
    keep = [c for c in df.columns if c not in _REVIEW_TUPLE]
    return df.select(
        *keep, "product_id",
        double_to_decimal(F.col("rating"), 3, 2).alias("review_rating"),
        F.col("comment").alias("review_comment"),
        iso_date_text(F.col("date")).alias("review_date"),
        "reviewer_name", "reviewer_email",
        F.col("rating").alias("_src_review_rating"),
        F.col("date").alias("_src_review_date"),
        raw_digest(_REVIEW_TUPLE).alias("_row_key"))


def build_dim_product_review(docs: DataFrame, placed: bool = False) -> DataFrame:
    """Distinct product reviews keyed 1..N by first appearance (staged form), ``placed`` with that position as ``_first``."""
    keyed = number_rows(review_candidates(docs), ["_first", tie_break(_REVIEW_TUPLE)], "review_id")
    return type_reviews(keyed if placed else keyed.drop("_first"))


_CUSTOMER_FIELDS = {
    "firstName": "first_name", "lastName": "last_name", "email": "email",
    "gender": "gender", "birthDate": "birth_text", "company.title": "job",
    "address.address": "address_line", "address.city": "city", "address.state": "state",
    "address.postalCode": "postal_code", "address.country": "country",
    "address.coordinates.lat": "lat", "address.coordinates.lng": "lng",
}


def first_customer_docs(docs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per customer id (null id included) with the fields of its first document."""
    cust = _customer_fields(docs, by)
    return first_row_per_key(cust, [*by, "customer_id"], "pos", list(_CUSTOMER_FIELDS.values()))


def customer_documents(docs: DataFrame) -> DataFrame:
    """Every document's customer with its position, names, e-mail and home address as stored."""
    return _customer_fields(docs, ()).select(
        "customer_id", "pos", "first_name", "last_name", "email", "address_line", "city", "state", "postal_code", "country",
        double_to_decimal(F.col("lat"), 10, 6).alias("coordinates_lat"),
        double_to_decimal(F.col("lng"), 10, 6).alias("coordinates_lng"))


def _customer_fields(docs: DataFrame, by: tuple[str, ...]) -> DataFrame:
    return docs.select(*by, F.col("customer.id").alias("customer_id"), doc_position().alias("pos"),
                       *[F.col(f"customer.{src}").alias(dst) for src, dst in _CUSTOMER_FIELDS.items()])


def build_dim_customer_demo(first_customers: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Birth date, capitalized gender and job title, keyed by the customer id."""
    return first_customers.select(
        *by,
        F.col("customer_id").alias("demographics_id"),
        birth_date(F.col("birth_text")).alias("customer_birthdate"),
        capitalize_first(F.col("gender")).alias("customer_gender"),
        F.col("job").alias("customer_job"),
        F.col("birth_text").alias("_src_customer_birthdate"))


def build_dim_address(first_customers: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Home address with coordinates as DECIMAL(10,6), keyed by the customer id."""
    return first_customers.select(
        *by,
        F.col("customer_id").alias("address_id"),
        "address_line", "city", "state", "postal_code", "country",
        double_to_decimal(F.col("lat"), 10, 6).alias("coordinates_lat"),
        double_to_decimal(F.col("lng"), 10, 6).alias("coordinates_lng"),
        F.col("lat").alias("_src_coordinates_lat"),
        F.col("lng").alias("_src_coordinates_lng"))


def build_dim_customer(first_customers: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Names and e-mail of the first document, with the sub-dimension keys."""
    return first_customers.select(
        *by,
        "customer_id", "first_name", "last_name", "email",
        F.col("customer_id").alias("demographics_id"),
        F.col("customer_id").alias("address_id"))


_SALE_TUPLE = ("order_key", "product_id", "customer_id", "quantity", "total", "discounted_total")


def sale_lines(docs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Raw sale tuples of every line with their position."""
    fields = {"id": "id", "quantity": "quantity", "total": "total", "discountedTotal": "discountedTotal"}
    return _lines(docs, fields, keep=("customer", *by)).select(
        *by,
        doc_position("line_pos").alias("pos"),
        F.col("id").alias("order_key"), F.col("line.id").alias("product_id"),
        F.col("customer.id").alias("customer_id"), F.col("line.quantity").alias("quantity"),
        F.col("line.total").alias("total"), F.col("line.discountedTotal").alias("discounted_total"))


def sale_candidates(docs: DataFrame, by: tuple[str, ...] = (), rows: DataFrame | None = None,
                    position: str | Column = "pos", more: tuple[Column, ...] = ()) -> DataFrame:
    """Distinct raw sale tuples, as ``review_candidates`` gives reviews; ``rows`` are those of ``sale_lines``."""
    return first_appearance(sale_lines(docs, by) if rows is None else rows, [*by, *_SALE_TUPLE], position, more=more)


def type_sales(df: DataFrame) -> DataFrame:
    """Typed fact columns from raw sale tuples (staged form); keys pass through."""
    keep = [c for c in df.columns if c not in _SALE_TUPLE]
    return df.select(
        *keep,
        F.col("order_key").cast("string").alias("order_id"),
        "product_id", "customer_id", "quantity",
        double_to_decimal(F.col("total"), 10, 2).alias("sales_total"),
        double_to_decimal(F.col("discounted_total"), 10, 2).alias("discount_total"),
        F.col("total").alias("_src_sales_total"),
        F.col("discounted_total").alias("_src_discount_total"),
        raw_digest(_SALE_TUPLE).alias("_row_key"))


def build_fact_sales(docs: DataFrame, dated: bool = False, placed: bool = False) -> DataFrame:
    """Distinct raw line tuples as sales, ``sale_id`` 1..N by first appearance (staged form).

    Identical lines of one order and replayed documents give one sale; a line
    whose total differs only by float noise is another sale.  With ``dated``, sale_date
    is the day on which the first document with the sale arrived. With ``placed``, ``_first`` is its position.
    """
    candidates = sale_candidates(docs)
    if dated:
        arrival = F.to_date(F.min("pos.received_at")).alias("sale_date")
        candidates = sale_lines(docs).groupBy(*_SALE_TUPLE).agg(F.min("pos").alias("_first"), arrival)
    keyed = number_rows(candidates, ["_first", tie_break(_SALE_TUPLE)], "sale_id")
    return type_sales(keyed if placed else keyed.drop("_first"))


def build_warehouse(docs: DataFrame, placed: bool = False) -> dict[str, DataFrame]:
    """All nine staged tables, keyed by table name.

    ``placed`` keeps the first position of each row as ``_first``; the bridge has its first batch as
    ``arrived_on`` instead, and tags, which all come with a pair of the bridge, have neither.
    """
    first = ("_first",) if placed else ()
    dim_category = build_dim_category(docs, placed)
    dim_tag = build_dim_tag(docs)
    customers = first_customer_docs(docs).checkpoint()  # three tables come from it
    return {
        "dim_category": dim_category,
        "dim_tag": dim_tag,
        "dim_customer_demo": build_dim_customer_demo(customers, first),
        "dim_address": build_dim_address(customers, first),
        "dim_product": build_dim_product(docs, dim_category, placed),
        "dim_customer": build_dim_customer(customers, first),
        "dim_product_review": build_dim_product_review(docs, placed),
        "bridge_product_tag": build_bridge_product_tag(docs, dim_tag, placed).checkpoint(),  # read again to look for missing parents
        "fact_sales": build_fact_sales(docs, placed=placed),
    }


def build_keys(docs: DataFrame) -> dict[str, DataFrame]:
    """The key columns alone of all nine tables, with the keys that ``build_warehouse`` gives."""
    def numbered(rows: DataFrame, values: tuple[str, ...], key: str, *kept: str) -> DataFrame:
        narrow = rows.select("_first", tie_break(values).alias("_tie"), *kept)
        return number_rows(narrow, ["_first", "_tie"], key).select(key, *kept)

    dim_category, dim_tag = build_dim_category(docs), build_dim_tag(docs)
    products = lookup_category(first_product_lines(docs), "category", dim_category)
    customers = docs.select(F.col("customer.id").alias("customer_id")).distinct().checkpoint()
    customer_id = F.col("customer_id")
    return {
        "dim_category": dim_category,
        "dim_tag": dim_tag,
        "dim_customer_demo": customers.select(customer_id.alias("demographics_id")),
        "dim_address": customers.select(customer_id.alias("address_id")),
        "dim_product": products.select("product_id", "category_id").checkpoint(),
        "dim_customer": customers.select(customer_id, customer_id.alias("demographics_id"), customer_id.alias("address_id")),
        "dim_product_review": numbered(review_candidates(docs), _REVIEW_TUPLE, "review_id", "product_id"),
        "bridge_product_tag": build_bridge_product_tag(docs, dim_tag).checkpoint(),
        "fact_sales": numbered(sale_candidates(docs), _SALE_TUPLE, "sale_id", "product_id", "customer_id"),
    }


def distinct_rows(docs: DataFrame) -> dict[str, DataFrame]:
    """The rows of all nine tables before any is typed or numbered, for counting them."""
    customers = first_customer_docs(docs)
    return {
        "dim_category": category_spellings(docs),
        "dim_tag": tag_spellings(docs),
        "dim_customer_demo": customers,
        "dim_address": customers,
        "dim_product": first_product_lines(docs),
        "dim_customer": customers,
        "dim_product_review": review_candidates(docs),
        "bridge_product_tag": product_tag_names(docs),
        "fact_sales": sale_candidates(docs),
    }


def public_table(tables: dict[str, DataFrame], name: str) -> DataFrame:
    return public(tables[name], SPECS[name])


