"""Declared schemas: the nested order document and the nine warehouse tables.

One ``TableSpec`` per warehouse table drives table creation, typing, the
integrity checks and the load order.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_S, _D, _I, _L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()

REVIEW_TYPE = _struct(("rating", _D), ("comment", _S), ("date", _S),
                      ("reviewerName", _S), ("reviewerEmail", _S))

LINE_TYPE = _struct(
    ("id", _L), ("title", _S), ("description", _S), ("category", _S), ("price", _D),
    ("rating", _D), ("stock", _I), ("tags", T.ArrayType(_S)), ("brand", _S), ("sku", _S),
    ("weight", _D), ("dimensions", _struct(("width", _D), ("height", _D), ("depth", _D))),
    ("reviews", T.ArrayType(REVIEW_TYPE)), ("quantity", _I), ("total", _D),
    ("discountedTotal", _D))

CUSTOMER_TYPE = _struct(
    ("id", _L), ("firstName", _S), ("lastName", _S), ("gender", _S), ("email", _S),
    ("birthDate", _S),
    ("address", _struct(("address", _S), ("city", _S), ("state", _S), ("stateCode", _S),
                        ("postalCode", _S),
                        ("coordinates", _struct(("lat", _D), ("lng", _D))),
                        ("country", _S))),
    ("company", _struct(("title", _S), ("department", _S))),
    ("password", _S), ("ssn", _S),
    ("bank", _struct(("cardNumber", _S), ("currency", _S))))

# The nested order document as senders deliver it, without the landing batch
# columns.  Declared, never inferred, so every reader types the same fields
# the same way.
ORDER_SCHEMA = _struct(
    ("id", _L), ("products", T.ArrayType(LINE_TYPE)), ("total", _D),
    ("discountedTotal", _D), ("totalProducts", _I), ("totalQuantity", _I),
    ("customer", CUSTOMER_TYPE))

# The landed form adds the daily batch that picked a document up and its
# arrival time.
ORDER_DOCS_SCHEMA = T.StructType(ORDER_SCHEMA.fields + [
    T.StructField("batch_date", T.DateType(), True),
    T.StructField("received_at", T.TimestampNTZType(), True)])


def spark_type(name: str) -> T.DataType:
    """The Spark type of a warehouse column type name such as ``decimal(10,2)``."""
    simple = {"int": T.IntegerType(), "bigint": T.LongType(), "string": T.StringType(),
              "date": T.DateType(), "double": T.DoubleType(), "boolean": T.BooleanType()}
    if name in simple:
        return simple[name]
    precision, scale = name[len("decimal("):-1].split(",")
    return T.DecimalType(int(precision), int(scale))


@dataclass(frozen=True)
class Col:
    """A warehouse column.

    ``required``: null as received is a violation.  ``max_chars`` /
    ``max_bytes``: length limits in characters or UTF-8 bytes.  ``typed``: the
    value is typed from a received value kept beside it as ``_src_<name>``, so
    that a value lost in typing (overflow, impossible date) can be told apart
    from one that arrived null.
    """

    name: str
    type: str
    required: bool = False
    max_chars: int | None = None
    max_bytes: int | None = None
    typed: bool = False


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Col, ...]
    key: tuple[str, ...]
    level: int
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def col(self, name: str) -> Col:
        return next(c for c in self.columns if c.name == name)

    def nullable(self, name: str) -> bool:
        return not (name in self.key or self.col(name).required)

    def struct_type(self) -> T.StructType:
        return T.StructType([
            T.StructField(c.name, spark_type(c.type), self.nullable(c.name))
            for c in self.columns])

    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.type}" for c in self.columns)


TEXT_BYTES = 65535

DIM_CATEGORY = TableSpec("dim_category", (
    Col("category_id", "int"),
    Col("category_name", "string", required=True, max_chars=255),
), key=("category_id",), level=0)

DIM_TAG = TableSpec("dim_tag", (
    Col("tag_id", "int"),
    Col("tag_name", "string", required=True, max_chars=255),
), key=("tag_id",), level=0)

DIM_CUSTOMER_DEMO = TableSpec("dim_customer_demo", (
    Col("demographics_id", "bigint"),
    Col("customer_birthdate", "date", required=True, typed=True),
    Col("customer_gender", "string", required=True),
    Col("customer_job", "string", max_chars=255),
), key=("demographics_id",), level=0)

DIM_ADDRESS = TableSpec("dim_address", (
    Col("address_id", "bigint"),
    Col("address_line", "string", max_chars=255),
    Col("city", "string", max_chars=100),
    Col("state", "string", max_chars=100),
    Col("postal_code", "string", max_chars=20),
    Col("country", "string", max_chars=100),
    Col("coordinates_lat", "decimal(10,6)", typed=True),
    Col("coordinates_lng", "decimal(10,6)", typed=True),
), key=("address_id",), level=0)

DIM_PRODUCT = TableSpec("dim_product", (
    Col("product_id", "bigint"),
    Col("product_title", "string", required=True, max_chars=255),
    Col("product_description", "string", max_bytes=TEXT_BYTES),
    Col("product_price", "decimal(10,2)", required=True, typed=True),
    Col("product_rating", "decimal(3,2)", typed=True),
    Col("product_stock", "int"),
    Col("product_weight", "decimal(10,2)", typed=True),
    Col("product_height", "decimal(10,2)", typed=True),
    Col("product_width", "decimal(10,2)", typed=True),
    Col("product_depth", "decimal(10,2)", typed=True),
    Col("product_sku", "string", max_chars=100),
    Col("category_id", "int"),
), key=("product_id",), level=1,
    foreign_keys=(ForeignKey("category_id", "dim_category", "category_id"),))

DIM_CUSTOMER = TableSpec("dim_customer", (
    Col("customer_id", "bigint"),
    Col("first_name", "string", max_chars=100),
    Col("last_name", "string", max_chars=100),
    Col("email", "string", max_chars=255),
    Col("demographics_id", "bigint"),
    Col("address_id", "bigint"),
), key=("customer_id",), level=1, foreign_keys=(
    ForeignKey("demographics_id", "dim_customer_demo", "demographics_id"),
    ForeignKey("address_id", "dim_address", "address_id"),
))

DIM_PRODUCT_REVIEW = TableSpec("dim_product_review", (
    Col("review_id", "bigint"),
    Col("product_id", "bigint"),
    Col("review_rating", "decimal(3,2)", typed=True),
    Col("review_comment", "string", max_bytes=TEXT_BYTES),
    Col("review_date", "date", typed=True),
    Col("reviewer_name", "string", max_chars=255),
    Col("reviewer_email", "string", max_chars=255),
), key=("review_id",), level=2,
    foreign_keys=(ForeignKey("product_id", "dim_product", "product_id"),))

BRIDGE_PRODUCT_TAG = TableSpec("bridge_product_tag", (
    Col("product_id", "bigint", required=True),
    Col("tag_id", "int", required=True),
), key=("product_id", "tag_id"), level=2, foreign_keys=(
    ForeignKey("product_id", "dim_product", "product_id"),
    ForeignKey("tag_id", "dim_tag", "tag_id"),
))

FACT_SALES = TableSpec("fact_sales", (
    Col("sale_id", "bigint"),
    Col("order_id", "string", max_chars=100),
    Col("product_id", "bigint"),
    Col("customer_id", "bigint"),
    Col("quantity", "int"),
    Col("sales_total", "decimal(10,2)", typed=True),
    Col("discount_total", "decimal(10,2)", typed=True),
), key=("sale_id",), level=2, foreign_keys=(
    ForeignKey("product_id", "dim_product", "product_id"),
    ForeignKey("customer_id", "dim_customer", "customer_id"),
))

# Parents before children: the order in which tables are written.
TABLES: tuple[TableSpec, ...] = (
    DIM_CATEGORY, DIM_TAG, DIM_CUSTOMER_DEMO, DIM_ADDRESS,
    DIM_PRODUCT, DIM_CUSTOMER,
    DIM_PRODUCT_REVIEW, BRIDGE_PRODUCT_TAG, FACT_SALES,
)
SPECS: dict[str, TableSpec] = {t.name: t for t in TABLES}
