"""Unnesting: struct flattening and the two array levels of an order document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns that fix a document's place in document order: the daily batch,
# the arrival time, then the order id.  Exact repeated rows share them and are
# interchangeable.
DOC_ORDER = ("batch_date", "received_at", "id")


def doc_position(*extra: str) -> Column:
    """Position in document order as one comparable struct, optionally refined
    by line, review or tag positions."""
    return F.struct(*[F.col(c) for c in (*DOC_ORDER, *extra)])


def leaf_columns(schema: T.StructType, source: str, prefix: str, sep: str = "_") -> list[Column]:
    """One column per leaf field of the struct column ``source``, at any depth.

    Names are ``prefix`` plus the field path joined by ``sep``
    (``customer_address_coordinates_lat``).  Arrays are leaves and stay whole.
    A null struct at any level gives null leaves below it.
    """
    out: list[Column] = []

    def walk(dtype: T.DataType, path: list[str]) -> None:
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(f.dataType, [*path, f.name])
        else:
            ref = F.col(source)
            for p in path:
                ref = ref.getField(p)
            out.append(ref.alias(prefix + sep.join(path)))

    walk(schema, [])
    return out


def flatten_struct_column(df: DataFrame, column: str, prefix: str | None = None) -> DataFrame:
    """Replace the struct ``column`` by its underscore-named leaf columns, in place."""
    dtype = df.schema[column].dataType
    prefix = f"{column}_" if prefix is None else prefix
    cols: list[Column] = []
    for name in df.columns:
        if name == column:
            cols.extend(leaf_columns(dtype, column, prefix))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def explode_lines(docs: DataFrame, outer: bool = True) -> DataFrame:
    """One row per order line with ``line_pos`` (0-based) and the line struct ``line``.

    With ``outer`` a document whose products are null or empty keeps one row
    with null ``line_pos`` and ``line``; without it such documents give no row.
    """
    gen = F.posexplode_outer if outer else F.posexplode
    keep = [c for c in docs.columns if c != "products"]
    return docs.select(*keep, gen("products").alias("line_pos", "line"))


def explode_line_reviews(lines: DataFrame) -> DataFrame:
    """One row per review of each line (``review_pos``, ``review``); a line
    without reviews, or a null line, keeps one row with nulls."""
    return lines.select("*", F.posexplode_outer("line.reviews").alias("review_pos", "review"))


def sized(c: Column) -> Column:
    """Number of elements of an array column; null when the array is null."""
    return F.when(c.isNotNull(), F.size(c))


def line_fields(fields: dict[str, str]) -> Column:
    """The products array reduced to the named line fields (``path -> name``).

    Taking ``products.<path>`` arrays and zipping them lets the Parquet
    reader skip every other nested column (long descriptions and review
    texts), which exploding the whole ``products`` array would read.
    """
    return F.arrays_zip(*[F.col(f"products.{path}").alias(name) for path, name in fields.items()])


def explode_line_fields(docs: DataFrame, fields: dict[str, str], keep: list[str],
                        outer: bool = False) -> DataFrame:
    """One row per line with ``line_pos`` and a ``line`` struct of only the named fields."""
    gen = F.posexplode_outer if outer else F.posexplode
    return docs.select(*keep, gen(line_fields(fields)).alias("line_pos", "line"))
