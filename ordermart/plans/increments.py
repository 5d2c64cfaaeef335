"""Categories and products of later documents beside those already stored.

Stored rows and keys never change.  New category names match stored ones
ignoring case and accents; new keys continue after the stored maximum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions import fold_key
from ordermart.operators.keys import number_rows
from ordermart.plans import warehouse
from ordermart.schema import SPECS


def _max_key(df: DataFrame | None, column: str) -> int:
    """Largest stored key, 0 for an empty or absent table (one scalar)."""
    if df is None:
        return 0
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def _new_names(first: DataFrame, name: str, stored: DataFrame | None, stored_name: str) -> DataFrame:
    if stored is None:
        return first
    keys = stored.select(fold_key(F.col(stored_name)).alias("_sk"))
    return first.join(keys, fold_key(F.col(name)) == F.col("_sk"), "left_anti")


def continue_categories(stored: DataFrame | None, docs: DataFrame) -> DataFrame:
    """Stored categories unchanged plus new ones numbered after the stored maximum.

    New names equal ignoring case and accents are one, spelled as first seen;
    they are numbered in order of first appearance.
    """
    first = warehouse.category_spellings(docs).where(F.col("category_name").isNotNull())
    new = _new_names(first, "category_name", stored, "category_name")
    keyed = number_rows(new, ["_first", "category_name"], "category_id",
                        start=_max_key(stored, "category_id") + 1, type_name="int")
    out = keyed.select("category_id", "category_name")
    if stored is not None:
        out = stored.select(F.col("category_id").cast("int"), "category_name").unionByName(out)
    return out


def _anti_null_safe(df: DataFrame, stored: DataFrame | None, keys: list[str]) -> DataFrame:
    if stored is None:
        return df
    s = stored.select(*[F.col(k).alias(f"_s_{k}") for k in keys])
    cond: Column | None = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_s_{k}"))
        cond = c if cond is None else cond & c
    return df.join(s, cond, "left_anti")


def new_products(stored_products: DataFrame | None, categories: DataFrame, docs: DataFrame) -> DataFrame:
    """Incoming products (first line wins) whose id is not stored, with continued category ids."""
    first = warehouse.first_product_lines(docs)
    staged = warehouse.type_product(warehouse.lookup_category(first, "category", categories))
    return _anti_null_safe(staged, stored_products, ["product_id"])


def insert_if_absent(stored_products: DataFrame, stored_categories: DataFrame, docs: DataFrame) -> DataFrame:
    """Stored products exactly as stored, plus incoming products whose id is not stored."""
    categories = continue_categories(stored_categories, docs)
    new = new_products(stored_products, categories, docs).where(F.col("product_id").isNotNull())
    spec = SPECS["dim_product"]
    return warehouse.public(stored_products, spec).unionByName(warehouse.public(new, spec))
