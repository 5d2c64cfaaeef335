"""Integrity rules of the warehouse, run as DataFrame jobs.

Row-local rules (required values, rating range, gender domain, value fits)
are column conditions on a staged table, so the same conditions serve both
the violation reports and the quarantine load.  Foreign keys need the parent
table: the child's distinct key values are compared with the parent's keys
first (a hot key collapses to one value map-side) and only the missing values
are joined back to the child rows.

Every report has the columns (table_name, rule, column_name, row_key), where
row_key is the row's primary key as text (bridge: ``product_id|tag_id``) and
null when the key is null.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.schema import SPECS, TableSpec

REPORT_COLUMNS = ("table_name", "rule", "column_name", "row_key")

# Gender values the warehouse accepts after capitalization.
ALLOWED_GENDERS = ("Male", "Female")


def row_key(spec: TableSpec) -> Column:
    """The primary key as text; the bridge joins its two columns with ``|``."""
    if len(spec.key) == 1:
        return F.col(spec.key[0]).cast("string")
    parts: list[Column] = []
    for k in spec.key:
        parts += [F.col(k).cast("string"), F.lit("|")]
    # concat (not concat_ws) so that a null key column gives a null row_key.
    return F.concat(*parts[:-1])


def _received(spec: TableSpec, name: str, table: DataFrame) -> Column:
    src = f"_src_{name}"
    return F.col(src) if src in table.columns else F.col(name)


def not_null_rules(spec: TableSpec, table: DataFrame) -> list[tuple[str, str, Column]]:
    """(rule, column, condition) for required and key columns received as null."""
    cols = [c.name for c in spec.columns if c.required or c.name in spec.key]
    return [("not_null", c, _received(spec, c, table).isNull()) for c in cols]


def rating_rules(spec: TableSpec) -> list[tuple[str, str, Column]]:
    """Review ratings, rounded to two decimals, must lie in 0..5; null passes."""
    if spec.name != "dim_product_review":
        return []
    r = F.col("review_rating")
    return [("rating_range", "review_rating", r.isNotNull() & ((r < 0) | (r > 5)))]


def gender_rules(spec: TableSpec) -> list[tuple[str, str, Column]]:
    """Capitalized gender must be one of the allowed values; null is a not-null matter."""
    if spec.name != "dim_customer_demo":
        return []
    g = F.col("customer_gender")
    return [("gender_domain", "customer_gender", g.isNotNull() & ~g.isin(*ALLOWED_GENDERS))]


def fits_rules(spec: TableSpec, table: DataFrame) -> list[tuple[str, str, Column]]:
    """Overlong text, oversized numbers and invalid dates."""
    out: list[tuple[str, str, Column]] = []
    for c in spec.columns:
        v = F.col(c.name)
        if c.max_chars is not None:
            out.append(("value_fits", c.name, F.char_length(v) > c.max_chars))
        if c.max_bytes is not None:
            out.append(("value_fits", c.name, F.octet_length(v) > c.max_bytes))
        if c.typed and f"_src_{c.name}" in table.columns:
            out.append(("value_fits", c.name, F.col(f"_src_{c.name}").isNotNull() & v.isNull()))
    return out


def row_rules(spec: TableSpec, table: DataFrame, rules: Iterable[str]) -> list[tuple[str, str, Column]]:
    wanted = set(rules)
    out: list[tuple[str, str, Column]] = []
    if "not_null" in wanted:
        out += not_null_rules(spec, table)
    if "rating_range" in wanted:
        out += rating_rules(spec)
    if "gender_domain" in wanted:
        out += gender_rules(spec)
    if "value_fits" in wanted:
        out += fits_rules(spec, table)
    return out


def _report(spec: TableSpec, table: DataFrame, rules: list[tuple[str, str, Column]]) -> DataFrame | None:
    if not rules:
        return None
    # One pass over the table: each row yields an array of the rules it breaks.
    hits = F.filter(F.array(*[F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name")))
                              for rule, col, cond in rules]), lambda x: x.isNotNull())
    return (table.select(row_key(spec).alias("row_key"), F.explode(hits).alias("h"))
            .select(F.lit(spec.name).alias("table_name"), F.col("h.rule").alias("rule"),
                    F.col("h.column_name").alias("column_name"), "row_key"))


def _union(parts: list[DataFrame | None]) -> DataFrame | None:
    parts = [p for p in parts if p is not None]
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def empty_report(spark) -> DataFrame:
    return spark.createDataFrame([], "table_name string, rule string, column_name string, row_key string")


def check_rows(tables: dict[str, DataFrame], rules: Iterable[str]) -> DataFrame:
    """Violations of the named row-local rules over all given staged tables."""
    rules = list(rules)
    parts = [_report(SPECS[name], df, row_rules(SPECS[name], df, rules)) for name, df in tables.items()]
    out = _union(parts)
    spark = next(iter(tables.values())).sparkSession
    return (out if out is not None else empty_report(spark)).distinct()


def missing_parent_keys(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Distinct non-null values of ``child.column`` with no equal ``parent.parent_column``."""
    values = child.select(F.col(column).alias("_fk")).where(F.col("_fk").isNotNull()).distinct()
    keys = parent.select(F.col(parent_column).alias("_pk"))
    return values.join(keys, F.col("_fk") == F.col("_pk"), "left_anti")


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose non-null foreign key has no parent row, for every declared foreign key."""
    parts: list[DataFrame | None] = []
    for name, df in tables.items():
        spec = SPECS[name]
        for fk in spec.foreign_keys:
            if fk.parent not in tables:
                continue
            missing = missing_parent_keys(df, fk.column, tables[fk.parent], fk.parent_column)
            bad = df.join(missing, F.col(fk.column) == F.col("_fk"), "left_semi")
            parts.append(bad.select(F.lit(name).alias("table_name"), F.lit("foreign_key").alias("rule"),
                                    F.lit(fk.column).alias("column_name"), row_key(spec).alias("row_key")))
    out = _union(parts)
    spark = next(iter(tables.values())).sparkSession
    return (out if out is not None else empty_report(spark)).distinct()


ALL_ROW_RULES = ("not_null", "rating_range", "gender_domain", "value_fits")


def check_all(tables: dict[str, DataFrame]) -> DataFrame:
    """Every rule over every table: the union of all reports, each row once."""
    return check_rows(tables, ALL_ROW_RULES).unionByName(check_foreign_keys(tables)).distinct()


def first_broken_rule(spec: TableSpec, table: DataFrame) -> Column:
    """The first row-local rule a row breaks (null when it breaks none)."""
    rules = row_rules(spec, table, ALL_ROW_RULES)
    if not rules:
        return F.lit(None).cast("string")
    return F.coalesce(*[F.when(cond, F.lit(rule)) for rule, _, cond in rules])
