"""Load runs of documents into a warehouse that already holds rows.

A run is a set of documents that arrive together, such as a daily batch. Each run
offers the rows that its documents alone would give. An offered row is skipped if the
warehouse holds its key by then, quarantined if it breaks a rule or lacks a parent,
and inserted otherwise. Stored rows and keys never change.

Pending runs are settled together: a key is inserted by the first run that offers a
valid row for it, and a parent counts for its own run and all later ones. So ninety
daily batches take as many Spark jobs as one, and stored rows are read once.

Categories and tags are recognized by name ignoring case and accents, reviews and
sales by their raw values as received, which are kept as a digest beside each stored
row, and all others by their key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions import fold_key
from ordermart.operators.checks import first_broken_rule
from ordermart.operators.key_index import KeyIndex
from ordermart.operators.keys import broadcast_few, number_rows
from ordermart.plans import warehouse
from ordermart.schema import SPECS, TABLES

RUN = "_run"
BY = (RUN,)
#: The run that rows stored before count for; real runs are numbered from 0.
BEFORE = -1

INSERTED, SKIPPED, QUARANTINED = "inserted", "skipped", "quarantined"


@dataclass
class Settled:
    """The offered rows of all nine tables with ``_status`` and ``_rule``, and the keys of inserted ones."""

    tables: dict[str, DataFrame]

    def inserted(self, name: str) -> DataFrame:
        return self.tables[name].where(F.col("_status") == INSERTED)

    def quarantined(self, name: str) -> DataFrame:
        return self.tables[name].where(F.col("_status") == QUARANTINED)

    def counts(self) -> DataFrame:
        """Rows per run, table_name and status."""
        parts = [df.groupBy(RUN, F.lit(name).alias("table_name"), F.col("_status").alias("status")).count()
                 for name, df in self.tables.items()]
        union = parts[0]
        for part in parts[1:]:
            union = union.unionByName(part)
        return union


def _check(offered: DataFrame, name: str, stored: DataFrame | None, orphan: Column | None = None) -> DataFrame:
    """Add the broken rule of each row as ``_rule``, and as ``_held`` whether its ``_key`` is stored."""
    rule = first_broken_rule(SPECS[name], offered)
    if orphan is not None:
        rule = F.coalesce(rule, F.when(orphan, F.lit("foreign_key")))
    # Values as received are needed for the rules alone: they are dropped before rows are shuffled by key.
    received = [c for c in offered.columns if c.startswith("_src_")]
    ruled = offered.withColumn("_rule", rule).drop("_orphan", *received)
    if stored is None:
        return ruled.withColumn("_held", F.lit(False))
    held = stored.select("_key").distinct().withColumn("_held", F.lit(True))
    return ruled.join(held, "_key", "left").withColumn("_held", F.coalesce("_held", F.lit(False)))


def _decide(known: DataFrame) -> DataFrame:
    """Add ``_status``, given the run ``_since`` that inserts a row's key."""
    status = (F.when(F.col("_held") | (F.col(RUN) > F.col("_since")), SKIPPED)
              .when(F.col(RUN) == F.col("_since"), INSERTED).otherwise(QUARANTINED))
    return known.withColumn("_status", status).drop("_since", "_held")


def settle(offered: DataFrame, name: str, stored: DataFrame | None, orphan: Column | None = None) -> DataFrame:
    """Decide on every offered row of a table; ``offered`` and ``stored`` have a column ``_key``.

    ``orphan`` marks rows that lack a parent. A row with a null key always breaks a rule.
    """
    known = _check(offered, name, stored, orphan)
    valid = F.when(F.col("_rule").isNull() & ~F.col("_held"), F.col(RUN))
    return _decide(known.withColumn("_since", F.min(valid).over(Window.partitionBy("_key")))).checkpoint()


def settle_alike(offered: DataFrame, name: str, stored: DataFrame | None) -> DataFrame:
    """Decide as ``settle`` does on rows that come once for all their ``_runs``, since they are the same in each.

    ``_first`` holds the first run and position with all parents, null without any. Such rows need not
    meet by key again, after the shuffle that made them distinct.
    """
    known = _check(offered, name, stored).withColumn("_since", F.when(F.col("_rule").isNull(), F.col(f"_first.{RUN}")))
    decided = _decide(known.withColumn(RUN, F.explode("_runs")).drop("_runs"))
    return decided.withColumn("_rule", F.coalesce("_rule", F.when(F.col("_status") == QUARANTINED, F.lit("foreign_key")))).checkpoint()


def _lacking(settled: DataFrame, column: str) -> DataFrame:
    """Keys of parents that a run lacks, as ``_parent`` with the run ``_at``.

    The documents that hold a child hold its parent too, so a run that needs a parent also offers it:
    the parent is missing exactly where that offer was quarantined.
    """
    quarantined = settled.where((F.col("_status") == QUARANTINED) & F.col(column).isNotNull())
    return broadcast_few(quarantined.select(F.col(column).alias("_parent"), F.col(RUN).alias("_at"), F.lit(True).alias("_missing")))


def _mark_orphans(child: DataFrame, column: str, lacking: DataFrame) -> DataFrame:
    """Set ``_orphan`` where a non-null ``column`` has no parent by the row's run."""
    joined = child.join(lacking, (F.col(column) == F.col("_parent")) & (F.col(RUN) == F.col("_at")), "left")
    before = F.col("_orphan") if "_orphan" in child.columns else F.lit(False)
    return joined.withColumn("_orphan", before | F.coalesce("_missing", F.lit(False))).drop("_parent", "_at", "_missing")


def _largest(stored: DataFrame | None, column: str) -> int:
    found = stored.agg(F.max(column)).first()[0] if stored is not None else None
    return int(found or 0)


def _names(offered: DataFrame, stored: DataFrame | None, table: str, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """Settle categories or tags; also all valid names as ``_name``, with their key and ``_since``."""
    key, name = SPECS[table].column_names
    held = None if stored is None else stored.select(key, name, fold_key(F.col(name)).alias("_key"))
    settled = settle(offered.withColumn(key, F.lit(0)).withColumn("_key", fold_key(F.col(name))), table, held)
    inserted = settled.where(F.col("_status") == INSERTED)
    numbered = number_rows(inserted.drop(key), [RUN, *order], key, start=_largest(stored, key) + 1, type_name="int")
    ids = numbered.select(F.col("_key").alias("_name"), F.col(key).alias("_id"), F.col(RUN).alias("_since"))
    if held is not None:
        ids = ids.unionByName(held.select(F.col("_key").alias("_name"), F.col(key).alias("_id"), F.lit(BEFORE).alias("_since")))
    others = settled.where(F.col("_status") != INSERTED).withColumn(key, F.lit(None).cast("int"))
    return others.unionByName(numbered), ids


def _named(rows: DataFrame, name: Column, ids: DataFrame, column: str) -> DataFrame:
    """Add the key of a category or tag that the warehouse holds by the row's run, or null."""
    match = (name == F.col("_name")) & (F.col("_since") <= F.col(RUN))
    return rows.join(ids, match, "left").withColumnRenamed("_id", column).drop("_name", "_since")


def settle_runs(docs: DataFrame, stored: dict[str, DataFrame | None], row_keys: dict[str, KeyIndex]) -> Settled:
    """Settle all rows that the runs of ``docs``, numbered in column ``_run``, offer to a warehouse.

    ``row_keys`` indexes the digests of stored reviews and sales.
    """
    done: dict[str, DataFrame] = {}
    received = warehouse.received_categories(docs, BY).checkpoint()
    categories = warehouse.category_spellings(docs, BY, received)
    done["dim_category"], category_ids = _names(categories, stored["dim_category"], "dim_category", ["_first"])
    done["dim_tag"], tag_ids = _names(warehouse.tag_spellings(docs, BY), stored["dim_tag"], "dim_tag", ["tag_name"])

    def keyed(name: str, offered: DataFrame, orphan: Column | None = None) -> None:
        key = SPECS[name].key[0]
        held = stored[name]
        held = None if held is None else held.select(F.col(key).alias("_key"))
        done[name] = settle(offered.withColumn("_key", F.col(key)), name, held, orphan)

    def lacking(name: str) -> DataFrame:
        return _lacking(done[name], SPECS[name].key[0])

    customers = warehouse.first_customer_docs(docs, BY).checkpoint()
    keyed("dim_customer_demo", warehouse.build_dim_customer_demo(customers, BY))
    keyed("dim_address", warehouse.build_dim_address(customers, BY))
    # Spark joins names without regard to case and accents by a shuffle alone, so only the few names as received take part.
    names = _named(received.select(F.col(RUN).alias("_at"), RUN, "name"), fold_key(F.col("name")), category_ids, "category_id").drop(RUN)
    same_name = (F.col(RUN) == F.col("_at")) & (F.col("category") == F.col("name"))
    products = warehouse.first_product_lines(docs, BY).join(broadcast_few(names), same_name, "left")
    keyed("dim_product", warehouse.type_product(products, BY), F.col("category_id").isNull())
    customer = _mark_orphans(warehouse.build_dim_customer(customers, BY), "demographics_id", lacking("dim_customer_demo"))
    keyed("dim_customer", _mark_orphans(customer, "address_id", lacking("dim_address")), F.col("_orphan"))

    no_product, no_customer = lacking("dim_product"), lacking("dim_customer")
    reviews = _mark_orphans(warehouse.line_reviews(docs, BY), "product_id", no_product)
    sales = _mark_orphans(_mark_orphans(warehouse.sale_lines(docs, BY), "product_id", no_product), "customer_id", no_customer)
    first_offer, all_runs = F.when(~F.col("_orphan"), F.struct(RUN, "pos")), F.collect_set(RUN).alias("_runs")
    for name, key, candidates in (
        ("dim_product_review", "review_id", warehouse.type_reviews(warehouse.review_candidates(docs, (), reviews, first_offer, (all_runs,)))),
        ("fact_sales", "sale_id", warehouse.type_sales(warehouse.sale_candidates(docs, (), sales, first_offer, (all_runs,)))),
    ):
        held = None if stored[name] is None else row_keys[name].held(candidates.select(F.col("_row_key").alias("_key")))
        # Digests travel as bytes, half as long as their text.
        held = None if held is None else held.select(F.unhex("_key").alias("_key"))
        settled = settle_alike(candidates.withColumns({key: F.lit(0), "_key": F.unhex("_row_key")}).drop("_row_key"), name, held)
        inserted = settled.where(F.col("_status") == INSERTED).drop(key)
        numbered = number_rows(inserted, [RUN, "_first", "_key"], key, start=_largest(stored[name], key) + 1)
        others = settled.where(F.col("_status") != INSERTED).withColumn(key, F.lit(None).cast("bigint"))
        done[name] = others.unionByName(numbered).withColumn("_row_key", F.lower(F.hex("_key"))).drop("_key")

    pairs = _named(warehouse.product_tag_names(docs, BY), F.col("_k"), tag_ids, "tag_id")
    pairs = _mark_orphans(pairs, "product_id", no_product)
    held = stored["bridge_product_tag"]
    pair = F.struct("product_id", "tag_id")
    held = None if held is None else held.select(pair.alias("_key"))
    orphan = F.col("_orphan") | F.col("tag_id").isNull()
    done["bridge_product_tag"] = settle(pairs.withColumn("_key", pair), "bridge_product_tag", held, orphan)
    return Settled({spec.name: done[spec.name] for spec in TABLES})


def audit(spark: SparkSession, settled: Settled, runs: int) -> list[tuple[int, str, dict[str, int]]]:
    """Per run and table the number of rows of each status; a few rows per run reach the driver."""
    found: dict[tuple[int, str], dict[str, int]] = {}
    for run, table, status, count in settled.counts().collect():
        found.setdefault((run, table), {})[status] = count
    return [(run, spec.name, found.get((run, spec.name), {})) for run in range(runs) for spec in TABLES]
