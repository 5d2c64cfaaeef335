"""Store rows as soon as their parents are stored; until then they wait in a quarantine.

Feeds of parents and children need not arrive together: products can come days before
their category. Rows arrive in runs, dated by ``arrived_on``. A row is stored by the first
run, from its own on, in which every non-null foreign key has a stored parent, and parents
that are stored late carry on to their own children.

Pending runs are settled together: the run that stores a row is the latest of its own and
those that store its parents. So any number of runs takes one pass over the tables.

Waiting rows are kept as versions of ``_waiting``, whose newest holds those that wait now.
Late releases are noted in ``_releases`` before rows are stored, and the quarantine changes
last, so a call that stops half-way is finished by repeating it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.operators.checks import row_key
from ordermart.operators.keys import broadcast_few
from ordermart.plans import warehouse
from ordermart.plans.load import flag_rows, read_parquet_if_there, read_stored, row_key_index, stored_columns, table_location
from ordermart.schema import SPECS, TABLES, TableSpec
from ordermart.session import scratch_path
from ordermart.sources.versions import publish, read_version

#: Stands for the run of rows that were stored before.
BEFORE = dt.date(1000, 1, 1)

RELEASES = "table_name string, row_key string, arrived_on date, released_on date"


def arriving_rows(docs: DataFrame) -> dict[str, DataFrame]:
    """The valid rows of all nine tables, each with the batch of the first document that holds it as ``arrived_on``.

    Rows that break a rule and their dependents are left out.
    """
    staged = warehouse.build_warehouse(docs, placed=True)
    tag_days = staged["bridge_product_tag"].groupBy("tag_id").agg(F.min("arrived_on").alias("arrived_on"))
    dated = {}
    for name, table in flag_rows(staged, read_once=True).items():
        valid = table.where(F.col("_rule").isNull())
        if name == "dim_tag":
            valid = valid.join(tag_days, "tag_id")
        elif name != "bridge_product_tag":
            valid = valid.withColumn("arrived_on", F.col("_first.batch_date"))
        dated[name] = _written(_kept(valid, SPECS[name], F.col("arrived_on")))
    return dated


def _written(rows: DataFrame) -> DataFrame:
    """The rows, computed once and kept in columns, so that looking at keys or days alone is cheap."""
    path = scratch_path(rows.sparkSession, "arrivals")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _kept(rows: DataFrame, spec: TableSpec, *more: Column) -> DataFrame:
    """The columns that the warehouse stores, and ``more``."""
    digest = [c for c in ("_row_key",) if c in rows.columns]
    return rows.select(*[F.col(c.name).cast(c.type).alias(c.name) for c in spec.columns], *digest, *more)


def _waiting_dir(warehouse_dir: str) -> str:
    return f"{warehouse_dir.rstrip('/')}/_waiting"


def read_waiting(spark: SparkSession, warehouse_dir: str, name: str, arriving: T.StructType) -> DataFrame | None:
    """Rows that wait now, with the keys that they lack as ``missing``, such as ``dim_category 12``."""
    schema = T.StructType([*arriving.fields, T.StructField("missing", T.ArrayType(T.StringType()))])
    return read_version(spark, _waiting_dir(warehouse_dir), name, schema)


def _unstored(arriving: DataFrame, spec: TableSpec, warehouse_dir: str) -> DataFrame:
    """Arriving and waiting rows that the warehouse does not hold, each once and with its first arrival."""
    spark = arriving.sparkSession
    waiting = read_waiting(spark, warehouse_dir, spec.name, arriving.schema)
    offered = arriving if waiting is None else arriving.unionByName(waiting.drop("missing"))
    if "_row_key" in arriving.columns:
        once = _first_arrivals(offered, ["_row_key"], spec)
        held = row_key_index(spark, warehouse_dir, spec.name).held(once.select(F.col("_row_key").alias("_key")))
        if held is None:
            return once
        stored = once.select("_row_key").join(held.withColumnRenamed("_key", "_row_key"), "_row_key", "left_semi")
        return once.join(broadcast_few(stored), "_row_key", "left_anti")
    once = _earliest(offered, list(spec.key), spec).checkpoint()
    held = read_stored(spark, warehouse_dir, spec.name)
    return once if held is None else once.join(held.select(*spec.key), list(spec.key), "left_anti")


def _earliest(offered: DataFrame, key: list[str], spec: TableSpec) -> DataFrame:
    first = Window.partitionBy(*key).orderBy("arrived_on", *spec.key)
    return offered.withColumn("_nth", F.row_number().over(first)).where("_nth = 1").drop("_nth")


def _first_arrivals(offered: DataFrame, key: list[str], spec: TableSpec) -> DataFrame:
    """Each row once, with its first arrival. Few rows come twice: only those are shuffled, after a look at hashes of the keys."""
    hashed = offered.withColumn("_hash", F.xxhash64(*key))
    repeated = broadcast_few(hashed.groupBy("_hash").count().where("count > 1").select("_hash"))
    if repeated.isEmpty():
        return offered
    again = _earliest(hashed.join(repeated, "_hash", "left_semi"), key, spec)
    return hashed.join(repeated, "_hash", "left_anti").unionByName(again).drop("_hash")


def _settle(rows: DataFrame, spec: TableSpec, since: dict[str, DataFrame]) -> DataFrame:
    """Add ``released_on``, null for rows that wait on, and the keys that those lack as ``missing``.

    Parents are compared with the distinct keys of a run, and only late ones are joined to rows.
    """
    settled = rows.withColumns({"released_on": F.col("arrived_on"), "missing": F.array().cast("array<string>")})
    for fk in spec.foreign_keys:
        wanted = rows.select(F.col(fk.column).alias("_parent"), F.col("arrived_on").alias("_day")).where("_parent IS NOT NULL").distinct()
        late = (wanted.join(since[fk.parent], "_parent", "left").where("_since IS NULL OR _since > _day")
                .withColumn("_lacks", F.when(F.col("_since").isNull(), F.concat(F.lit(f"{fk.parent} "), F.col("_parent").cast("string")))))
        if "_row_key" in rows.columns:
            late = broadcast_few(late)
        settled = settled.join(late, (F.col(fk.column) == F.col("_parent")) & (F.col("arrived_on") == F.col("_day")), "left")
        settled = settled.withColumns({
            "released_on": F.greatest("released_on", "_since"),
            "missing": F.when(F.col("_lacks").isNull(), F.col("missing")).otherwise(F.array_append("missing", F.col("_lacks"))),
        }).drop("_parent", "_day", "_since", "_lacks")
    return _written(settled.withColumn("released_on", F.when(F.size("missing") == 0, F.col("released_on"))))


def store_arrivals(arriving: dict[str, DataFrame], warehouse_dir: str) -> None:
    """Store arriving and waiting rows whose parents are stored, parents first, and keep the others waiting.

    ``arriving`` has a table for each of the warehouse's, in its columns and with ``arrived_on``, of
    runs later than those stored before; sales and reviews carry ``_row_key``. Rows must break no rule
    of their own. A row that is stored or waits already is not added again.
    """
    settled: dict[str, DataFrame] = {}
    since: dict[str, DataFrame] = {}
    parents = {fk.parent for spec in TABLES for fk in spec.foreign_keys}
    for spec in TABLES:
        rows = _settle(_unstored(arriving[spec.name], spec, warehouse_dir), spec, since)
        settled[spec.name] = rows
        if spec.name in parents:
            key = F.col(spec.key[0]).alias("_parent")
            since[spec.name] = rows.where("released_on IS NOT NULL").select(key, F.col("released_on").alias("_since"))
            held = read_stored(rows.sparkSession, warehouse_dir, spec.name)
            if held is not None:
                since[spec.name] = since[spec.name].unionByName(held.select(key, F.lit(BEFORE).alias("_since")))
    spark = arriving["dim_category"].sparkSession
    late = [rows.where("released_on > arrived_on").select(F.lit(name).alias("table_name"), row_key(SPECS[name]).alias("row_key"), "arrived_on", "released_on")
            for name, rows in settled.items()]
    reduce(DataFrame.unionByName, late).write.mode("append").parquet(f"{warehouse_dir.rstrip('/')}/_releases")
    statuses = [rows.select(F.lit(name).alias("table_name"), F.col("released_on").isNotNull().alias("stored")) for name, rows in settled.items()]
    some = {tuple(row) for row in reduce(DataFrame.unionByName, statuses).distinct().collect()}  # two rows a table at most
    for spec in TABLES:
        if (spec.name, True) in some or read_stored(spark, warehouse_dir, spec.name) is None:
            stored_columns(settled[spec.name].where("released_on IS NOT NULL"), spec).write.mode("append").parquet(table_location(warehouse_dir, spec.name))
    # The first table has no parents: its empty quarantine makes a version even where nothing waits.
    publish({spec.name: _kept(settled[spec.name].where("released_on IS NULL"), spec, F.col("arrived_on"), F.col("missing"))
             for spec in TABLES if (spec.name, False) in some or spec is TABLES[0]}, _waiting_dir(warehouse_dir))


def delayed_rows(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Rows that were not stored in the run they arrived in: table_name, row_key, arrived_on and released_on.

    released_on is null for rows that wait now. A warehouse without arrivals gives no rows.
    """
    noted = read_parquet_if_there(spark, f"{warehouse_dir.rstrip('/')}/_releases", RELEASES)
    if noted is None:
        return spark.createDataFrame([], RELEASES)
    # A repeated call may note a release again, with an earlier day where parents had been stored by then.
    found = noted.groupBy("table_name", "row_key").agg(F.min("arrived_on").alias("arrived_on"), F.max("released_on").alias("released_on"))
    for spec in TABLES:
        arriving = T.StructType([*spec.struct_type().fields, T.StructField("arrived_on", T.DateType())])
        waiting = read_waiting(spark, warehouse_dir, spec.name, arriving)
        if waiting is not None:
            found = found.unionByName(waiting.select(F.lit(spec.name).alias("table_name"), row_key(spec).alias("row_key"), "arrived_on",
                                                     F.lit(None).cast("date").alias("released_on")))
    return found
