"""Loading the warehouse: create, load all or nothing, load with quarantine.

A warehouse is a folder with one Parquet dataset per table name.  Loads stage
every new row (checkpointed to the session's reliable checkpoint folder)
before the first write, check rules on the staged rows, and write parents
before children; ``reload_warehouse`` finishes a load that stopped half-way.
Reviews and sales are stored with ``_row_key``, a digest of their raw values.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.operators.checks import check_all, first_broken_rule, missing_parent_keys
from ordermart.operators.key_index import KeyIndex
from ordermart.operators.keys import broadcast_few
from ordermart.plans import runs
from ordermart.plans.warehouse import build_warehouse
from ordermart.schema import SPECS, TABLES, TableSpec
from ordermart.sources.versions import compact, publish, read_version

#: Tables stored with a digest of their rows' raw values.
WITH_ROW_KEY = ("dim_product_review", "fact_sales")


def table_location(warehouse_dir: str, name: str) -> str:
    return f"{warehouse_dir.rstrip('/')}/{name}"


def quarantine_location(warehouse_dir: str, name: str) -> str:
    return f"{warehouse_dir.rstrip('/')}/_quarantine/{name}"


def read_stored(spark: SparkSession, warehouse_dir: str, name: str) -> DataFrame | None:
    """The stored table as readers see it now, or None when the warehouse does not hold it yet."""
    return read_version(spark, warehouse_dir, name, SPECS[name].struct_type())


def row_key_index(spark: SparkSession, warehouse_dir: str, name: str) -> KeyIndex:
    """The index of the digests that a table of WITH_ROW_KEY holds."""
    return KeyIndex(spark, table_location(warehouse_dir, name), f"{warehouse_dir.rstrip('/')}/_keys/{name}", "_row_key")


def compact_warehouse(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Merge the files that loads left behind into few; no row changes and old files stay readable.

    Returns (table_name, n_rows, files_before, files_after), counted as a new reader finds them.
    """
    def files() -> dict[str, int]:
        return {name: len(table.inputFiles()) for name in SPECS if (table := read_stored(spark, warehouse_dir, name)) is not None}

    before = files()
    compact(spark, warehouse_dir, {name: T.StructType(SPECS[name].struct_type().fields + [T.StructField("_row_key", T.StringType())] * (name in WITH_ROW_KEY))
                                   for name in SPECS})
    after = files()
    rows = [(name, read_stored(spark, warehouse_dir, name).count() if name in after else 0, before.get(name, 0), after.get(name, 0)) for name in SPECS]
    return spark.createDataFrame(rows, "table_name string, n_rows bigint, files_before bigint, files_after bigint")


def publish_load(docs: DataFrame, warehouse_dir: str, publish_tables: Callable[[dict[str, DataFrame], str], int] = publish) -> int:
    """Build the warehouse anew from ``docs`` and publish its valid rows as one version.

    Readers see all nine tables change together. Returns the version's number.
    """
    flagged = flag_rows(build_warehouse(docs))
    return publish_tables({spec.name: stored_columns(flagged[spec.name].where(F.col("_rule").isNull()), spec) for spec in TABLES}, warehouse_dir)


def read_parquet_if_there(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def stored_columns(table: DataFrame, spec: TableSpec) -> DataFrame:
    """A staged table as it is written: the declared columns and the digest of raw values, if any."""
    extra = [c for c in ("_row_key",) if c in table.columns]
    return table.select(*[F.col(c.name).cast(c.type).alias(c.name) for c in spec.columns], *extra)


def refuse_filled(spark: SparkSession, warehouse_dir: str) -> None:
    """Raise ValueError if any warehouse table holds rows."""
    for name in SPECS:
        table = read_stored(spark, warehouse_dir, name)
        if table is not None and not table.isEmpty():
            raise ValueError(f"{table_location(warehouse_dir, name)} holds rows; use reload_warehouse to add new ones")


def describe_tables() -> list[tuple[str, int, str, str, bool]]:
    """(table, position, column, Spark type, nullable) for every declared column."""
    rows = []
    for spec in TABLES:
        for i, field in enumerate(spec.struct_type().fields, start=1):
            rows.append((spec.name, i, field.name, field.dataType.simpleString(), field.nullable))
    return rows


def create_tables(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Create each absent warehouse table, empty and typed; present tables stay as they are.

    Returns the declared columns of the nine tables.  Running it twice
    changes nothing.
    """
    for spec in TABLES:
        if read_stored(spark, warehouse_dir, spec.name) is None:
            spark.createDataFrame([], spec.struct_type()).write.mode("errorifexists") \
                .parquet(table_location(warehouse_dir, spec.name))
    return spark.createDataFrame(
        describe_tables(),
        "table_name string, position int, column_name string, data_type string, nullable boolean")


#: Tables whose keys are generated: numbering has materialized their rows already.
NUMBERED = ("dim_category", "dim_tag", "dim_product_review", "fact_sales")


def stage(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Have every table on reliable storage before anything is written."""
    return {name: df if name in NUMBERED else df.checkpoint(eager=True) for name, df in tables.items()}


def write_tables(tables: dict[str, DataFrame], warehouse_dir: str, mode: str = "append") -> None:
    """Write the public columns of the given tables, parents before children."""
    for spec in TABLES:
        if spec.name in tables:
            stored_columns(tables[spec.name], spec).write.mode(mode).parquet(
                table_location(warehouse_dir, spec.name))


def load_warehouse(docs: DataFrame, warehouse_dir: str) -> DataFrame:
    """Build all nine tables, check every rule, and write only when nothing fails.

    Returns the violations (each distinct row once); when there are any,
    nothing at all is written.  Sensitive customer fields are never selected
    by the builders, so they reach no table. A warehouse that holds rows is refused.
    """
    refuse_filled(docs.sparkSession, warehouse_dir)
    staged = stage(build_warehouse(docs))
    violations = check_all(staged).checkpoint(eager=True)
    if violations.isEmpty():
        write_tables(staged, warehouse_dir)
    return violations


def flag_rows(staged: dict[str, DataFrame], read_once: bool = False) -> dict[str, DataFrame]:
    """Add ``_rule`` to every staged table: the first rule each row breaks.

    A row is also flagged ``foreign_key`` when a non-null foreign key points
    to a parent that is flagged or absent, which carries a quarantine from
    parents to their children. With ``read_once``, tables that are no parents are
    left to be computed by the caller's only use of them.
    """
    flagged: dict[str, DataFrame] = {}
    parents = {fk.parent for spec in TABLES for fk in spec.foreign_keys}
    for spec in TABLES:
        df = staged[spec.name].withColumn("_rule", first_broken_rule(spec, staged[spec.name]))
        for fk in spec.foreign_keys:
            valid = flagged[fk.parent].where(F.col("_rule").isNull())
            missing = missing_parent_keys(df, fk.column, valid, fk.parent_column) \
                .withColumn("_orphan", F.lit(True))
            if spec.name in NUMBERED:
                missing = broadcast_few(missing)
            df = (df.join(missing, F.col(fk.column) == F.col("_fk"), "left")
                    .withColumn("_rule", F.coalesce(F.col("_rule"),
                                                    F.when(F.col("_orphan"), F.lit("foreign_key"))))
                    .drop("_fk", "_orphan"))
        flagged[spec.name] = df if read_once and spec.name not in parents else df.checkpoint(eager=True)
    return flagged


def quarantine_rows(bad: DataFrame, spec: TableSpec) -> DataFrame:
    """Staged rows as the quarantine keeps them: as stored, with table_name and rule."""
    ruled = bad.withColumns({"table_name": F.lit(spec.name), "rule": F.col("_rule")})
    extra = [c for c in ("_row_key",) if c in bad.columns]
    return ruled.select(*[F.col(c.name).cast(c.type).alias(c.name) for c in spec.columns], *extra, "table_name", "rule")


def write_with_quarantine(flagged: dict[str, DataFrame], warehouse_dir: str) -> DataFrame:
    """Append valid rows, set flagged rows aside with their rule; return per-table counts.

    Counts come first (one small job over the materialized tables) so that
    empty appends are skipped.
    """
    spark = next(iter(flagged.values())).sparkSession
    parts = [flagged[spec.name].agg(
        F.count(F.when(F.col("_rule").isNull(), True)).cast("bigint").alias("loaded_rows"),
        F.count(F.col("_rule")).cast("bigint").alias("quarantined_rows"))
        .select(F.lit(spec.name).alias("table_name"), "loaded_rows", "quarantined_rows")
        for spec in TABLES if spec.name in flagged]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = {r["table_name"]: (r["loaded_rows"], r["quarantined_rows"]) for r in union.collect()}
    for spec in TABLES:
        if spec.name not in flagged:
            continue
        df = flagged[spec.name]
        loaded, quarantined = counts[spec.name]
        if loaded or read_stored(spark, warehouse_dir, spec.name) is None:
            stored_columns(df.where(F.col("_rule").isNull()), spec).write.mode("append").parquet(
                table_location(warehouse_dir, spec.name))
        if quarantined:
            bad = df.where(F.col("_rule").isNotNull())
            quarantine_rows(bad, spec).write.mode("append").parquet(quarantine_location(warehouse_dir, spec.name))
    return spark.createDataFrame([(name, *counts[name]) for name in counts],
                                 "table_name string, loaded_rows bigint, quarantined_rows bigint")


def load_warehouse_quarantine(docs: DataFrame, warehouse_dir: str) -> DataFrame:
    """Load the valid rows of all nine tables; quarantine violating rows and their dependents.

    Returns (table_name, loaded_rows, quarantined_rows) for all nine tables.
    A warehouse that holds rows is refused.
    """
    refuse_filled(docs.sparkSession, warehouse_dir)
    flagged = flag_rows(build_warehouse(docs))
    return write_with_quarantine(flagged, warehouse_dir)


def load_runs(docs: DataFrame, warehouse_dir: str, n_runs: int) -> list[tuple[int, str, dict[str, int]]]:
    """Load the runs of ``docs``, numbered from 0 in column ``_run``, into a warehouse that may hold rows.

    Inserts only rows that are new and valid; rows that break a rule go to the
    quarantine, each once however often it arrives. Returns per run and table
    the number of inserted, skipped and quarantined rows.
    """
    spark = docs.sparkSession
    stored = {name: read_stored(spark, warehouse_dir, name) for name in SPECS}
    row_keys = {name: row_key_index(spark, warehouse_dir, name) for name in WITH_ROW_KEY}
    # Every table is settled and materialized before the first write, so the
    # appends below never feed back into the rows being computed.
    settled = runs.settle_runs(docs, stored, row_keys)
    counts = runs.audit(spark, settled, n_runs)
    for spec in TABLES:
        totals = {status: sum(c.get(status, 0) for _, name, c in counts if name == spec.name)
                  for status in (runs.INSERTED, runs.QUARANTINED)}
        if totals[runs.INSERTED] or stored[spec.name] is None:
            stored_columns(settled.inserted(spec.name), spec).write.mode("append").parquet(table_location(warehouse_dir, spec.name))
        if totals[runs.QUARANTINED]:
            _add_to_quarantine(quarantine_rows(settled.quarantined(spec.name), spec), quarantine_location(warehouse_dir, spec.name))
    return counts


def _add_to_quarantine(rows: DataFrame, path: str) -> None:
    """Append the rows that the quarantine at ``path`` does not hold yet."""
    content = F.sha2(F.to_json(F.struct(*rows.columns)), 256).alias("_content")
    new = rows.distinct()
    held = read_parquet_if_there(rows.sparkSession, path, rows.schema)
    if held is not None:
        new = new.select("*", content).join(held.select(content), "_content", "left_anti").drop("_content").checkpoint()
    new.write.mode("append").parquet(path)


def reload_warehouse(docs: DataFrame, warehouse_dir: str) -> DataFrame:
    """Load documents into a warehouse that already holds rows, as one run.

    Only new rows are inserted; stored rows and keys stay, and new keys
    continue after the stored maximum.  Returns (table_name, stored_rows,
    loaded_rows, quarantined_rows).
    """
    spark = docs.sparkSession
    tables = {name: read_stored(spark, warehouse_dir, name) for name in SPECS}
    before = {name: table.count() if table is not None else 0 for name, table in tables.items()}
    counts = load_runs(docs.withColumn(runs.RUN, F.lit(0)), warehouse_dir, 1)
    rows = [(name, before[name], c.get(runs.INSERTED, 0), c.get(runs.QUARANTINED, 0)) for _, name, c in counts]
    return spark.createDataFrame(rows, "table_name string, stored_rows bigint, loaded_rows bigint, quarantined_rows bigint")


def seed_warehouse(tables: dict[str, DataFrame], warehouse_dir: str) -> None:
    """Write already loaded tables (for example a snapshot) into an empty warehouse."""
    write_tables(tables, warehouse_dir, mode="errorifexists")


AUDIT = ("batch_date date, table_name string, offered_rows bigint, inserted_rows bigint, "
         "skipped_rows bigint, quarantined_rows bigint")


def load_daily_batches(docs: DataFrame, warehouse_dir: str) -> DataFrame:
    """Load every ``batch_date`` not yet loaded, each as a run of its own, oldest first.

    Finished batches are recorded under ``_batches``; a later call skips them.
    A stopped load is repeated, which adds only what is missing. Returns the
    audit of all loaded batches: per batch and table the rows offered, inserted,
    skipped as already stored, and quarantined.
    """
    spark = docs.sparkSession
    progress_dir = f"{warehouse_dir.rstrip('/')}/_batches"
    progress = read_parquet_if_there(spark, progress_dir, AUDIT)
    done = {r[0] for r in progress.select("batch_date").distinct().collect()} if progress is not None else set()
    # One row per calendar day: a bounded list for the driver.
    batches = sorted({r[0] for r in docs.select("batch_date").distinct().collect()} - done)
    if batches:
        run = (F.array_position(F.lit(batches), F.col("batch_date")) - 1).cast("int")
        counts = load_runs(docs.where(F.col("batch_date").isin(batches)).withColumn(runs.RUN, run), warehouse_dir, len(batches))
        rows = [(batches[at], name, sum(c.values()), c.get(runs.INSERTED, 0), c.get(runs.SKIPPED, 0), c.get(runs.QUARANTINED, 0))
                for at, name, c in counts]
        spark.createDataFrame(rows, AUDIT).coalesce(1).write.mode("append").parquet(progress_dir)
    found = read_parquet_if_there(spark, progress_dir, AUDIT)
    return found if found is not None else spark.createDataFrame([], AUDIT)
