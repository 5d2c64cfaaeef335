"""Append-only, batch-id-keyed tables for foreachBatch sinks.

Every micro-batch attempt writes into its own new folder
``<table>/batch_id=<id>/attempt=<uuid>`` and nothing is ever overwritten or
deleted.  A commit marker ``_commits/batch_id=<id>/attempt=<uuid>`` is
written last; readers take only committed attempts, so an attempt cut short
by a failure is ignored and the re-run batch writes a fresh attempt.

Keyed state is merged on read: a batch appends the new versions of the keys
it touched, and readers keep, per key, the version of the latest committed
batch (or the smallest position, for "first seen" state).
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def new_attempt() -> str:
    """A fresh attempt id; the letter prefix keeps partition discovery reading it as text."""
    return "a" + uuid.uuid4().hex


def _path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def committed(spark: SparkSession, root: str) -> DataFrame | None:
    """(batch_id, attempt) of committed batches: one small row per micro-batch."""
    try:
        marks = spark.read.parquet(_path(root, "_commits"))
    except AnalysisException:
        return None
    return marks.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))


def is_committed(spark: SparkSession, root: str, batch_id: int) -> bool:
    marks = committed(spark, root)
    return marks is not None and not marks.where(F.col("batch_id") == F.lit(batch_id)).isEmpty()


def commit(spark: SparkSession, root: str, batch_id: int, attempt: str) -> None:
    spark.createDataFrame([(batch_id,)], "marker bigint").write.mode("errorifexists").parquet(
        f"{_path(root, '_commits')}/batch_id={batch_id}/attempt={attempt}")


def write_batch(df: DataFrame, root: str, table: str, batch_id: int, attempt: str) -> None:
    """Write this attempt's rows into its own new folder."""
    df.write.mode("errorifexists").parquet(f"{_path(root, table)}/batch_id={batch_id}/attempt={attempt}")


def read_batches(spark: SparkSession, root: str, table: str, before: int | None = None,
                 keep_batch_id: bool = False, schema: T.StructType | str | None = None) -> DataFrame | None:
    """Rows of committed attempts (optionally only of batches with id < ``before``).

    Before the first commit this is an empty table of the given ``schema``, or None without one.
    """
    rows = _committed_rows(spark, root, table, before, keep_batch_id)
    return spark.createDataFrame([], schema) if rows is None and schema is not None else rows


def _committed_rows(spark: SparkSession, root: str, table: str, before: int | None, keep_batch_id: bool) -> DataFrame | None:
    marks = committed(spark, root)
    if marks is None:
        return None
    if before is not None:
        marks = marks.where(F.col("batch_id") < F.lit(before))
    try:
        rows = spark.read.option("basePath", _path(root, table)).parquet(_path(root, table))
    except AnalysisException:
        return None
    # The marker table has one row per micro-batch: a bounded broadcast.
    out = rows.join(F.broadcast(marks), ["batch_id", "attempt"], "left_semi").drop("attempt")
    return out if keep_batch_id else out.drop("batch_id")


def read_latest(spark: SparkSession, root: str, table: str, keys: list[str], schema: str) -> DataFrame:
    """Per key (nulls equal), the row version of the latest committed batch."""
    rows = read_batches(spark, root, table, keep_batch_id=True, schema=f"{schema}, batch_id int")
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "batch_id")


def read_first(spark: SparkSession, root: str, table: str, keys: list[str], position: str,
               values: list[str], schema: str) -> DataFrame:
    """Per key, the values with the smallest ``position`` over all committed batches."""
    rows = read_batches(spark, root, table, schema=schema)
    packed = F.struct(F.col(position).alias(position), *[F.col(v) for v in values])
    return (rows.groupBy(*keys).agg(F.min(packed).alias("_m"))
            .select(*keys, *[F.col(f"_m.{c}").alias(c) for c in (position, *values)]))
