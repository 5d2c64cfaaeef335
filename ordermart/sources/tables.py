"""Parquet landing tables: one dataset per table name inside a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.schema import ORDER_DOCS_SCHEMA


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_order_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Landed order documents with the declared nested schema.

    Reading with the declared schema (not the file's) keeps every job's types
    fixed and lets the Parquet reader skip unused nested fields.
    """
    return spark.read.schema(ORDER_DOCS_SCHEMA).parquet(table_path(folder, "order_docs"))
