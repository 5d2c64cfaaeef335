"""Versions of a folder of tables: what a reader sees changes for all tables at once.

A version is a list of files for each table. Its files are written first and its list last, so a
write that stops half-way changes nothing for readers, and running it again completes it. Files are
never overwritten or deleted; earlier versions stay readable by number.

Loads append files to a table's own folder. A version can take such files in, rewritten into few;
those appended later are read beside it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A file of a version, or with ``taken`` one of the table's own folder that the version stands for.
LISTED = "table_name string, path string, taken boolean, number int"

#: Compacted files hold about so many bytes.
FILE_BYTES = 64 << 20


def _lists(folder: str) -> str:
    return f"{folder.rstrip('/')}/_versions"


def _read(spark: SparkSession, paths: list[str], schema: T.StructType | str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(*paths)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def latest_version(spark: SparkSession, folder: str) -> int:
    """The number of the newest version, 0 without any."""
    listed = _read(spark, [_lists(folder)], LISTED)
    return (listed.agg(F.max("number")).first()[0] if listed is not None else None) or 0


def publish(tables: Mapping[str, DataFrame], folder: str, taken: Mapping[str, Iterable[str]] | None = None) -> int:
    """Write all tables and let readers see them together; returns the number of the new version.

    ``taken`` names files of the tables' own folders whose rows the new version holds.
    """
    spark = next(iter(tables.values())).sparkSession
    number, attempt = latest_version(spark, folder) + 1, uuid.uuid4().hex
    # One row per file: as many names as Spark lists on the driver to read the tables.
    rows = [(name, path, True) for name, paths in (taken or {}).items() for path in paths]
    for name, table in tables.items():
        path = f"{folder.rstrip('/')}/_version_files/{attempt}/{name}"
        table.write.parquet(path)
        rows += [(name, file, False) for file in spark.read.schema(table.schema).parquet(path).inputFiles()]
    listed = spark.createDataFrame(rows, "table_name string, path string, taken boolean")
    listed.coalesce(1).write.mode("errorifexists").parquet(f"{_lists(folder)}/number={number}")
    return number


def read_version(spark: SparkSession, folder: str, name: str, schema: T.StructType, number: int | None = None) -> DataFrame | None:
    """A table as a version holds it, or as readers see it now; None where there is no such table.

    Without a number, files that loads appended after the newest version count too.
    """
    appended = _read(spark, [f"{folder.rstrip('/')}/{name}"], schema) if number is None else None
    listed = _read(spark, [_lists(folder)], LISTED)
    if listed is None:
        return appended
    chosen = latest_version(spark, folder) if number is None else number
    files = listed.where((F.col("number") == chosen) & (F.col("table_name") == name)).select("path", "taken").collect()
    taken = {row.path for row in files if row.taken}
    paths = [row.path for row in files if not row.taken]
    paths += [path for path in (appended.inputFiles() if appended is not None else []) if path not in taken]
    return _read(spark, paths, schema) if paths else appended


def compact(spark: SparkSession, folder: str, schemas: Mapping[str, T.StructType], file_bytes: int = FILE_BYTES) -> int:
    """Rewrite what readers see now into few files, as a new version; returns its number.

    A table gets at most one file for each full ``file_bytes`` that it takes, one at least. Readers who
    began earlier finish on the old files, which stay. A load may run at the same time: what it
    appends after the tables were listed is read beside the new version.
    """
    tables, taken = {}, {}
    for name, schema in schemas.items():
        now = read_version(spark, folder, name, schema)
        if now is None:
            continue
        files = now.inputFiles()
        own = _read(spark, [f"{folder.rstrip('/')}/{name}"], schema)
        taken[name] = sorted(set(files) & set(own.inputFiles())) if own is not None else []
        taken[name] += _taken_before(spark, folder, name)
        # One row per file: no file is opened to learn its length.
        size = spark.read.format("binaryFile").load(files).agg(F.sum("length")).first()[0] if files else 0
        tables[name] = now.coalesce(max(1, size // file_bytes))  # merges files without a shuffle
    return publish(tables, folder, taken) if tables else latest_version(spark, folder)


def _taken_before(spark: SparkSession, folder: str, name: str) -> list[str]:
    listed = _read(spark, [_lists(folder)], LISTED)
    if listed is None:
        return []
    newest = listed.where((F.col("number") == latest_version(spark, folder)) & (F.col("table_name") == name) & F.col("taken"))
    return [row.path for row in newest.select("path").collect()]
