"""Find out which of some keys a stored table holds, without reading all that it holds.

The index keeps the table's keys in slices by hash, and for each small range of hashes a Bloom
filter: a bitmap in which every key sets a few bits. A load first asks the filters and then reads
only the slices that one of its keys can lie in.

The index follows the table and is never needed to be right: it names the files whose keys it
holds, and keys of any other file are read from the table. So a load that stops half-way leaves
nothing to mend. Files are indexed together once there are enough of them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Folders that keys are dealt into, and hash ranges with a filter of their own. Filters hold 32,768 bits.
SLICES, RANGES = 256, 65_536
FILTER_BITS, BITS_PER_KEY = 32_768, 4

#: So many files are read as they are before they are indexed.
FILES_AT_ONCE = 64


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows at a path, none if it does not exist."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def _range(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(RANGES)).cast("int")


def _bits(key: Column) -> Column:
    """The bits that a key sets in the filter of its range."""
    return F.array(*[F.pmod(F.xxhash64(key, F.lit(n)), F.lit(FILTER_BITS)) for n in range(BITS_PER_KEY)])


def _is_set(bitmap: Column, bit: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.get(F.array(*[byte.bitwiseAND(1 << n) != 0 for n in range(8)]), (bit % 8).cast("int"))


class KeyIndex:
    """The index at ``index_dir`` of the text column ``column`` of the Parquet table at ``table_dir``."""

    def __init__(self, spark: SparkSession, table_dir: str, index_dir: str, column: str, files_at_once: int = FILES_AT_ONCE):
        self.spark, self.table_dir, self.column, self.files_at_once = spark, table_dir, column, files_at_once
        self.keys_dir, self.filters_dir, self.files_dir = (f"{index_dir.rstrip('/')}/{part}" for part in ("keys", "filters", "files"))

    def _stored(self, files: list[str]) -> DataFrame:
        return self.spark.read.schema(f"{self.column} string").parquet(*files).select(F.col(self.column).alias("_key")).where("_key IS NOT NULL")

    def _finished(self) -> DataFrame:
        """The files that are indexed and the build that did it; a build counts once its files are written."""
        return _read(self.spark, self.files_dir, "file string, build string")

    def add_files(self, files: list[str]) -> None:
        """Index the keys of the given files of the table."""
        build = F.lit(uuid.uuid4().hex).alias("build")
        keys = self._stored(files).distinct().withColumn("range", _range(F.col("_key")))
        sliced = keys.select("_key", build, (F.col("range") % SLICES).alias("slice"))
        sliced.repartition("slice").write.mode("append").partitionBy("slice").parquet(self.keys_dir)
        bits = keys.select("range", F.explode(_bits(F.col("_key"))).alias("bit"))
        bits.groupBy("range").agg(F.bitmap_construct_agg("bit").alias("bitmap")).select("range", "bitmap", build).write.mode("append").parquet(self.filters_dir)
        self.spark.createDataFrame([(file,) for file in files], "file string").select("file", build).coalesce(1).write.mode("append").parquet(self.files_dir)

    def slices_of(self, wanted: DataFrame) -> list[int]:
        """The slices that may hold one of the ``wanted`` keys (column ``_key``); at most SLICES numbers."""
        builds = self._finished().select("build").distinct()
        filters = _read(self.spark, self.filters_dir, "range int, bitmap binary, build string").join(F.broadcast(builds), "build")
        asked = wanted.where("_key IS NOT NULL").select(_range(F.col("_key")).alias("range"), _bits(F.col("_key")).alias("bits"))
        merged = filters.join(asked.select("range").distinct(), "range", "left_semi").groupBy("range").agg(F.bitmap_or_agg("bitmap").alias("bitmap"))
        hit = asked.join(merged, "range").where(F.forall("bits", lambda bit: _is_set(F.col("bitmap"), bit)))
        return sorted(row[0] for row in hit.select((F.col("range") % SLICES).alias("slice")).distinct().collect())

    def held(self, wanted: DataFrame) -> DataFrame | None:
        """Stored keys (column ``_key``), among them every one of the ``wanted``; None without a table.

        ``wanted`` is read once or twice and should be written or cheap.
        """
        try:
            files = self.spark.read.schema(f"{self.column} string").parquet(self.table_dir).inputFiles()
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        # One name for each file of the table, which Spark lists on the driver anyway.
        indexed = {row[0] for row in self._finished().select("file").collect()}
        others = sorted(set(files) - indexed)
        if len(others) >= self.files_at_once:
            self.add_files(others)
            indexed, others = indexed | set(others), []
        found = self._stored(others) if others else self.spark.createDataFrame([], "_key string")
        slices = self.slices_of(wanted) if indexed else []
        if slices:
            keys = self.spark.read.schema("_key string, build string").parquet(*[f"{self.keys_dir}/slice={n}" for n in slices])
            found = found.unionByName(keys.join(F.broadcast(self._finished().select("build").distinct()), "build").select("_key"))
        return found
