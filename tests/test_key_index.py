"""The index of stored keys, on made-up keys."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from ordermart.operators.key_index import SLICES, KeyIndex


def keys(spark, *numbers):
    return spark.createDataFrame([(None if n is None else f"key{n}",) for n in numbers], "_key string")


@pytest.fixture
def index(spark, tmp_path):
    return KeyIndex(spark, f"{tmp_path}/table", f"{tmp_path}/index", "k", files_at_once=3)


def store(spark, index, first, last):
    spark.range(first, last).select(F.concat(F.lit("key"), "id").alias("k"), F.col("id").alias("other")).coalesce(1).write.mode("append").parquet(index.table_dir)


def held(index, wanted):
    asked = {row[0] for row in wanted.collect()}
    return sorted(row[0] for row in index.held(wanted).distinct().collect() if row[0] in asked)


def test_only_slices_that_keys_can_hit_are_read(spark, index):
    assert index.held(keys(spark, 1)) is None
    for first in range(0, 30_000, 10_000):
        store(spark, index, first, first + 10_000)
    assert held(index, keys(spark, 5, 29_999, 30_000, None)) == ["key29999", "key5"]
    assert len(index.slices_of(keys(spark, 5, 29_999))) == 2
    found = index.held(keys(spark, 5, 29_999))
    assert 0 < len([f for f in found.inputFiles() if "slice=" in f]) <= 2 < SLICES
    # New keys are told by the filters alone; a few may be mistaken for stored ones.
    assert len(index.slices_of(keys(spark, *range(40_000, 41_000)))) < 20


def test_files_count_whether_indexed_or_not(spark, index):
    for number in range(7):
        store(spark, index, number * 10, number * 10 + 10)
        assert held(index, keys(spark, *range(0, 100, 7))) == sorted(f"key{n}" for n in range(0, number * 10 + 10, 7))


def test_a_stopped_build_does_not_count(spark, index, tmp_path):
    for number in range(3):
        store(spark, index, number, number + 1)
    finished, index.files_dir = index.files_dir, f"{tmp_path}/plain/files"
    (tmp_path / "plain").write_text("no folder can be made here")
    with pytest.raises(Py4JJavaError):
        index.add_files(spark.read.parquet(index.table_dir).inputFiles())
    index.files_dir = finished
    assert held(index, keys(spark, 0, 1, 2, 3)) == ["key0", "key1", "key2"]
