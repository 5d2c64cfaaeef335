"""Versions of tables and compaction, on made-up rows and a small warehouse."""

import pytest

from ordermart.plans import load
from ordermart.schema import SPECS
from ordermart.session import scratch_path
from ordermart.sources import versions
from ordermart.sources.versions import compact, latest_version, publish, read_version
from tests.docs import golden_docs, to_df


def test_tables_appear_together(spark, tmp_path):
    folder, one = str(tmp_path), spark.range(3)

    def seen(name, number=None):
        table = read_version(spark, folder, name, one.schema, number)
        return None if table is None else table.count()

    with pytest.raises(AttributeError):
        publish({"a": one, "b": None}, folder)
    assert (latest_version(spark, folder), seen("a"), seen("b")) == (0, None, None)
    assert publish({"a": one, "b": one}, folder) == 1
    with pytest.raises(AttributeError):
        publish({"a": spark.range(5), "b": None}, folder)
    assert (seen("a"), seen("b")) == (3, 3)
    assert publish({"a": spark.range(5), "b": spark.range(0)}, folder) == 2
    assert (seen("a"), seen("b"), seen("a", 1), seen("b", 1)) == (5, 0, 3, 3)


def test_many_small_loads_end_in_few_files(spark, tmp_path):
    folder, schemas = str(tmp_path), {"t": spark.range(1).schema}
    for number in range(20):
        spark.range(number, number + 1).coalesce(1).write.mode("append").parquet(f"{folder}/t")
    old = read_version(spark, folder, "t", schemas["t"])
    for extra in (0, 1, 2):
        compact(spark, folder, schemas)
        now = read_version(spark, folder, "t", schemas["t"])
        assert len(now.inputFiles()) == 1
        assert sorted(r.id for r in now.collect()) == list(range(20 + extra))
        spark.range(20 + extra, 21 + extra).coalesce(1).write.mode("append").parquet(f"{folder}/t")
    assert old.count() == 20
    assert read_version(spark, folder, "t", schemas["t"]).count() == 23


def test_compaction_merges_files_without_a_shuffle(spark, tmp_path, monkeypatch):
    spark.range(1000).repartition(10).write.parquet(f"{tmp_path}/t")
    written = {}
    monkeypatch.setattr(versions, "publish", lambda tables, folder, taken: written.update(tables))
    compact(spark, str(tmp_path), {"t": spark.range(1).schema})
    assert "Exchange" not in written["t"]._jdf.queryExecution().executedPlan().toString()
    assert written["t"].rdd.getNumPartitions() == 1 and written["t"].count() == 1000


def test_compaction_gives_a_file_for_each_full_size(spark, tmp_path):
    spark.range(4000).repartition(8).write.parquet(f"{tmp_path}/t")
    size = sum(file.stat().st_size for file in (tmp_path / "t").glob("*.parquet"))
    compact(spark, str(tmp_path), {"t": spark.range(1).schema}, file_bytes=size // 3)
    now = read_version(spark, str(tmp_path), "t", spark.range(1).schema)
    assert len(now.inputFiles()) == 3 and now.count() == 4000


def test_a_compacted_warehouse_takes_further_loads(spark):
    wh, docs = scratch_path(spark, "wh"), to_df(spark, golden_docs())
    load.reload_warehouse(docs.limit(1), wh)
    before = {name: load.read_stored(spark, wh, name).collect() for name in SPECS}
    counts = {r.table_name: r for r in load.compact_warehouse(spark, wh).collect()}
    assert all(r.files_after == 1 and r.n_rows == len(before[name]) for name, r in counts.items())
    assert {name: sorted(load.read_stored(spark, wh, name).collect(), key=repr) for name in SPECS} == {name: sorted(rows, key=repr) for name, rows in before.items()}
    load.reload_warehouse(docs, wh)
    assert {r.loaded_rows for r in load.reload_warehouse(docs, wh).collect()} == {0}
    whole = scratch_path(spark, "wh")
    load.reload_warehouse(docs, whole)
    assert load.read_stored(spark, wh, "fact_sales").count() == load.read_stored(spark, whole, "fact_sales").count()
