"""Gapless keys and first-row selection."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordermart.operators import keys
from ordermart.operators.keys import first_row_per_key, number_rows


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-1000, max_value=1000), min_size=0, max_size=60, unique=True),
       st.integers(min_value=1, max_value=9))
def test_number_rows_is_gapless_and_follows_order(spark, values, partitions):
    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(partitions)
    rows = number_rows(df, ["v"], "k", start=5).collect()
    got = sorted((r["k"], r["v"]) for r in rows)
    assert got == list(zip(range(5, 5 + len(values)), sorted(values)))


def test_number_rows_does_not_depend_on_shuffle_partitions(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 1009).alias("v")).distinct()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    for n in ("1", "3", "16"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        results.append(sorted(map(tuple, number_rows(df, ["v"], "k").collect())))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]


def test_first_row_per_key_takes_smallest_position(spark):
    df = spark.createDataFrame([(1, 3, "c"), (1, 1, "a"), (1, 2, "b"), (2, 5, "x"), (None, 1, "n")],
                               "k int, pos int, v string")
    got = sorted(map(tuple, first_row_per_key(df, ["k"], "pos", ["v"]).collect()), key=repr)
    assert got == sorted([(1, 1, "a"), (2, 5, "x"), (None, 1, "n")], key=repr)


def test_rows_joined_with_few_keys_stay_where_they_are(spark, monkeypatch):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for most, moved in ((3, False), (2, True)):
            monkeypatch.setattr(keys, "FEW_KEYS", most)
            joined = spark.range(100).join(keys.broadcast_few(spark.range(3)), "id")
            assert ("SortMergeJoin" in joined._jdf.queryExecution().executedPlan().toString()) == moved
            assert joined.count() == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
