"""CSV and JDBC sinks and the JSON Lines feed, on made-up rows."""

import json
import uuid

import pytest

from ordermart.session import scratch_path
from ordermart.sources import csv

TRICKY = [(1, "  lead", "trail  ", "q\"uote", None, 1),
          (2, "", "back\\slash", "line\nbreak", "o'neil", None),
          (3, "日本", "NA", "null", "", 3),
          (4, "\u0000", " ", "\r\n", "\"", 4)]
DDL = "id bigint, a string, b string, c string, d string, n bigint"


def test_csv_round_trip_keeps_values(spark):
    df = spark.createDataFrame(TRICKY, DDL)
    path = scratch_path(spark, "csv")
    csv.write_csv(df, path)
    back = csv.read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(TRICKY)
    path2 = scratch_path(spark, "csv")
    csv.write_csv(back, path2)
    assert sorted(map(tuple, csv.read_csv(spark, path2, df.schema).collect())) == sorted(TRICKY)
    with pytest.raises(Exception):
        csv.write_csv(df, path)
    csv.write_csv(df.limit(1), path, "overwrite")
    assert csv.read_csv(spark, path, df.schema).count() == 1


def test_csv_inference(spark):
    df = spark.createDataFrame([(1, "1.5", ""), (2, "2.5", "x")], "id int, v string, s string")
    path = scratch_path(spark, "csv")
    csv.write_csv(df, path)
    back = csv.read_csv(spark, path)
    assert dict(back.dtypes) == {"id": "int", "v": "double", "s": "string"}
    assert [r.s for r in back.orderBy("id").collect()] == [None, "x"]


# Made-up landing lines: a byte order mark, a truncated body, non-objects,
# an id sent as text, a wrong-typed field and a repeated line.
FEED = [("f1", 1, '﻿{"id": 1, "products": [{"id": 5, "reviews": [{}, {}]}], "customer": {"id": 7}}'),
        ("f1", 2, '{"id": 2, "products": [{"id": 5, "pri'),
        ("f1", 3, "[]"),
        ("f1", 4, "null"),
        ("f1", 5, "   "),
        ("f1", 6, '{"id": "3", "products": null, "customer": {"id": "7"}}'),
        ("f1", 7, '{"id": 4, "total": "abc", "channel": "web"}'),
        ("f1", 8, '{"id": 4, "total": "abc", "channel": "web"}'),
        ("f2", 1, '{"id": 4, "total": "abc", "channel": "web"}'),
        ("f2", 2, '{"id": 5.5}')]
