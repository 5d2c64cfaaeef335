"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

LANDING_TABLES = ("order_docs", "customer_docs", "order_feed", "flat_stage", "wh_category", "wh_tag", "wh_product")


def data_dir(name: str) -> str:
    """A landing folder under the test data root named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def norm(v):
    """A comparable, hashable form of a result value."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v == v else "nan")
    if isinstance(v, float):
        if math.isnan(v):
            return ("float", "nan")
        return ("float", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("dec", str(decimal.Decimal(v).normalize()))
    if isinstance(v, (dt.date, dt.datetime, str, bytes)):
        return v
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def normalized_rows(rows) -> list:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in LANDING_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def diff(a: list, b: list, limit: int = 5) -> str:
    """A short description of the multiset difference of two normalized row lists."""
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"rows {len(a)} vs {len(b)}; only left: {only_a}; only right: {only_b}"
