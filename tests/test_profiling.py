"""Document profiles on small made-up cases."""

import copy
import datetime as dt

from ordermart.plans import profiling
from tests.docs import golden_docs, to_df


def test_document_replays_compare_nested_content(spark):
    docs = golden_docs()
    same = copy.deepcopy(docs[0])
    same["batch_date"] = dt.date(2026, 1, 5)
    same["received_at"] = dt.datetime(2026, 1, 4, 9)
    changed = copy.deepcopy(docs[1])
    changed["products"][0]["reviews"] = [{"rating": 1.0, "comment": "made-up change", "date": None,
                                          "reviewerName": None, "reviewerEmail": None}]
    got = sorted(tuple(r) for r in profiling.document_replays(to_df(spark, docs + [same, changed])).collect())
    assert got == [(10, 2, 1, dt.date(2026, 1, 2), dt.date(2026, 1, 2), False),
                   (20, 2, 2, dt.date(2026, 1, 2), dt.date(2026, 1, 5), True)]


def test_reconciliation_flags_disagreeing_totals(spark):
    docs = golden_docs()
    docs[1]["total"] = 15.0
    docs[1]["totalQuantity"] = 3
    docs[1]["totalProducts"] = 1
    docs[0]["total"] = 27.98
    docs[0]["totalQuantity"] = 4
    docs[0]["totalProducts"] = 3
    got = {r["order_id"] for r in profiling.order_total_reconciliation(to_df(spark, docs)).collect()}
    # Order 20 agrees (19.98 + 4 + 4), order 10 agrees, order 30 has null totals against zero sums.
    assert got == {30}


def test_only_likely_replays_are_compared_in_full(spark):
    docs = spark.range(-5000, 5000)
    ids = spark.range(-5000, 5000, 100)
    kept = profiling.likely_among(docs, ids)
    assert {r.id for r in kept.collect()} == set(range(-5000, 5000, 100))
    assert "Exchange hashpartitioning(id" not in kept._jdf.queryExecution().executedPlan().toString()
    assert profiling.likely_among(docs, ids.limit(0)).count() == 0
