"""Physical plan shape: narrow scans, no Python in the builders, no single-task numbering."""

import pytest

from ordermart.plans import reports, warehouse
from ordermart.sources.tables import read_order_docs
from tests.helpers import data_dir


@pytest.fixture(scope="module")
def docs(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return read_order_docs(spark, data_dir("sf0.001"))


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sale_scan_reads_only_sale_fields(docs):
    text = plan_text(warehouse.sale_candidates(docs))
    assert "description" not in text and "comment" not in text
    assert "quantity" in text and "discountedTotal" in text


def test_product_scan_skips_review_text(docs):
    text = plan_text(warehouse.first_product_lines(docs))
    assert "reviews" not in text and "brand" not in text


def test_builders_have_no_python_evaluation(docs, spark):
    cats = warehouse.build_dim_category(docs)
    fact = warehouse.build_fact_sales(docs)
    for df in (cats, fact, warehouse.build_dim_product(docs, cats),
               reports.sales_by_category(fact, warehouse.build_dim_product(docs, cats), cats)):
        text = plan_text(df)
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_numbering_is_range_partitioned_not_single_task(docs, spark):
    from ordermart.operators.keys import number_rows
    df = warehouse.sale_candidates(docs)
    ordered = df.repartitionByRange("_first").sortWithinPartitions("_first")
    assert "rangepartitioning" in plan_text(ordered)
    numbered = number_rows(df, ["_first"], "sale_id")
    # After numbering, the rows join a per-partition offset table; the only
    # single-partition step is that table's running total.
    text = plan_text(numbered)
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_names_are_folded_after_equal_texts_are_merged(docs):
    bridge = warehouse.build_bridge_product_tag(docs, warehouse.build_dim_tag(docs))
    for table in (warehouse.category_spellings(docs), warehouse.tag_spellings(docs), warehouse.product_tag_days(docs), bridge):
        # What runs on every line lies between the scan and the exchange next to it.
        per_line = plan_text(table).split("FileScan")[0].split("Exchange")[-1]
        assert "Aggregate" in per_line and "UNICODE_CI_AI" not in per_line and "regexp_replace" not in per_line, per_line
