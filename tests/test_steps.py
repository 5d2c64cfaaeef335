"""Single build steps on the small made-up case."""

from ordermart.plans import steps, warehouse
from ordermart.schema import ORDER_DOCS_SCHEMA
from tests.docs import golden_docs, to_df


def test_flat_extract_has_one_row_per_line_and_review(spark):
    flat = steps.flatten_orders(to_df(spark, golden_docs()))
    assert len(flat.columns) == 90
    rows = flat.collect()
    assert len(rows) == 6
    assert sum(1 for r in rows if r["product_id"] is None) == 1          # the order without lines
    assert sum(1 for r in rows if r["product_review_rating"] is not None) == 2
    # Fields the documents carry are filled, the others are typed nulls.
    ada = [r for r in rows if r["order_id"] == 20][0]
    assert ada["customer_address_coordinates_lat"] == 42.3600825
    assert ada["customer_password"] == "made-up-secret"
    assert ada["customer_maidenName"] is None and ada["product_meta_barcode"] is None


def test_projected_extract_leaves_sensitive_fields_out(spark):
    used = steps.project_columns(steps.flatten_orders(to_df(spark, golden_docs())))
    assert len(used.columns) == 36
    assert "customer_password" not in used.columns and "customer_ssn" not in used.columns


def test_conform_and_rename(spark):
    df = spark.createDataFrame([(1, "a", "x")], "order_id bigint, customer_email string, extra string")
    out = steps.conform_columns(df, (("order_id", "bigint"), ("customer_email", "string"), ("missing", "int")))
    assert out.columns == ["order_id", "customer_email", "missing"]
    assert tuple(out.first()) == (1, "a", None)
    assert steps.rename_columns(out).columns == ["order_id", "email", "missing"]


def test_explode_tags_and_lookups(spark):
    docs = to_df(spark, golden_docs())
    tags = sorted(tuple(r) for r in steps.explode_tags(docs).collect())
    assert tags == [(10, 0, 0, 3, "beauty"), (20, 0, 0, 5, "mascara"), (20, 0, 1, 5, "\tbeauty ")]
    assert sorted(r[0] for r in steps.distinct_tags(docs).collect()) == ["beauty", "mascara"]
    looked = {(r["order_id"], r["tag_pos"]): r["tag_id"]
              for r in steps.lookup_tag(docs, warehouse.build_dim_tag(docs)).collect()}
    assert looked == {(10, 0): 1, (20, 0): 2, (20, 1): 1}


def test_keys_and_first_rows(spark):
    docs = to_df(spark, golden_docs())
    assert sorted(tuple(r) for r in steps.surrogate_keys(docs).collect()) == [(1, 20), (2, 10), (3, 30)]
    firsts = {r["product_id"]: r["price"] for r in steps.first_per_key(docs).collect()}
    assert firsts == {5: 9.99, 3: 4.0}
    assert sorted(tuple(r) for r in steps.unique_names(docs).collect()) == [("audio", 1), ("beauty", 1)]
    assert len(steps.distinct_rows(docs).collect()) == 3


def test_empty_documents(spark):
    empty = spark.createDataFrame([], ORDER_DOCS_SCHEMA)
    assert steps.flatten_orders(empty).count() == 0
    assert steps.explode_tags(empty).count() == 0
