import hashlib

from pyspark.sql import functions as F

from ordermart.llm.secret_scan import document_secrets, scan_secrets

# All credentials here are made up for the tests.
COPIED, OWN = "aB3dE5fG7hJ9kL1mN3pQ", "zY8xW6vU4tS2rQ0pO9nM"


def findings(df):
    return sorted((r[0], [(f.kind, f.start, f.end, f.n_repositories, f.n_owners, f.live) for f in r.findings]) for r in df.collect())


def test_values_of_one_owner_are_live(spark):
    rows = [
        ("r1", "o1", 1, f"see {COPIED} and token = 'hunter22'"),
        ("r2", "o2", 2, f"see {COPIED} there"),
        ("r3", "o1", 3, f"mine: {OWN}"),
        ("r4", "o1", 4, f"😀 {OWN} PassWord:hunter22; secret=abc"),
        ("r4", "o1", 5, "clean text with some/long/path-of-words/and-1-number"),
    ]
    docs = spark.createDataFrame(rows, "repo string, owner string, doc_id long, text string")
    assert findings(scan_secrets(docs, "repo", "owner")) == [
        (1, [("assign", 29, 46, 2, 1, True)]),
        (2, []),
        (3, [("mixed", 6, 26, 2, 1, True)]),
        (4, [("mixed", 2, 22, 2, 1, True), ("assign", 23, 40, 2, 1, True)]),
        (5, []),
    ]


def test_known_forms(spark, tmp_path):
    hexes = "0123456789abcdef01234567"
    texts = [
        f'token = "{hexes}"', f"AKIA{'Q' * 16} AKIA{'Q' * 15}", f"{hexes}{hexes}g{hexes[:-1]}", "api_key==abcdef apikey : 'abc.def'", "ſecret=abcdef toKen=ab", None, "",
    ]
    spark.createDataFrame([(n, t, "s", "x") for n, t in enumerate(texts)], "doc_id long, text string, source string, findings string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in document_secrets(spark, str(tmp_path)).collect()}
    assert {n: r.spans for n, r in got.items()} == {
        0: "assign:0:33,hex:9:33", 1: "access:0:20", 2: "hex:0:48", 3: "assign:0:15,assign:16:33", 4: "", 5: "", 6: "",
    }
    assert [got[0].n_assign, got[0].n_access, got[0].n_hex] == [1, 0, 1]
    assert all(r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest() for r in got.values())


def test_odd_rows(spark, odd_docs, no_docs):
    docs = odd_docs.withColumn("_row", F.lit("x"))
    assert scan_secrets(docs, "lang", "lang").count() == docs.count()
    assert scan_secrets(no_docs, "lang", "lang").count() == 0
    unowned = spark.createDataFrame([(None, "token=abcdefg"), (None, "token=abcdefg")], "doc_id long, text string").withColumn("o", F.lit(None).cast("string"))
    assert findings(scan_secrets(unowned, "o", "o")) == [(None, [("assign", 0, 13, 0, 0, False)])] * 2
