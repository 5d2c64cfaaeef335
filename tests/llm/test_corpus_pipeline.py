from corpus_pipeline import near_dedup


def test_one_document_of_each_group_stays(spark):
    same, near = " ".join(f"word{n}" for n in range(400)), " ".join(f"word{n}" for n in range(399)) + " other"
    rows = [(5, same), (3, same), (3, same), (None, same), (4, near), (None, "no id, one text"), (None, "no id, one text"), (4, "a text that shares its id with a copy")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_dedup(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(3, same), (None, "no id, one text"), (4, "a text that shares its id with a copy")], key=str)
    assert near_dedup(spark, docs.limit(0), "").count() == 0
