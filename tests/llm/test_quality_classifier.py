import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from ordermart.llm import quality_classifier
from ordermart.llm.quality_classifier import QualityModel, buckets, held_out, scorer, spans, train
from tests.llm.conftest import ODD_TEXTS


def made_text(good):
    """A text made up for the test; poor ones have a suffix on some words."""
    return " ".join("".join(random.choices("aeiourstln", k=5)) + ("" if good or random.random() < 0.5 else "zzq") for _ in range(40))


def test_new_words_are_judged_by_their_parts(spark, odd_docs, no_docs):
    random.seed(1)
    examples = spark.createDataFrame([(made_text(n % 4 > 0), int(n % 4 > 0)) for n in range(400)], "text string, label int")
    score = scorer(train(examples))
    fresh = spark.createDataFrame([(n % 2, made_text(n % 2)) for n in range(200)], "label int, text string").select("label", score("text").alias("score"))
    assert fresh.where((F.col("score") >= 0.5) == (F.col("label") == 1)).count() >= 190
    odd = odd_docs.select("doc_id", score("text").alias("score")).collect()
    assert len(odd) == len(ODD_TEXTS) + 2 and all(0 <= row.score <= 1 for row in odd)
    assert len({row.score for row in odd if row.doc_id in (0, 1, 2)}) == 1
    assert no_docs.select(score("text")).count() == 0


def test_without_examples_every_text_scores_half(spark):
    model = train(spark.createDataFrame([], "text string, label int"))
    assert model.score("anything") == model.score("") == 0.5


def test_features_do_not_depend_on_cuts(monkeypatch):
    data = " ".join(random.Random(2).choices(["one", "two", "straße", "x"], k=500)).encode()
    whole = buckets(data)
    monkeypatch.setattr("ordermart.llm.quality_classifier.SPAN_BYTES", 100)
    parts = list(spans(data))
    assert len(parts) > 10 and b"".join(parts) == data
    assert np.isin(np.concatenate([buckets(part) for part in parts]), whole).all()


def test_equal_words_share_a_bucket():
    assert set(buckets(b"ab")) == set(buckets(b"ab\tab"))
    assert len(buckets(b"")) == len(buckets(b" \n")) == 0
    assert QualityModel(np.zeros(1 << 17), 0.0).score("x" * 3_000_000) == 0.5


def test_a_third_is_held_out(spark):
    rows = spark.range(3000).select("id", held_out(F.col("id")).alias("held")).collect()
    assert all(row.held == (zlib.crc32(str(row.id).encode()) % 3 == 1) for row in rows)


def test_repeated_rows_train_once(spark, tmp_path, monkeypatch):
    docs = [(n, f"text {n}") for n in range(20)] + [(2, "text 2")] * 500
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(n, n % 2) for n in range(20)] * 3, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(quality_classifier, "train", lambda examples: examples.count())
    assert quality_classifier.quality_model(spark, str(tmp_path), 5) == 5
