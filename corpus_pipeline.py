"""Turn raw documents into packed training sequences, stage by stage.

Every stage takes all documents that the one before kept. The first three drop documents and
keep the columns of `documents`; the last one packs what is left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.packing import packed_sequences
from ordermart.llm.quality_classifier import quality_model, scorer
from ordermart.llm.quality_rules import keep_good_texts
from ordermart.llm.simhash import near_duplicates
from ordermart.session import scratch_path
from ordermart.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return keep_good_texts(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model deems more likely good than not."""
    score = scorer(quality_model(spark, data_dir))
    return docs.where(score("text") >= 0.5)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id.

    Rows are told apart by a key of their own, since ids may be null or repeated. The keyed rows are
    written, so that every reader sees the same keys. A document without id stays only if its group has no ids.
    """
    path = scratch_path(spark, "keyed-documents")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    keyed = spark.read.parquet(path)
    groups = near_duplicates(keyed, id_column="_row").select("_row", "component_id")
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = groups.join(keyed.select("_row", "doc_id"), "_row").groupBy("component_id").agg(F.min(rank)["_row"].alias("_row"))
    others = groups.select("_row").join(first, "_row", "left_anti")
    return keyed.join(others, "_row", "left_anti").select(docs.columns)


def best_fit_packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The places of all documents in training sequences."""
    return packed_sequences(spark, docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near dedup", near_dedup),
    ("best-fit packing", best_fit_packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`; each one's result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
