"""Score text quality with supervised subword embeddings.

A text is the average of learned vectors, one for each of its words and of the byte n-grams
inside them, all hashed into a fixed number of buckets; a softmax layer turns the average
into a probability. Vectors and layer are trained together by stochastic gradient descent in
numpy, on a bounded number of labelled texts. As the layer is linear, a trained model needs
one number per bucket to score with.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.sources.tables import read_table

BUCKETS = 1 << 17
GRAM_SIZES = (3, 4, 5)
DIMENSIONS = 16

#: Labelled texts that a model is trained on at most.
TRAINING_TEXTS = 3000

#: Bytes of a text whose features are worked out at once; cuts fall between words where they can.
SPAN_BYTES = 1 << 20

#: An odd multiplier of the rolling hashes, its inverse modulo 2**64, and a mixing constant.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
MIX = 0xD6E8FEB86659FD93

IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


@lru_cache
def powers(base: int) -> np.ndarray:
    """The powers of `base` from 0 on, modulo 2**64, one for each byte of a span and its ends."""
    found = np.full(SPAN_BYTES + 2, base, np.uint64)
    found[:1] = 1
    return np.multiply.accumulate(found)


def spans(data: bytes) -> Iterator[bytes]:
    """`data` in parts of about SPAN_BYTES, cut at a space if the part has one."""
    start = 0
    while len(data) - start > SPAN_BYTES:
        cut = data.rfind(b" ", start + 1, start + SPAN_BYTES)
        end = cut if cut > 0 else start + SPAN_BYTES
        yield data[start:end]
        start = end
    yield data[start:]


def buckets(data: bytes) -> np.ndarray:
    """The buckets of all features of a text in UTF-8: words, and n-grams that may take in a word's ends."""
    text = np.frombuffer(b" " + data + b" ", np.uint8)
    space = IS_SPACE[text]
    codes = np.where(space, 1, text.astype(np.uint64) + np.uint64(2)).astype(np.uint64)
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1  # word starts and ends in turn
    starts, ends = edge[::2], edge[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers(BASE)[: len(codes)], dtype=np.uint64)])
    found = [(sums[ends] - sums[starts]) * powers(INVERSE)[starts]]
    inner = np.concatenate([[0], np.cumsum(space)])
    for size in GRAM_SIZES:
        count = len(codes) - size + 1
        if count > 0:
            hashed = np.full(count, size, np.uint64)
            for at in range(size):
                hashed = hashed * np.uint64(BASE) + codes[at : at + count]
            whole = inner[size - 1 : size - 1 + count] == inner[1 : 1 + count]  # no space between the first and last byte
            found.append(hashed[whole])
    mixed = np.concatenate(found) * np.uint64(MIX)
    return (mixed >> np.uint64(64 - 17)).astype(np.int32)


@dataclass
class QualityModel:
    """A trained model: what each bucket adds to the log-odds of label 1, and the log-odds of an empty text."""

    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        """The probability of label 1."""
        total, count = 0.0, 0
        for span in spans(text.encode()):
            found = buckets(span)
            total += float(self.weights[found].sum(dtype=np.float64))
            count += len(found)
        odds = self.bias + total / max(count, 1)
        return float(1 / (1 + np.exp(-np.clip(odds, -500, 500))))


def text_features(examples: DataFrame) -> DataFrame:
    """Label, and distinct buckets with their shares of all features, for each row of text and label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                found = np.concatenate([buckets(span) for span in spans((batch.column(0)[at].as_py() or "").encode())])
                own, counts = np.unique(found, return_counts=True)
                share = (counts / max(len(found), 1)).astype(np.float32)
                yield pa.RecordBatch.from_pydict({"label": batch.column(1).slice(at, 1), "bucket": [own], "share": [share]}, schema)

    schema = pa.schema([("label", pa.int32()), ("bucket", pa.list_(pa.int32())), ("share", pa.list_(pa.float32()))])
    rows = examples.select(F.col("text").cast("string"), F.col("label").cast("int"))
    return rows.mapInArrow(run, "label int, bucket array<int>, share array<float>")


def train(examples: DataFrame, *, epochs: int = 12, rate: float = 2.0, seed: int = 7) -> QualityModel:
    """Fit a model to columns text and label (0 or 1) of a bounded number of rows.

    Their features pass through the driver. Without rows every text scores 0.5.
    """
    table = text_features(examples).toArrow()
    labels = table.column("label").to_numpy()
    documents = [(b.values.to_numpy(), s.values.to_numpy()) for b, s in zip(table.column("bucket"), table.column("share"), strict=True)]
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    steps, done = max(1, epochs * len(labels)), 0
    for _ in range(epochs):
        for at in random.permutation(len(labels)):
            own, share = documents[at]
            step = rate * (1 - done / steps)
            done += 1
            mean = share @ vectors[own]
            odds = layer @ mean + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[labels[at]] -= 1
            pull = error @ layer
            layer -= step * np.outer(error, mean)
            bias -= np.float32(0.1 * step) * error
            vectors[own] -= step * np.outer(share, pull)
    return QualityModel(vectors @ (layer[1] - layer[0]), float(bias[1] - bias[0]))


def scorer(model: QualityModel) -> Callable[[Column], Column]:
    """The model as a column function: the probability from 0 to 1 that a text's label is 1.

    Null and empty texts have no features and score what the model gives without any.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(text.as_py() or "") for text in texts], pa.float64())

    return score


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, a third of all: by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_model(spark: SparkSession, data_dir: str, training_texts: int = TRAINING_TEXTS) -> QualityModel:
    """A model trained on the quality labels of documents that are not held out.

    Each labelled id gives one text at most, however often it or its label is repeated.
    """
    labels = read_table(spark, data_dir, "labels").where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
    once = labels.groupBy("doc_id").agg(F.min("quality").alias("label"))
    chosen = once.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_texts)
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    examples = documents.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.min("label").alias("label"))
    return train(examples.orderBy("doc_id"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, and whether each was kept from training."""
    score = scorer(quality_model(spark, data_dir))
    scores = read_table(spark, data_dir, "documents").select("doc_id", score("text").alias("score"))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
