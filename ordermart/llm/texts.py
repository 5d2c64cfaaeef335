"""Shared plumbing of the text operators: batched text mapping and bounded piece memos."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: A word is a run of characters other than ASCII white space.
WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: Texts handled together inside a task; bounds the memory that a batch takes.
TEXTS_AT_ONCE = 256


def map_texts(
    docs: DataFrame,
    handle: Callable[[list[str]], Iterable[pa.Array]],
    fields: list[StructField],
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: its id and the columns that `handle` makes of a list of texts.

    A null text counts as empty. Other columns of `docs` are not read.
    """
    schema = StructType([StructField(id_column, docs.schema[id_column].dataType), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                made = handle(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), *made], names=schema.names)

    return text_rows(docs, id_column, text_column).mapInArrow(run, schema)


def text_rows(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The id and text columns alone, null texts as empty ones."""
    text = F.coalesce(docs[text_column].cast("string"), F.lit(""))
    return docs.select(docs[id_column].alias(id_column), text.alias("_text"))


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file; `folder` defaults to the environment variable TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class PieceMemo:
    """What a slow function gives for pieces of text, remembered within a number of bytes.

    Pieces of over `kept_chars` characters, such as whole sentences of a script without spaces,
    seldom return; they are forgotten when the next pieces are learnt. When the limit is reached
    the memo starts afresh, so frequent pieces soon return and rare ones cannot fill the memory of
    a long-running worker.
    """

    #: Bytes that a remembered piece takes at most, by itself and for each of its characters.
    PIECE_BYTES, CHAR_BYTES = 250, 40

    def __init__(self, compute: Callable[[list[str]], Iterable], limit_bytes: int = 256 << 20, kept_chars: int = 64):
        self.compute, self.limit_bytes, self.kept_chars = compute, limit_bytes, kept_chars
        self.known: dict = {}
        self.held_bytes = 0
        self.passing: list[str] = []

    def weigh(self, pieces: list[str]) -> int:
        return self.PIECE_BYTES * len(pieces) + self.CHAR_BYTES * sum(map(len, pieces))

    def learn(self, pieces: set[str]) -> dict:
        """The memo, holding every one of `pieces` until the next call."""
        for piece in self.passing:
            del self.known[piece]
        new = [piece for piece in pieces if piece not in self.known]
        self.passing = [piece for piece in new if len(piece) > self.kept_chars]
        added = self.weigh(new) - self.weigh(self.passing)
        if self.held_bytes + added > self.limit_bytes:
            self.known.clear()
            new = list(pieces)
            self.passing = [piece for piece in new if len(piece) > self.kept_chars]
            self.held_bytes, added = 0, self.weigh(new) - self.weigh(self.passing)
        self.held_bytes += added
        self.known.update(zip(new, self.compute(new), strict=True))
        return self.known
