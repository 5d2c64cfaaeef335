"""Pack documents into training sequences by vector best fit.

Every sequence offers three capacities: tokens, documents and attention cost (the
sum of squared piece lengths). A piece goes into the open sequence that has room
in all three and that the rule prefers:

* ``norm``: the smallest weighted norm of what would stay free, in shares of the capacities;
* ``dot``: the largest weighted dot product of the piece's needs and what is free.

Longer pieces are placed first. Pieces are dealt at random into groups of a fixed
size, each packed by one task, so a group's last sequences are the only loss
against packing everything together.
"""

from __future__ import annotations

import json
import math
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

from ordermart.llm.texts import TEXTS_AT_ONCE, PieceMemo, read_tokenizer, text_rows
from ordermart.llm.word_pieces import check_splitting, pieces
from ordermart.session import checkpoint_dir
from ordermart.sources.tables import read_table

#: Pieces packed by one task; its sequences are packed independently of other groups.
GROUP_PIECES = 12_000
GROUP = "_packing_group"


#: Latin letters or points and commas alone: one word to the tokenizer.
ONE_WORD = re.compile("[a-zß-öø-įı-ſ]+|[.,]+")


@lru_cache(maxsize=2)
def word_ids(tokenizer_json: str) -> PieceMemo:
    """A memo of the ids of text pieces, as little-endian 32-bit integers.

    Pieces of one word each are encoded together and told apart by the tokens that end words.
    """
    check_splitting(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    word_end = json.loads(tokenizer_json)["model"]["end_of_word_suffix"]
    ends = np.zeros(tokenizer.get_vocab_size(), bool)
    ends[[number for token, number in tokenizer.get_vocab().items() if token.endswith(word_end)]] = True

    def encode(found: list[str]) -> list[bytes]:
        single = list(map(bool, map(ONE_WORD.fullmatch, found)))
        together = tokenizer.encode_batch_fast([" ".join(compress(found, single))], add_special_tokens=False)[0]
        ids = np.array(together.ids, "<u4")
        packed, cuts = ids.tobytes(), (4 * np.flatnonzero(ends[ids]) + 4).tolist()
        words = iter([packed[start:end] for start, end in pairwise([0, *cuts])])
        others = tokenizer.encode_batch_fast([piece for piece, one in zip(found, single, strict=True) if not one], add_special_tokens=False)
        alone = (np.array(x.ids, "<u4").tobytes() for x in others)
        return [next(words if one else alone) for one in single]

    return PieceMemo(encode)


def token_pieces(
    docs: DataFrame,
    tokenizer_json: str,
    capacity: int,
    end_id: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Documents as token pieces of at most `capacity` tokens.

    A document is its token ids and then `end_id`; only longer documents are cut, into full
    pieces and a last one that may be shorter. Columns: the id, piece (from 0), start (ids of
    the document before the piece), length, and ids_crc32 over the ids as little-endian
    unsigned 32-bit integers. A null text counts as empty and gives the end id alone.
    """
    kind = docs.schema[id_column].dataType
    numbers = [StructField("piece", IntegerType()), *(StructField(x, LongType()) for x in ("start", "length", "ids_crc32"))]
    schema = StructType([StructField(id_column, kind), *numbers])
    step, end = 4 * capacity, end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = word_ids(tokenizer_json)
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                words = [pieces(text) for text in part.column(1).to_pylist()]
                known = memo.learn(set().union(*words))
                rows = []
                for at, own in enumerate(words):
                    ids = b"".join([*map(known.__getitem__, own), end])
                    for piece, start in enumerate(range(0, len(ids), step)):
                        cut = ids[start : start + step]
                        rows.append((at, piece, start // 4, len(cut) // 4, zlib.crc32(cut)))
                at, piece, *rest = zip(*rows, strict=True)
                columns = [part.column(0).take(pa.array(at)), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in rest)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return text_rows(docs, id_column, text_column).mapInArrow(run, schema)


def best_fit(lengths: np.ndarray, capacities: np.ndarray, weights: np.ndarray, rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset of every piece.

    `capacities` and `weights` are those of tokens, documents and attention cost. A piece
    that fits no open bin opens one, even if it exceeds a capacity by itself. Equally good
    bins: the one opened first.
    """
    needs = np.stack([lengths, np.ones_like(lengths), lengths * lengths], axis=1) / capacities
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    free, filled, number = np.empty((len(lengths), 3)), np.zeros(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened = used = 0
    least = lengths.min(initial=1) / capacities[0]
    for count, at in enumerate(np.argsort(-lengths, kind="stable")):
        need = needs[at]
        if count % 512 == 0:  # bins without room for the shortest piece need no further look
            keep = np.flatnonzero(free[:used, 0] >= least - 1e-12)
            used = len(keep)
            free[:used], number[:used] = free[keep], number[keep]
        left = free[:used] - need
        fits = np.flatnonzero(left.min(axis=1, initial=1) >= -1e-12) if used else ()
        if len(fits):
            score = (left[fits] ** 2) @ weights if rule == "norm" else -(free[fits] * need) @ weights
            slot = fits[np.argmin(score)]
        else:
            slot, used = used, used + 1
            free[slot], number[slot] = 1, opened
            opened += 1
        free[slot] -= need
        bins[at], offsets[at] = number[slot], filled[number[slot]]
        filled[number[slot]] += lengths[at]
    return bins, offsets


def pack_pieces(
    pieces: DataFrame,
    max_tokens: int,
    max_documents: int | None = None,
    max_attention: int | None = None,
    *,
    weights: tuple[float, float, float] = (1.0, 0.0, 0.0),
    rule: str = "norm",
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """`pieces` with sequence_id and offset, the place of each piece in its sequence.

    Needs columns piece and length; `pieces` must be
    written or checkpointed, as it is read twice and must keep its order. Offsets of a
    sequence leave no gap from 0 on. Without a limit on documents or attention cost, the
    largest value that `max_tokens` allows is taken. An empty table gives no rows.
    """
    capacities = np.array([max_tokens, max_documents or max_tokens, max_attention or max_tokens**2], float)
    groups = max(1, math.ceil(pieces.count() / group_pieces))
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def run(table: pa.Table) -> pa.Table:
        bins, offsets = best_fit(table.column("length").to_numpy(), capacities, np.array(weights), rule)
        first = table.column(GROUP)[0].as_py() << 32
        return table.drop_columns([GROUP]).append_column("sequence_id", pa.array(first + bins)).append_column("offset", pa.array(offsets))

    dealt = pieces.withColumn(GROUP, F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy(GROUP).applyInArrow(run, schema)


def packed_sequences(spark: SparkSession, docs: DataFrame, max_tokens: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack `docs` into sequences of at most `max_tokens` tokens, as few as best fit gives."""
    checkpoint_dir(spark)
    pieces = token_pieces(docs, read_tokenizer("word_bpe_49k.json"), max_tokens, end_id).checkpoint()
    return pack_pieces(pieces, max_tokens)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    return packed_sequences(spark, read_table(spark, data_dir, "documents"))
