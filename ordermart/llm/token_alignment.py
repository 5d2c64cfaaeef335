"""Align the tokens of two tokenizers and count how often each pair of tokens meets.

Both tokenizers split the same bytes. Where tokens of both end, the text falls into groups; two
tokens are linked where their bytes overlap. An inverted index holds, for each pair of tokens, a
compressed bitmap of the documents that link it, and multiplicity planes: bitmaps that tell in
binary how many further times a document links the pair. Bitmaps of one block of documents are
merged by OR; those of different blocks hold different documents, so their bit counts add up to
the pair's documents and links. With these counts joined to them, the postings return each
document's scores.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ordermart.llm.texts import TEXTS_AT_ONCE, PieceMemo, read_tokenizer, text_rows
from ordermart.llm.token_counts import check_byte_level
from ordermart.session import scratch_path
from ordermart.sources.tables import read_table

#: Bytes of the texts that are aligned together, about, and links of a block, about.
BYTES_AT_ONCE, BLOCK_LINKS = 1_000_000, 3_000_000

#: Documents of a block are numbered with so many bits: the places of a bitmap's bytes take 16.
DOC_BITS = 19

SPACED = re.compile(r"\s\x20")
#: What lies between spaces that follow a visible character, with the white space before it.
CHUNK = re.compile(r"\s*\S+(?:(?!\x20)\s(?:\s*\S+|\s*\Z))*|\s+")

COUNTS = ("n_a", "n_b", "n_groups", "n_links")
DOCUMENT = "slot long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
POSTING = "a long, b long, plane int, n_docs long, places binary, bits binary"


def letters_of_bytes() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable Latin-1 for itself, the rest from U+0100 on."""
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or (b >= 0xA1 and b != 0xAD)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + n): b for n, b in enumerate(others)}


class PairAligner:
    """Aligns texts, each with a space before it, between a byte-level BPE and a piece model.

    The byte-level tokenizer starts a token at a space behind a visible character, and no piece
    of the other one has a space behind another character. So chunks cut there are encoded
    independently, and the ids of frequent ones remembered.
    """

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        check_byte_level(tokenizer_json)
        self.first = Tokenizer.from_str(tokenizer_json)
        self.first.no_truncation()
        self.first.no_padding()
        self.first.encode_special_tokens = True
        letters = set(letters_of_bytes())
        vocabulary = self.first.get_vocab(with_added_tokens=True)
        self.second = SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.second.id_to_piece(at) for at in range(self.second.get_piece_size())]
        if not letters <= set(vocabulary) or any("▁" in piece.lstrip("▁") for piece in pieces) or self.second.encode("x", out_type=str)[0][0] != "▁":
            raise ValueError("alignment needs a byte for every letter, and a piece model that adds a space and has none inside its pieces")
        self.spelled = [
            bytes([int(piece[1:-1], 16)]) if self.second.is_byte(at) else piece.replace("▁", " ").encode() for at, piece in enumerate(pieces)
        ]
        #: Token lengths in bytes; every letter of a byte-level token is one.
        self.lengths = np.zeros(max(vocabulary.values()) + 1, np.int64), np.array([len(x) for x in self.spelled])
        self.lengths[0][list(vocabulary.values())] = [len(token) for token in vocabulary]
        #: How an id is written inside a list of ids, and at its end.
        marks = ((b"%d,", b"%d|"), (b"%d,", b"%d;"))
        self.labels = [[np.array([mark % at for at in range(len(own))], object) for mark in both] for own, both in zip(self.lengths, marks, strict=True)]
        self.space = self.second.piece_to_id("▁")
        self.memo = PieceMemo(self.encode)

    def encode(self, chunks: list[str]) -> Iterator[tuple[bytes, bytes] | None]:
        """Per chunk both lists of ids as 32-bit integers; None where the pieces do not spell it out."""
        first = self.first.encode_batch_fast([" " + chunk for chunk in chunks], add_special_tokens=False)
        second = self.second.encode(chunks, num_threads=1)
        spelled = self.spelled.__getitem__
        for chunk, a, b in zip(chunks, first, second, strict=True):
            b = b or [self.space]
            right = b"".join(map(spelled, b)) == b" " + chunk.encode()
            yield (array("I", a.ids).tobytes(), array("I", b).tobytes()) if right else None


@lru_cache(maxsize=1)
def load_aligner(tokenizer_json: str, piece_model: str) -> PairAligner:
    return PairAligner(tokenizer_json, base64.b64decode(piece_model))


def chunks_of(text: str) -> list[str]:
    """The chunks of a text without the space before each; together they are the text."""
    if SPACED.search(text) or text[:1].isspace() or text[-1:].isspace():
        return [chunk[1:] for chunk in CHUNK.findall(" " + text)]
    return text.split(" ") if text else []


def align_texts(texts: list[str], aligner: PairAligner) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Per text its COUNTS (a row each) and the digest of its groups; then all links, as pair << DOC_BITS | text.

    The ends of all tokens cut the bytes into stretches; each lies in one token of either kind and
    is their link.
    """
    split = [chunks_of(text) for text in texts]
    known = aligner.memo.learn(set().union(*split))
    made = [[*map(known.__getitem__, chunks)] for chunks in split]
    made = [[] if None in found else found for found in made]
    parts = [*zip(*chain.from_iterable(made), strict=True)] or [(), ()]
    sides = [np.frombuffer(b"".join(own), np.uint32) for own in parts]
    counts = np.zeros((len(COUNTS), len(texts)), np.int64)
    stops = np.cumsum([len(found) for found in made])
    for side, own in enumerate(parts):
        sizes = np.r_[0, np.cumsum(np.fromiter(map(len, own), np.int64, len(own)) // 4)]
        counts[side] = np.diff(sizes[stops], prepend=0)
    ends = [np.cumsum(lengths[ids]) for lengths, ids in zip(aligner.lengths, sides, strict=True)]
    ending = np.zeros(1 + max((own[-1] for own in ends if len(own)), default=0), bool)
    for own in ends:
        ending[own] = True
    cuts = np.flatnonzero(ending)
    at = [np.searchsorted(own, cuts) for own in ends]
    shared = cuts[(ends[0][at[0]] == cuts) & (ends[1][at[1]] == cuts)]
    text_ends = np.r_[0, ends[0]][np.cumsum(counts[0])]
    for row, places in ((2, shared), (3, cuts)):
        counts[row] = np.diff(np.searchsorted(places, text_ends, "right"), prepend=0)
    pairs = sides[0][at[0]].astype(np.uint64) * np.uint64(len(aligner.spelled)) + sides[1][at[1]]
    links = pairs << np.uint64(DOC_BITS) | np.repeat(np.arange(len(texts), dtype=np.uint64), counts[3])
    return counts, group_digests(aligner, sides, ends, shared, counts[0] + counts[1]), links


def group_digests(aligner: PairAligner, sides: list[np.ndarray], ends: list[np.ndarray], shared: np.ndarray, sizes: np.ndarray) -> list[str]:
    """Per text the digest of its groups as text, '' without tokens; `sizes` are the texts' tokens of both kinds."""
    words, groups = [], []
    for side, (ids, own) in enumerate(zip(sides, ends, strict=True)):
        group = np.searchsorted(shared, own)
        inside, last = (labels[ids] for labels in aligner.labels[side])
        words.append(np.where(shared[group] == own, last, inside) if len(ids) else inside)
        groups.append(2 * group + side)
    ordered = np.concatenate(words)[np.argsort(np.concatenate(groups), kind="stable")].tolist()
    stops = np.cumsum(sizes).tolist()
    return [hashlib.sha256(b"".join(ordered[start:stop])[:-1]).hexdigest() if stop > start else "" for start, stop in zip([0, *stops], stops, strict=False)]


def planes_of(links: np.ndarray, second_size: int) -> pa.RecordBatch:
    """The postings of a block: per pair a bitmap of its documents (plane 0) and the planes of further links.

    Plane k from 1 on holds the documents whose number of further links has bit k - 1 set. Of a
    bitmap only the bytes with set bits are kept, with their places.
    """
    keys, times = np.unique(links, return_counts=True)
    further = times - 1
    kept = [np.ones(len(keys), bool), *(further >> k & 1 == 1 for k in range(int(further.max(initial=0)).bit_length()))]
    made = []
    for plane, chosen in enumerate(kept):
        own = keys[chosen]
        new_byte = np.flatnonzero(np.diff(own >> np.uint64(3), prepend=np.uint64(2**64 - 1)))
        bits = np.bitwise_or.reduceat(np.uint8(1) << (own & np.uint64(7)).astype(np.uint8), new_byte) if len(own) else np.zeros(0, np.uint8)
        places, pair = (own[new_byte] >> np.uint64(3)).astype("<u2"), own[new_byte] >> np.uint64(DOC_BITS)
        new_pair = np.flatnonzero(np.diff(pair, prepend=np.uint64(2**64 - 1)))
        offsets = np.r_[new_pair, len(pair)]
        counts = np.diff(np.r_[0, np.cumsum(np.bitwise_count(bits), dtype=np.int64)][offsets])
        a, b = np.divmod(pair[new_pair].astype(np.int64), second_size)
        made.append([
            pa.array(a), pa.array(b), pa.array(np.full(len(a), plane, np.int32)), pa.array(counts), binary(2 * offsets, places), binary(offsets, bits),
        ])
    return pa.RecordBatch.from_arrays([pa.concat_arrays(column) for column in zip(*made, strict=True)], names=["a", "b", "plane", "n_docs", "places", "bits"])


def binary(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Binary values that lie one behind the other."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def index_links(docs: DataFrame, tokenizer_json: str, piece_model: bytes, *, id_column: str = "doc_id", text_column: str = "text", block_links: int = BLOCK_LINKS) -> DataFrame:
    """The inverted index, written to the checkpoint folder: a row per document and a row per block, pair and plane.

    Rows of documents have a null plane, those of postings a null slot, which is a document's place in its block.
    """
    own = StructType([StructField("block", LongType()), StructField(id_column, docs.schema[id_column].dataType)])
    schema = StructType([*own, *StructType.fromDDL(DOCUMENT), *StructType.fromDDL(POSTING)])
    model = base64.b64encode(piece_model).decode()
    half = 2 + len(StructType.fromDDL(DOCUMENT))

    def rows(block: int, filled: dict[int, pa.Array], arrow: pa.Schema, count: int) -> pa.RecordBatch:
        columns = [filled.get(at, pa.nulls(count, field.type)) for at, field in enumerate(arrow)]
        columns[0] = pa.array(np.full(count, block))
        return pa.RecordBatch.from_arrays([column.cast(field.type) for column, field in zip(columns, arrow, strict=True)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load_aligner(tokenizer_json, model)
        block, slot, held, arrow = TaskContext.get().partitionId() << 32, 0, [], None
        for part in parts_by_size(batches):
            arrow = arrow or arrow_schema(part.schema.field(0).type)
            counts, digests, links = align_texts(part.column(1).to_pylist(), aligner)
            values = [part.column(0), pa.array(np.arange(slot, slot + len(digests))), *map(pa.array, counts), pa.array(digests)]
            yield rows(block, dict(enumerate(values, 1)), arrow, len(digests))
            held.append(links + np.uint64(slot))
            slot += len(digests)
            if sum(map(len, held)) >= block_links or slot + TEXTS_AT_ONCE > 1 << DOC_BITS:
                yield from postings(block, held, arrow, len(aligner.spelled))
                block, slot, held = block + 1, 0, []
        if held:
            yield from postings(block, held, arrow, len(aligner.spelled))

    def postings(block: int, held: list[np.ndarray], arrow: pa.Schema, second_size: int) -> Iterator[pa.RecordBatch]:
        made = planes_of(np.concatenate(held), second_size)
        for first in range(0, made.num_rows, 50_000):
            part = made.slice(first, 50_000)
            yield rows(block, dict(enumerate(part.columns, half)), arrow, part.num_rows)

    def arrow_schema(id_type: pa.DataType) -> pa.Schema:
        kinds = {"long": pa.int64(), "bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
        return pa.schema([(f.name, id_type if at == 1 else kinds[f.dataType.simpleString()]) for at, f in enumerate(schema)])

    path = scratch_path(docs.sparkSession, "token-links")
    text_rows(docs, id_column, text_column).mapInArrow(run, schema).write.parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def parts_by_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with at most TEXTS_AT_ONCE texts, and about BYTES_AT_ONCE bytes unless one text has more."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False)
        first = held = 0
        for at, size in enumerate(sizes):
            if at > first and (at - first == TEXTS_AT_ONCE or held + size > BYTES_AT_ONCE):
                yield batch.slice(first, at - first)
                first, held = at, 0
            held += size
        if first < batch.num_rows:
            yield batch.slice(first)


def count_pairs(index: DataFrame) -> DataFrame:
    """Columns a, b, n_docs, n_links and best: whether no other pair of the same b has more links."""
    weight = F.expr("IF(plane = 0, 1L, shiftleft(1L, plane - 1))")
    held = index.where("plane IS NOT NULL").groupBy("a", "b")
    counts = held.agg(F.sum(F.when(F.col("plane") == 0, F.col("n_docs"))).alias("n_docs"), F.sum(F.col("n_docs") * weight).alias("n_links"))
    return counts.withColumn("best", F.col("n_links") == F.max("n_links").over(Window.partitionBy("b")))


def score_block(table: pa.Table, id_column: str) -> pa.Table:
    """The documents of a block with n_best and count_sum, which its postings return to them."""
    is_posting = table.column("plane").is_valid()
    docs, posts = table.filter(pc.invert(is_posting)).sort_by("slot"), table.filter(is_posting).combine_chunks()
    count_sum, n_best = np.zeros(docs.num_rows, np.int64), np.zeros(docs.num_rows, np.int64)
    for first in range(0, posts.num_rows, 20_000):
        part = posts.slice(first, 20_000)
        bits = b"".join(part.column("bits").to_pylist())
        sizes = pc.binary_length(part.column("bits")).to_numpy()
        places = np.frombuffer(b"".join(part.column("places").to_pylist()), "<u2").astype(np.int64)
        set_bits = np.unpackbits(np.frombuffer(bits, np.uint8).reshape(-1, 1), axis=1, bitorder="little")
        byte, bit = np.nonzero(set_bits)
        weight = 1 << np.maximum(part.column("plane").to_numpy().astype(np.int64) - 1, 0)
        row = np.repeat(np.arange(part.num_rows), sizes)[byte]
        slot = places[byte] * 8 + bit
        np.add.at(count_sum, slot, (weight * part.column("_links").to_numpy())[row])
        np.add.at(n_best, slot, (weight * part.column("best").to_numpy(zero_copy_only=False))[row])
    kept = docs.select([id_column, *COUNTS])
    return kept.append_column("n_best", pa.array(n_best)).append_column("count_sum", pa.array(count_sum)).append_column("groups_sha256", docs.column("groups_sha256"))


def align_documents(docs: DataFrame, tokenizer_json: str, piece_model: bytes, *, id_column: str = "doc_id", text_column: str = "text", block_links: int = BLOCK_LINKS) -> DataFrame:
    """Per document: its id, n_a and n_b tokens, n_groups, n_links, n_best, count_sum and groups_sha256.

    A link's count is the number of links in all of `docs` with its pair of tokens; count_sum adds
    these up, and n_best counts the links whose pair has the most links of all pairs with its b.
    groups_sha256 is the digest of the groups, such as `a1,a2|b1;a3|b2`. Both tokenizers take special
    strings as plain text. Null and empty texts, and those whose tokens do not spell the text out,
    have no tokens: zeros and an empty groups_sha256. Repeated rows count each time; an empty
    table gives no rows.
    """
    index = index_links(docs, tokenizer_json, piece_model, id_column=id_column, text_column=text_column, block_links=block_links)
    counts = count_pairs(index).select("a", "b", F.col("n_links").alias("_links"), "best")
    postings = index.where("plane IS NOT NULL").select("block", "a", "b", "plane", "places", "bits").join(counts, ["a", "b"]).drop("a", "b")
    rows = index.where("plane IS NULL").select("block", id_column, *StructType.fromDDL(DOCUMENT).names)
    scored = rows.unionByName(postings, allowMissingColumns=True)
    schema = StructType([StructField(id_column, docs.schema[id_column].dataType), *StructType.fromDDL("n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")])
    return scored.groupBy("block").applyInArrow(lambda table: score_block(table, id_column), schema)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of all documents between the byte-level and the piece tokenizer."""
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return align_documents(read_table(spark, data_dir, "documents"), read_tokenizer("byte_bpe_50k.json"), model)
