"""Count the tokens that a byte-level BPE tokenizer makes of each whole text.

Ordinary texts are counted piece by piece: such a tokenizer never joins a
visible character with white space behind it, so a text can be cut there and the
counts of frequent pieces remembered. Huge texts are encoded in overlapping
chunks with offsets. Inside each overlap the two encodings are spliced at a
boundary that both share and that is proven stable, namely one between a visible
character and white space; if the overlap holds none, it is widened.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField
from tokenizers import Tokenizer

from ordermart.llm.texts import PieceMemo, map_texts, read_tokenizer
from ordermart.sources.tables import read_table

#: The characters with the Unicode property White_Space, as the tokenizers see them.
SPACE = "\\x09-\\x0D\\x20\\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000"
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
STABLE = re.compile(f"(?<=[^{SPACE}])[{SPACE}]")

#: Texts of more characters are encoded in overlapping chunks.
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512


def count_tokens(
    docs: DataFrame,
    tokenizer_json: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Per document: its id, n_bytes (UTF-8) and n_tokens of the whole text.

    `tokenizer_json` is the text of a tokenizers file with byte-level pre-splitting;
    no other kind is accepted. Special strings inside a text count as their special
    token; nothing is added, cut or padded. Null and empty texts have no bytes and
    no tokens. Repeated rows are counted one by one; an empty table gives no rows.
    """
    check_byte_level(tokenizer_json)

    def handle(texts: list[str]) -> list[pa.Array]:
        counts = text_counts(texts, tokenizer_json, chunk_chars, overlap_chars)
        return [pa.array([len(text.encode()) for text in texts], pa.int64()), pa.array(counts, pa.int64())]

    fields = [StructField("n_bytes", LongType()), StructField("n_tokens", LongType())]
    return map_texts(docs, handle, fields, id_column, text_column)


def check_byte_level(tokenizer_json: str) -> None:
    """Raise ValueError unless pieces cut before white space are encoded independently."""
    spec = json.loads(tokenizer_json)
    splitter = spec.get("pre_tokenizer") or {}
    plain = spec.get("normalizer") is None and not any(
        token["lstrip"] or token["rstrip"] or token["single_word"] for token in spec["added_tokens"]
    )
    if not plain or splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"] or not splitter["use_regex"]:
        raise ValueError("token counting needs a tokenizer with plain byte-level pre-splitting")


@lru_cache(maxsize=2)
def load_tokenizer(tokenizer_json: str) -> tuple[Tokenizer, PieceMemo]:
    """The tokenizer without truncation and padding, and a memo of piece lengths in tokens."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def lengths(pieces: list[str]) -> list[int]:
        return [len(found) for found in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    return tokenizer, PieceMemo(lengths)


def text_counts(texts: list[str], tokenizer_json: str, chunk_chars: int, overlap_chars: int) -> list[int]:
    """Token counts of `texts`, in their order."""
    tokenizer, memo = load_tokenizer(tokenizer_json)
    pieces = [PIECE.findall(text) if len(text) <= chunk_chars else [] for text in texts]
    known = memo.learn(set().union(*pieces))

    def starts(chunk: str) -> list[int]:
        return [start for start, _ in tokenizer.encode(chunk, add_special_tokens=False).offsets]

    return [
        sum(map(known.__getitem__, own)) if len(text) <= chunk_chars else spliced_count(text, starts, chunk_chars, overlap_chars)
        for text, own in zip(texts, pieces, strict=True)
    ]


def spliced_count(text: str, starts: Callable[[str], list[int]], chunk_chars: int, overlap_chars: int) -> int:
    """Token count of a huge text from encodings of overlapping chunks.

    `starts` gives the start of every token of a chunk, in characters. The tokens up to
    the splice are taken from the earlier chunk, those behind it from the later one.
    """
    total, begin, taken = 0, 0, 0  # taken: where the last splice lies
    while True:
        end, overlap = begin + chunk_chars, overlap_chars
        while True:
            found = starts(text[begin : end + overlap])
            if end + overlap >= len(text):
                return total + sum(start >= taken - begin for start in found)
            later = starts(text[end : end + overlap])
            splice = common_boundary(text, begin, found, end, later, end + overlap)
            if splice is not None:
                break
            overlap *= 2
        total += sum(taken - begin <= start < splice - begin for start in found)
        begin, taken = end, splice


def common_boundary(text: str, begin: int, found: list[int], end: int, later: list[int], stop: int) -> int | None:
    """The first position from `end` to `stop` at which both encodings start a token and the text turns from visible to white space."""
    shared = {begin + start for start in found} & {end + start for start in later}
    return next((m.start() for m in STABLE.finditer(text, end + 1, stop) if m.start() in shared), None)


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 1024) -> DataFrame:
    """Token counts of all documents, and whether each exceeds a context of `limit` tokens."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), read_tokenizer("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
