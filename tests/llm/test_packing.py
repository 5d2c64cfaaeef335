import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ordermart.llm.packing import best_fit, pack_pieces, packed_sequences, token_pieces, word_ids
from tests.llm.conftest import ODD_TEXTS


def test_pieces_hold_the_librarys_ids(odd_docs, word_bpe):
    library, want = Tokenizer.from_str(word_bpe), []
    for n, text in [*enumerate(ODD_TEXTS), (None, "no id"), (4, ODD_TEXTS[4])]:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want += [(n, start // 100, start, len(ids[start : start + 100]), zlib.crc32(ids[start : start + 100].tobytes())) for start in range(0, len(ids), 100)]
    assert sorted(map(tuple, token_pieces(odd_docs, word_bpe, 100, 1).collect()), key=repr) == sorted(want, key=repr)


def test_words_encoded_together_equal_words_alone(word_bpe):
    words = ["The", "end.", "Größe,", "x.,", "don't", "1995", "İ", "ABC...", "a<|endoftext|>b", "ŉ", "naïve"]
    library = Tokenizer.from_str(word_bpe)
    known = word_ids(word_bpe).learn(set(words))
    assert {word: known[word] for word in words} == {word: np.array(library.encode(word, add_special_tokens=False).ids, "<u4").tobytes() for word in words}


def test_sequences_are_full_but_for_the_last(spark, odd_docs, no_docs):
    rows = packed_sequences(spark, odd_docs, 512).collect()
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        ends = np.cumsum([0] + [length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == ends[:-1].tolist()
        assert ends[-1] <= 512
    assert len(sequences) == -(-sum(row.length for row in rows) // 512)
    assert packed_sequences(spark, no_docs).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_every_capacity_holds(rule):
    lengths = np.random.default_rng(1).integers(1, 400, 3000)
    bins, offsets = best_fit(lengths, np.array([1000, 6, 300_000.0]), np.array([1, 0.5, 0.5]), rule)
    assert np.bincount(bins, lengths).max() <= 1000
    assert np.bincount(bins).max() <= 6
    assert np.bincount(bins, lengths**2).max() <= 300_000
    assert len(np.unique(bins)) == bins.max() + 1 <= 1.2 * max(lengths.sum() / 1000, len(lengths) / 6, (lengths**2).sum() / 300_000) + 1


def test_best_fit_prefers_the_tightest_place():
    bins, offsets = best_fit(np.array([60, 70, 30, 40]), np.array([100, 9, 1e9]), np.array([1.0, 0, 0]))
    assert (bins.tolist(), offsets.tolist()) == ([1, 0, 0, 1], [0, 0, 70, 60])


def test_groups_are_packed_apart(spark):
    pieces = spark.range(1000).selectExpr("id AS doc_id", "0 AS piece", "10L AS length").checkpoint()
    packed = pack_pieces(pieces, 100, group_pieces=200)
    assert packed.count() == 1000
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 100").count() == 0
