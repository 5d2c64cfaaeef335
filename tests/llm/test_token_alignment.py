import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ordermart.llm.token_alignment import align_documents, chunks_of, count_pairs, index_links, letters_of_bytes
from tests.llm.conftest import ODD_TEXTS

PARTS = ["a", "the", "ing", " ", "  ", "\n", "É", "Σ", "1", "'s", "$$", "<|endoftext|>", "<s>", "\x1c", "\x85", "\xa0", "　", "é", "中文", "😀", "​", ".", "▁"]


@pytest.fixture(scope="module")
def pieces():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def whole_text(text, first, second, letters):
    """Tokens of both libraries over the whole text, as (id, start, end) in bytes; empty if they do not spell it out."""
    if not text:
        return [], []
    found = []
    a = first.encode(" " + text, add_special_tokens=False).ids
    for ids, spell in ((a, lambda x: bytes(letters[c] for c in first.id_to_token(x))), (second.encode(text), lambda x: spelled(second, x))):
        at, tokens = 0, []
        for x in ids:
            tokens.append((x, at, at + len(spell(x))))
            at = tokens[-1][2]
        if b"".join(map(spell, ids)) != (" " + text).encode():
            return [], []
        found.append(tokens)
    return found


def spelled(model, at):
    piece = model.id_to_piece(at)
    return bytes([int(piece[3:-1], 16)]) if model.is_byte(at) else piece.replace("▁", " ").encode()


def expected(texts, byte_bpe, pieces):
    first, second, letters = Tokenizer.from_str(byte_bpe), SentencePieceProcessor(model_proto=pieces), letters_of_bytes()
    first.encode_special_tokens = True
    made = []
    for text in texts:
        a, b = whole_text(text, first, second, letters)
        links, at = [], 0
        for x, start, end in a:
            while at and b[at - 1][2] > start:
                at -= 1
            while at < len(b) and b[at][1] < end:
                if b[at][2] > start:
                    links.append((x, b[at][0]))
                at += 1
        ends = {end for _, _, end in a} & {end for _, _, end in b}
        groups = []
        if a:
            sides = []
            for tokens in (a, b):
                cut = [[]]
                for x, _, end in tokens:
                    cut[-1].append(str(x))
                    if end in ends:
                        cut.append([])
                sides.append([",".join(ids) for ids in cut[:-1]])
            groups = ["|".join(pair) for pair in zip(*sides, strict=True)]
        made.append((len(a), len(b), len(ends), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    counts = Counter(link for row in made for link in row[3])
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    rows = [(a, b, n, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest) for a, b, n, links, digest in made]
    return rows, counts, Counter(link for row in made for link in set(row[3]))


def test_alignment_equals_that_of_whole_texts(spark, byte_bpe, pieces):
    random.seed(4)
    texts = [t if t is None or len(t) < 5000 else t[:5000] for t in ODD_TEXTS] + ["".join(random.choices(PARTS, k=random.randint(0, 40))) for _ in range(800)]
    docs = spark.createDataFrame([(n, t, 1) for n, t in enumerate(texts)], "doc_id long, text string, n_links int").repartition(3)
    rows, links, holders = expected(texts, byte_bpe, pieces)
    for block_links in (3_000_000, 500):
        made = {r[0]: tuple(r)[1:] for r in align_documents(docs, byte_bpe, pieces, block_links=block_links).collect()}
        assert made == dict(enumerate(rows))
    pairs = {(r.a, r.b): r for r in count_pairs(index_links(docs, byte_bpe, pieces)).collect()}
    assert {key: r.n_links for key, r in pairs.items()} == links
    assert {key: r.n_docs for key, r in pairs.items()} == holders


def test_rows_are_kept(odd_docs, no_docs, byte_bpe, pieces):
    assert align_documents(odd_docs, byte_bpe, pieces).count() == len(ODD_TEXTS) + 2
    assert align_documents(no_docs, byte_bpe, pieces).count() == 0


def test_chunks_are_the_text():
    random.seed(5)
    for _ in range(2000):
        text = "".join(random.choices([" ", "\n", "a", "b.", "\xa0", "\x1c"], k=random.randint(0, 12)))
        assert not text or "".join(" " + chunk for chunk in chunks_of(text)) == " " + text


def test_other_tokenizers_are_refused(odd_docs, word_bpe, pieces):
    with pytest.raises(Exception, match="byte-level"):
        align_documents(odd_docs, word_bpe, pieces).collect()
