import random

import pytest
from tokenizers import Tokenizer

from ordermart.llm.token_counts import count_tokens, text_counts
from tests.llm.conftest import ODD_TEXTS

PARTS = ["a", "the", "ing", "  ", "\n", "É", "Σ", "1", "'s", "$$", "<|endoftext|>", "<|end", "\x1c", "\x85", " ", "　", "é", "中文", "😀", "​", "᠎", "."]


def test_counts_equal_the_librarys(spark, odd_docs, byte_bpe):
    library = Tokenizer.from_str(byte_bpe)
    got = {(r.doc_id, r.n_bytes, r.n_tokens) for r in count_tokens(odd_docs, byte_bpe).collect()}
    rows = [*enumerate(ODD_TEXTS), (None, "no id")]
    assert got == {(n, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for n, t in rows}


def test_rows_are_kept(odd_docs, no_docs, byte_bpe):
    assert count_tokens(odd_docs, byte_bpe).count() == len(ODD_TEXTS) + 2
    assert count_tokens(no_docs, byte_bpe).count() == 0


@pytest.mark.parametrize(("chunk", "overlap"), [(7, 3), (50, 1), (32_768, 512)])
def test_chunks_splice_to_the_whole(byte_bpe, chunk, overlap):
    random.seed(chunk)
    texts = ["".join(random.choices(PARTS, k=random.randint(0, 60))) for _ in range(1500)]
    library = Tokenizer.from_str(byte_bpe)
    assert text_counts(texts, byte_bpe, chunk, overlap) == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


def test_other_tokenizers_are_refused(odd_docs, word_bpe):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(odd_docs, word_bpe)
