import random

from tokenizers import Tokenizer

from ordermart.llm.bpe_automaton import encode_texts, load_encoder
from ordermart.llm.texts import PieceMemo
from ordermart.llm.token_counts import load_tokenizer, text_counts


def test_memo_stays_within_its_bytes():
    memo = PieceMemo(lambda pieces: [len(piece) for piece in pieces], limit_bytes=100_000)
    for start in range(0, 20_000, 100):
        pieces = {f"piece{n}" for n in range(start, start + 100)} | {f"{n}" * 500 for n in range(start + 1, start + 20)}
        known = memo.learn(pieces)
        assert all(known[piece] == len(piece) for piece in pieces)
        assert memo.held_bytes <= 100_000
        assert memo.weigh([piece for piece in memo.known if len(piece) <= memo.kept_chars]) == memo.held_bytes
    memo.learn(set())
    assert max(map(len, memo.known), default=0) <= memo.kept_chars


def test_texts_without_spaces_are_not_kept(byte_bpe, word_bpe):
    random.seed(3)
    letters = [chr(c) for c in range(0x4E00, 0x5E00)]
    library, words = Tokenizer.from_str(byte_bpe), Tokenizer.from_str(word_bpe)
    for _ in range(5):
        texts = ["".join(random.choices(letters, k=900)) for _ in range(20)]
        assert text_counts(texts, byte_bpe, 32_768, 512) == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
        ids = [b"".join(x.to_bytes(4, "little") for x in words.encode(t, add_special_tokens=False).ids) for t in texts]
        assert [found for found, _ in encode_texts(texts, word_bpe)] == ids
    for memo in (load_tokenizer(byte_bpe)[1], load_encoder(word_bpe).memo):
        assert sum(len(piece) > memo.kept_chars for piece in memo.known) <= 20
