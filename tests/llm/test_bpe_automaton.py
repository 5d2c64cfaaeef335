import hashlib
import random

import numpy as np
from tokenizers import Tokenizer

from ordermart.llm.bpe_automaton import MergeAutomaton, encode_documents, encode_texts
from tests.llm.conftest import ODD_TEXTS
from tests.llm.test_token_counts import PARTS


def library_result(tokenizer, text):
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    return np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, skip_special_tokens=False)


def merged_in_order(word, merges):
    """Byte pair encoding as it is defined: each merge in turn, from the left."""
    parts = [*word[:-1], word[-1] + "</w>"]
    for pair in merges:
        at = 0
        while at < len(parts) - 1:
            if (parts[at], parts[at + 1]) == pair:
                parts[at : at + 2] = ["".join(pair)]
            at += 1
    return parts


def test_small_automata_follow_the_merges():
    random.seed(5)
    for _ in range(60):
        merges, known = [], ["a", "b", "a</w>", "b</w>"]
        while len(merges) < 12:
            left, right = random.choice(known), random.choice(known)
            if not left.endswith("</w>") and left + right not in known:
                merges.append((left, right))
                known.append(left + right)
        automaton = MergeAutomaton({label: n for n, label in enumerate(known)}, merges, "</w>")
        for _ in range(60):
            word = "".join(random.choices("ab", k=random.randint(1, 14)))
            assert [known[n] for n in automaton.encode(word)] == merged_in_order(word, merges)


def test_ids_and_decoded_text_equal_the_librarys(word_bpe):
    random.seed(2)
    texts = ["".join(random.choices([*PARTS, "<|startoftext|>", "Ł", "ſ", "ŉ", "×", "aaaa", "ﬁ", "\x00"], k=random.randint(0, 30))) for _ in range(4000)]
    library = Tokenizer.from_str(word_bpe)
    assert encode_texts(texts, word_bpe) == [library_result(library, text) for text in texts]


def test_documents_round_trip(odd_docs, no_docs, word_bpe):
    library = Tokenizer.from_str(word_bpe)
    want = []
    for n, text in [*enumerate(ODD_TEXTS), (None, "no id"), (4, ODD_TEXTS[4])]:
        ids, decoded = library_result(library, text or "")
        want.append((n, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
    assert sorted(map(tuple, encode_documents(odd_docs, word_bpe).collect()), key=repr) == sorted(want, key=repr)
    assert encode_documents(no_docs, word_bpe).count() == 0
