import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ordermart.llm.simhash import fingerprint, link_fingerprints, near_duplicates, tile_links
from tests.llm.conftest import ODD_TEXTS


def plain_fingerprint(text, size=3):
    """The fingerprint by its definition, one bit at a time."""
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius=3):
    """The smallest id that each id reaches over links of near fingerprints."""
    component = {name: name for name in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius:
                    component[a] = min(component[a], component[b])
    return component


def test_fingerprints_follow_the_definition():
    random.seed(3)
    texts = ["", " ", "A", "a B", "É a b c", *ODD_TEXTS[3:8], *(" ".join(random.choices("abcDE", k=n)) for n in range(40))]
    assert [fingerprint(text, 3) % 2**64 for text in texts] == [plain_fingerprint(text) for text in texts]


def test_documents_are_grouped_with_all_they_reach(spark, odd_docs, no_docs):
    random.seed(4)
    base = [random.choice(["red", "green", "blue", "grey"]) + str(n) for n in range(300)]
    texts = dict(enumerate(ODD_TEXTS))
    for n in range(100, 130):  # copies that differ in a word each
        base[random.randrange(300)] = f"new{n}"
        texts[n] = " ".join(base)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    prints = {n: plain_fingerprint(text or "") for n, text in texts.items()}
    want = plain_components(prints)
    assert len(set(want.values())) < len(texts) - 10
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()} == {(n, f"{prints[n]:016x}", want[n]) for n in texts}
    assert near_duplicates(odd_docs).count() == odd_docs.count()
    assert near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("tile_rows", [40, 100_000])
def test_no_link_is_lost_between_tiles(spark, tile_rows):
    random.seed(tile_rows)
    prints = {random.getrandbits(64) for _ in range(150)}
    for value in list(prints):  # a chain from each, up to three bits a step
        for _ in range(3):
            value ^= sum({1 << random.randrange(64) for _ in range(3)})
            prints.add(value)
    keys = dict(enumerate(sorted(prints)))
    rows = [(n, value - (value >> 63 << 64)) for n, value in keys.items()]
    links = link_fingerprints(spark.createDataFrame(rows, "key long, fingerprint long").checkpoint(), 3, tile_rows).collect()
    component = {n: n for n in keys}
    for _ in range(12):
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    assert component == plain_components(keys)


def test_a_large_near_group_gives_few_links():
    values = np.sort(np.array([(1 << a) | (1 << b) for a in range(30) for b in range(a)], np.uint64))
    labels = tile_links(values, values, 3)
    assert (labels == 0).all()
