import random
from collections import Counter

import pytest

from ordermart.llm import spelling_variants
from ordermart.llm.spelling_variants import count_words, group_variants, thinned


def near(a, b):
    """Whether one inserted, deleted or replaced character turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    start = next((n for n, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[start + (len(a) == len(b)) :] == b[start + 1 :]


def expected(words, times):
    rows = {}
    for word, n in words.items():
        around = [(-words[x], x) for x in words if near(word, x)]
        less, form = min(around, default=(0, None))
        led = form is not None and -less >= times * n
        rows[word] = [form if led else None, None, n, len(around), -less if led else None]
    for word, row in rows.items():
        at = word
        while rows[at][0]:
            at = rows[at][0]
        row[1] = at
    return {word: tuple(row) for word, row in rows.items()}


@pytest.mark.parametrize("walked", [40, 5])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, walked):
    monkeypatch.setattr(spelling_variants, "WALKED_CHARS", walked)
    random.seed(walked)
    words = {"".join(random.choices("abé", k=random.randint(1, 8))): random.choice([1, 2, 15, 20, 200, 3000]) for _ in range(300)}
    words |= {"x" * 300: 5, "x" * 299: 50, "x" * 150 + "y" + "x" * 149: 1, "z" * 41: 1, "z" * 40: 10, "z" * 39: 100}
    made = group_variants(spark.createDataFrame([*words.items()], "word string, n long"), 10).collect()
    assert len(made) == len(words)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in made} == expected(words, 10)


def test_words_are_counted_whole(spark, odd_docs, no_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    counts = Counter()
    for doc_id, text in rows:
        for word in spelling_variants.LETTERS.findall("".join(x.lower() if x.isascii() else x for x in text or "")):
            counts[thinned(word, "" if doc_id is None else doc_id, 3)] += 1
    want = {word: n for word, n in counts.items() if len(word) >= 3 and n >= 2}
    assert {r.word: r.n for r in count_words(odd_docs, 3, 2, 3).collect()} == want
    assert group_variants(count_words(odd_docs, 3, 2)).count() == count_words(odd_docs, 3, 2).count()
    assert group_variants(count_words(no_docs, 3, 2)).count() == 0


def test_forms_must_be_more_frequent(spark):
    with pytest.raises(ValueError, match="frequent"):
        group_variants(spark.createDataFrame([("a", 1)], "word string, n long"), 1)
