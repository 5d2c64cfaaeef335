import pytest

from ordermart.llm.texts import read_tokenizer

#: Texts made up for the tests: empty, blank, repeated, very long, and with characters that tokenizers treat specially.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "one two",
    "Same text, twice over.",
    "Same text, twice over.",
    "Straße İstanbul ΑΣ ς é é 　 中文 😀 \x1c\x85 it's <|endoftext|> x<|startoftext|>y </w>",
    "word " * 30_000,
    "x" * 70_000,
    "\n".join(f"line {n % 7} of {n}" for n in range(4000)),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with odd texts, a null id, a repeated row and extra columns named like results."""
    rows = [(n, text, None, "x", 1) for n, text in enumerate(ODD_TEXTS)]
    rows += [(None, "no id", None, "x", 1), rows[4]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, fingerprint string, n_tokens int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def byte_bpe():
    return read_tokenizer("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def word_bpe():
    return read_tokenizer("word_bpe_49k.json")
