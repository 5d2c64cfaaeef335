"""Reject poor texts by rules, ordered by what they reject for what they cost.

A rule is a condition over a document's columns. On a sample, each rule's running time and
the share of texts it rejects are measured. The rules then form one CASE expression in which
cheap rules that reject much come first, so costly rules only see what is left. The order
changes the running time, never the verdict.

Everything is made of Spark's own column functions.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.sources.tables import read_table

#: ASCII white space, which separates words.
SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Characters of scripts that are written without spaces between words, and their punctuation.
UNSPACED = "[" + "".join(
    rf"\p{{Is{script}}}" for script in "Han Hiragana Katakana Bopomofo Yi Thai Lao Khmer Myanmar Tibetan Javanese Balinese Tai_Le New_Tai_Lue Tai_Tham".split()
) + r"\x{3000}-\x{303F}\x{30FC}\x{FF00}-\x{FFEF}]+"

#: Texts that rules are tried on, and their largest size: they pass through the driver.
SAMPLE_TEXTS = 400
SAMPLE_BYTES = 50_000


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once however often `use` refers to it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of a text; null and blank texts have none."""
    found = F.split(F.btrim(text, F.lit(SPACE)), "[ \\t\\n\\x0B\\f\\r]+")
    return F.filter(F.coalesce(found, F.array().cast("array<string>")), lambda word: word != "")


def n_words(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def word_chars(text: Column) -> Column:
    """Code points in words."""
    return F.coalesce(F.char_length(F.translate(text, SPACE, "")), F.lit(0)).cast("long")


def n_symbols(text: Column) -> Column:
    """Characters that prose hardly uses but mark-up, tables and noise do."""
    return F.coalesce(F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, "")), F.lit(0)).cast("long")


def lines(text: Column) -> Column:
    """The lines of a text that hold a word."""
    split = F.coalesce(F.split(text, "\n"), F.array().cast("array<string>"))
    return F.filter(split, lambda line: F.btrim(line, F.lit(SPACE)) != "")


def n_dup_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return let(lines(text), lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long")


def n_repeat_words(text: Column) -> Column:
    """Words inside any run of five words that the text holds twice or more, the first one included.

    Runs are compared by 64-bit hashes. Only texts with a repeated run pay for sorting them.
    """

    def windows(found: Column) -> Column:
        last = F.size(found) - WINDOW
        each = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda at: F.xxhash64(*(found[at + i] for i in range(WINDOW))))
        return F.when(last >= 0, each).otherwise(F.array().cast("array<long>"))

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda value, at: F.struct(value.alias("run"), at.alias("at"))))
        return let(let(ordered, repeated), union_length)

    def repeated(runs: Column) -> Column:
        def is_run(run: Column, at: Column) -> Column:
            return F.get(runs, at)["run"].eqNullSafe(run["run"])

        kept = F.filter(runs, lambda run, at: is_run(run, at - 1) | is_run(run, at + 1))
        return F.array_sort(F.transform(kept, lambda run: run["at"]))

    def union_length(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, at: F.least(F.coalesce(F.get(starts, at + 1) - start, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(covered(hashes))

    return let(let(words(text), windows), count).cast("long")


def mostly_unspaced(text: Column) -> Column:
    """Whether over half of the code points in words belong to scripts that do not put spaces between words."""
    return 2 * word_chars(F.regexp_replace(text, UNSPACED, "")) < word_chars(text)


def too_short(count: Column) -> Column:
    return count < 10


def too_repetitive(count: Column, repeats: Column) -> Column:
    return 100 * repeats > 20 * count


def style_rules(text: Column) -> dict[str, Column]:
    """Rules on how a text is written: noise and tables, repeated lines, and words that are none.

    Words have no upper length where a script does not separate them by spaces.
    """

    def odd_length(count: Column) -> Column:
        chars = word_chars(text)
        return F.when(chars > 15 * count, ~mostly_unspaced(text)).otherwise(chars < 2 * count)

    return {
        "symbols": 10 * n_symbols(text) > n_words(text),
        "repeated lines": 2 * n_dup_lines(text) > F.size(lines(text)),
        "word length": let(n_words(text), odd_length),
    }


def text_rules(text: Column) -> dict[str, Column]:
    """All rules for corpus texts, each a condition that rejects."""
    return {
        "words": too_short(n_words(text)),
        "repeats": too_repetitive(n_words(text), n_repeat_words(text)),
        **style_rules(text),
    }


def cascade(docs: DataFrame, rules: Callable[[Column], dict[str, Column]], text_column: str = "text") -> Column:
    """Whether a document of `docs` passes all rules, as a column that stops at the first rejection.

    A rule that gives null does not reject. The sample is the first texts of `docs`; from an
    empty table or sample the rules keep the order in which they were given.
    """
    order = rule_order(docs, rules, text_column)
    conditions = rules(docs[text_column])
    verdict = F.when(F.lit(False), F.lit(False))
    for name in order:
        verdict = verdict.when(conditions[name], F.lit(False))
    return verdict.otherwise(F.lit(True))


def rule_order(docs: DataFrame, rules: Callable[[Column], dict[str, Column]], text_column: str = "text") -> list[str]:
    """The rules' names by the share of sampled texts rejected per second, highest first."""
    text = docs[text_column].cast("string")
    texts = docs.select(text.alias("text")).where(F.octet_length(text) <= SAMPLE_BYTES).limit(SAMPLE_TEXTS).collect()
    conditions = rules(F.col("text"))
    if not texts:
        return list(conditions)
    sample = docs.sparkSession.createDataFrame(texts, "text string")

    def tried(condition: Column) -> tuple[float, float]:
        share = sample.agg(F.avg(F.coalesce(condition, F.lit(False)).cast("int")))
        share.first()  # compiles the expression
        began = time.perf_counter()
        rejected = share.first()[0]
        return rejected, time.perf_counter() - began

    idle = tried(F.col("text").isNull())[1]
    gain = {name: rejected / max(seconds - idle, 0.001) for name, (rejected, seconds) in ((n, tried(c)) for n, c in conditions.items())}
    return sorted(gain, key=gain.get, reverse=True)


def keep_good_texts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of `docs` that no text rule rejects, with all their columns.

    Null and blank texts have no words and are rejected; repeated rows are judged alike.
    """
    return docs.where(cascade(docs, text_rules, text_column))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures and the verdict of all documents.

    base_failed: too few words or too much repetition. kept: the document passes these and
    the style rules.
    """
    docs = read_table(spark, data_dir, "documents")
    text = docs["text"]
    good_style = cascade(docs, style_rules)
    measured = docs.select(
        "doc_id",
        n_words(text).alias("n_words"),
        word_chars(text).alias("word_chars"),
        n_symbols(text).alias("n_symbols"),
        n_dup_lines(text).alias("n_dup_lines"),
        n_repeat_words(text).alias("n_repeat_words"),
        good_style.alias("_good_style"),
    )
    failed = too_short(F.col("n_words")) | too_repetitive(F.col("n_words"), F.col("n_repeat_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & F.col("_good_style")).drop("_good_style")
