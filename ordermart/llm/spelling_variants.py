"""Group spelling variants: the words of a corpus that differ by one character.

The words form a trie whose edges are a distributed table, one slice for each depth. States
(word, node, shift) walk it level by level: a node is named by its prefix, and shift tells whether
the one edit replaced a character (0) or deleted one (1). A state moves on only along the edge that
its word's next character names; those that reach the end of a word are neighbours. Insertions
are deletions seen from the other word.

An edit near the start would meet the many branches near the root. So the trie holds every word
twice, forwards and backwards, and each edit is looked for from the side on which it lies in the
second half. The way up to the edit needs no walk then: it is the word's own prefix. The first edges from
the root tell direction and length, so a state only meets words that are as long as its edit asks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.texts import text_rows
from ordermart.session import scratch_path
from ordermart.sources.tables import read_table

#: Words are runs of Latin letters, in lower case where they are ASCII.
LETTERS = re.compile("[a-zÀ-ÿ]+")

#: The first character of a path in the trie says in which direction it holds the word.
FORWARDS, BACKWARDS = ">", "<"

#: Characters of a path before the word: its direction and its length.
HEAD = 2

#: What follows a word in the trie; no word may hold it.
END = "\x00"

#: Longer words are compared by digests instead of walking one level for each character.
WALKED_CHARS = 40

#: Letters that a task counts before it passes the counts on.
COUNTED_CHARS = 16_000_000

MODULI = (2_147_483_647, 2_147_483_629)


def thinned(word: str, doc_id: object, every: int) -> str:
    """The word without one character if `every` divides the checksum of document and word."""
    check = crc32(f"{doc_id}:{word}".encode())
    if check % every:
        return word
    at = check % len(word)
    return word[:at] + word[at + 1 :]


def count_words(docs: DataFrame, least_chars: int, least_count: int, thin_every: int | None = None, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Distinct words of at least `least_chars` characters and their number n, if that is at least `least_count`.

    With `thin_every`, about one in so many words of each document loses a character first, always
    the same in the same document; this plants slips of the pen whose right spelling is known.
    Null and empty texts have no words, a null id counts as an empty one, and repeated rows count
    each time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        read = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py()
                read += len(text)
                own = Counter(LETTERS.findall(text.encode().lower().decode()))
                for word, n in own.items():
                    word = thinned(word, "" if doc_id is None else doc_id, thin_every) if thin_every else word
                    if len(word) >= least_chars:
                        counts[word] += n
                if read >= COUNTED_CHARS:
                    yield counted(counts)
                    counts, read = Counter(), 0
        yield counted(counts)

    counted_words = text_rows(docs, id_column, text_column).mapInArrow(run, "word string, n long")
    return counted_words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def counted(counts: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])


def trie_paths(words: DataFrame) -> DataFrame:
    """The two paths of every word, and `other`, the letter for the length of a word with one character less.

    Nodes of depths from `first` to before `last` are followed by a character that may be edited;
    the middle one belongs to the way forwards.
    """
    size = F.char_length("word")
    letters = F.lit("".join(chr(0x100 + n) for n in range(WALKED_CHARS + 2)))
    own, other = (F.substr(letters, size + n, F.lit(1)) for n in (2, 1))
    ways = (
        F.struct(F.concat(F.lit(FORWARDS), own, "word", F.lit(END)).alias("path"), F.floor(size / 2).alias("_half")),
        F.struct(F.concat(F.lit(BACKWARDS), own, F.reverse("word"), F.lit(END)).alias("path"), F.ceil(size / 2).alias("_half")),
    )
    both = words.select(F.explode(F.array(*ways)).alias("_way"), size.alias("_size"), other.alias("other"))
    return both.select("_way.path", "other", (F.col("_way._half") + HEAD).cast("int").alias("first"), (F.col("_size") + HEAD).alias("last"))


def character(path: Column, at: int | Column) -> Column:
    """The character of a path at a place counted from 0."""
    return F.substr(path, F.lit(1) + at, F.lit(1))


def next_states(paths: DataFrame, states: DataFrame | None, depth: int) -> DataFrame:
    """The states (path, node, shift) that reach depth + 1, given those at `depth`, with one edit each.

    Depth counts the characters of a node, HEAD included. Of a run of equal characters only the
    last is deleted, since all give the same word.
    """
    path, node = F.col("path"), F.left("path", F.lit(depth))
    here, after = character(path, depth), character(path, depth + 1)
    begun = paths.where(F.col("first") <= depth)
    edited = begun.where(F.col("last") > depth)
    shorter = F.concat(F.left("path", F.lit(1)), "other", F.substr(path, F.lit(HEAD + 1), F.lit(depth - HEAD)), after)
    moved = edited.where(here != after).select("path", shorter.alias("node"), F.lit(1).alias("shift"))
    if states is not None:
        onward = F.concat("node", character(path, F.lit(depth) + F.col("shift")))
        moved = moved.unionByName(states.select("path", onward.alias("node"), "shift"))
    nodes = begun.where(F.col("last") >= depth).select(F.left("path", F.lit(depth + 1)).alias("node")).distinct()
    # An edge with the character behind it: only branches that go on as the word does are entered.
    edges = edited.select(node.alias("_from"), after.alias("_after"), here.alias("_by")).distinct()
    replaced = (
        edited.select("path", node.alias("_from"), after.alias("_after"), here.alias("_here"))
        .join(edges, ["_from", "_after"])
        .where("_by > _here")
        .select("path", F.concat("_from", "_by").alias("node"), F.lit(0).alias("shift"))
    )
    return moved.join(nodes, "node", "left_semi").select("path", "node", "shift").unionByName(replaced)


def walk_trie(words: DataFrame) -> DataFrame:
    """Each pair of near words of at most WALKED_CHARS characters once or twice: columns a and b."""
    spark = words.sparkSession
    folder = scratch_path(spark, "trie-levels")
    trie_paths(words).write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")
    least, most = paths.agg(F.min("first"), F.max("last")).first()
    states, levels = None, []
    for depth in range(least or 0, (most or -1) + 1):
        next_states(paths, states, depth).write.parquet(f"{folder}/level-{depth}")
        reached = spark.read.parquet(f"{folder}/level-{depth}")
        ended = F.endswith("node", F.lit(END))
        levels.append(reached.where(ended))
        states = reached.where(~ended)
    if not levels:
        return spark.createDataFrame([], "a string, b string")

    def word(path: Column) -> Column:
        inner = F.substr(path, F.lit(HEAD + 1), F.char_length(path) - HEAD - 1)
        return F.when(path.startswith(FORWARDS), inner).otherwise(F.reverse(inner))

    return reduce(DataFrame.unionByName, levels).select(word(F.col("path")).alias("a"), word(F.col("node")).alias("b"))


def edit_digests(word: str) -> np.ndarray:
    """Digests of the word itself, then without each character in turn, then with each blanked out.

    A digest is a polynomial in the characters for two moduli, so one pass gives them all, however
    long the word is.
    """
    codes = np.frombuffer(word.encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1)
    found = np.zeros(1 + 2 * len(codes), np.uint64)
    for modulus in MODULI:
        m, base = np.uint64(modulus), 1_000_003
        powers = np.ones(len(codes) + 1, np.uint64)
        done = 1
        while done < len(powers):
            step = np.uint64(pow(base, done, modulus))
            part = powers[: min(done, len(powers) - done)]
            powers[done : done + len(part)] = part * step % m
            done *= 2
        terms = codes * powers[:-1] % m
        sums = np.concatenate([[np.uint64(0)], np.cumsum(terms)]) % m
        whole = sums[-1]
        behind = (whole + m - sums[1:]) % m * np.uint64(pow(base, -1, modulus)) % m
        part = np.concatenate([[whole], (sums[:-1] + behind) % m, (whole + m - terms) % m])
        found = (found << np.uint64(31)) | part
    return found.view(np.int64)


def match_long_words(words: DataFrame) -> DataFrame:
    """Near words of over WALKED_CHARS - 1 characters, as `walk_trie` gives them.

    A word without its character at some place is keyed by the digest of what is left, with the
    place if the character was replaced. So a key is shared by no more words than there are letters.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for word_id, word in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                keys = edit_digests(word.as_py())
                size = len(keys) // 2
                places = np.concatenate([[-1], np.full(size, -1), np.arange(size)])
                sizes = np.concatenate([[size], np.full(size, size - 1), np.full(size, size)])
                columns = [np.full(len(keys), word_id), keys, places, sizes, np.arange(len(keys)) == 0]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["id", "key", "place", "size", "whole"])

    spark = words.sparkSession
    path = scratch_path(spark, "long-words")
    words.select(F.xxhash64("word").alias("id"), "word").write.parquet(path)
    named = spark.read.parquet(path)
    keys = named.mapInArrow(run, "id long, key long, place long, size long, whole boolean").distinct()
    same = ["key", "place", "size"]
    whole = keys.where("whole").select(*same, F.col("id").alias("_b"))
    deleted = keys.where("NOT whole AND place < 0").join(whole, same).select(F.col("id").alias("_a"), "_b")
    blanked = keys.where("place >= 0")
    replaced = blanked.join(blanked.select(*same, F.col("id").alias("_b")), same).where("id < _b").select(F.col("id").alias("_a"), "_b")
    pairs = deleted.unionByName(replaced).distinct()
    texts = pairs.join(named.toDF("_a", "a"), "_a").join(named.toDF("_b", "b"), "_b")
    return texts.where((F.col("a") != F.col("b")) & (F.levenshtein("a", "b", 1) == 1)).select("a", "b")


def near_words(words: DataFrame) -> DataFrame:
    """Every ordered pair (word, near) of distinct words that differ by one inserted, deleted or replaced character."""
    size = F.char_length("word")
    pairs = walk_trie(words.where(size <= WALKED_CHARS)).unionByName(match_long_words(words.where(size >= WALKED_CHARS)))
    both = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")), F.struct(F.col("b").alias("word"), F.col("a").alias("near"))))
    return pairs.select(both.alias("_pair")).select("_pair.*").distinct()


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """Columns word, form, root, n, n_near and form_n for distinct words with their number n.

    A word's form is its near word of largest n (of equal ones the first in code-point order), if
    that is at least `times` the word's own n; `times` is over 1. The root is where the forms lead in the end. Words
    without near words stay, as roots of their own; null words are left out. An empty table gives
    no rows.
    """
    if times <= 1:
        raise ValueError("a form must be more frequent than its variants")
    spark = words.sparkSession
    path = scratch_path(spark, "words")
    words.where("word IS NOT NULL").select("word", "n").write.parquet(path)
    known = spark.read.parquet(path)
    found = near_words(known).join(known.select(F.col("word").alias("near"), F.col("n").alias("_n")), "near")
    best = found.groupBy("word").agg(F.count("near").alias("n_near"), F.min(F.struct((-F.col("_n")).alias("less"), "near")).alias("_best"))
    form_n = -F.col("_best.less")
    led = form_n >= times * F.col("n")
    formed = known.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(led, F.col("_best.near")).alias("form"), F.when(led, form_n).alias("form_n")
    )
    formed.write.parquet(f"{path}-forms")
    formed = spark.read.parquet(f"{path}-forms")
    return formed.join(roots(formed, times), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def roots(formed: DataFrame, times: int) -> DataFrame:
    """Where the forms of each word with a form lead: columns word and root.

    Each step multiplies n by `times` at least, which bounds the length of a chain; every round
    doubles the steps taken.
    """
    links = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    longest, steps = formed.agg(F.max("n")).first()[0] or 0, 1
    while times**steps <= longest:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        links = links.join(onward, "root", "left").select("word", F.coalesce("_further", "root").alias("root"))
        steps *= 2
    return links


def document_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents, with planted slips."""
    return group_variants(count_words(read_table(spark, data_dir, "documents"), least_chars=7, least_count=2, thin_every=31))
