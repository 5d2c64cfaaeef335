"""Judge URLs by lists of host and path rules held in Bloom filter cascades.

A cascade holds a set of keys exactly, for a known universe of keys. Its first filter
encodes the listed keys. The second encodes the universe's other keys that pass the first
by accident, the third the listed keys that pass the second, and so on until a filter
lets nothing wrong through. A key is looked up by descending until a filter rejects it: at
an even depth it is listed. No join is needed, and the filters stay small: the first one's
rate of accidents is chosen so that there are about as many as listed keys.

The universe here is everything in the corpus's URLs that a rule could name.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.sources.tables import read_table

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Rules as host and path; each also fits all subdomains of its host.
BLOCKED = ["net/", "example.com/de/"]
ALLOWED = ["example.net/en/", "org/fr/"]


class BloomFilter:
    """A set of 64-bit keys that also accepts other keys at about the given rate."""

    def __init__(self, keys: np.ndarray, rate: float, seed: int):
        self.probes = max(1, round(-math.log2(rate)))
        self.size = max(64, math.ceil(len(keys) * -math.log(rate) / math.log(2) ** 2))
        self.seed = seed
        self.bits = np.zeros(self.size, bool)
        for places in self.places(keys):
            self.bits[places] = True
        self.bits = np.packbits(self.bits)

    def places(self, keys: np.ndarray) -> list[np.ndarray]:
        """The bit that each probe looks at, for all keys."""
        return [(mixed(keys, 1000 * self.seed + probe) % np.uint64(self.size)).astype(np.int64) for probe in range(self.probes)]

    def passes(self, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), bool)
        for places in self.places(keys):
            found &= (self.bits[places >> 3] >> (7 - (places & 7)).astype(np.uint8) & 1).astype(bool)
        return found


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Another hash of 64-bit keys for each seed: the finishing steps of SplitMix64."""
    x = keys.view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class FilterCascade:
    """Exact membership of `listed` keys among them and `others`, the keys that pass `first` by accident."""

    def __init__(self, first: BloomFilter, listed: np.ndarray, others: np.ndarray):
        self.levels = [first]
        inside, outside = others, listed  # the next filter encodes `inside`
        while len(inside):
            level = BloomFilter(inside, 0.5, len(self.levels))
            self.levels.append(level)
            inside, outside = outside[level.passes(outside)], inside

    def contains(self, keys: np.ndarray) -> np.ndarray:
        depth = np.zeros(len(keys), np.int64)
        going = np.arange(len(keys))
        for level in self.levels:
            going = going[level.passes(keys[going])]
            depth[going] += 1
        return depth % 2 == 1


def build_cascade(listed: list[str], keys: DataFrame, universe_size: int) -> FilterCascade:
    """The cascade of `listed` keys for the universe in column key (64-bit hashes) of `keys`.

    One pass over `keys` finds the accidents of the first filter. They come to the driver; their
    expected number is that of the listed keys. Two texts with one hash count as one key.
    """
    spark = keys.sparkSession
    hashed = spark.createDataFrame([(text,) for text in listed], "text string").select(F.xxhash64("text"))
    wanted = np.array(sorted({row[0] for row in hashed.collect()}), np.int64)
    first = BloomFilter(wanted, min(0.5, max(1, len(wanted)) / max(universe_size, 1)), 0)
    passed = keys.where(arrow_test(first.passes)(F.array("key"))[0]).distinct()
    others = np.array([row[0] for row in passed.collect()], np.int64)
    return FilterCascade(first, wanted, others[~np.isin(others, wanted)])


def arrow_test(test: Callable[[np.ndarray], np.ndarray]) -> Callable[[Column], Column]:
    """`test` as a column function over arrays of 64-bit keys."""

    @F.arrow_udf("array<boolean>")
    def tested(keys: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(keys).to_numpy(zero_copy_only=False)
        found = test(keys.flatten().to_numpy(zero_copy_only=False))
        return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pa.array(found))

    return tested


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path: what follows the first :// up to a slash, and on from there up to ? or #.

    A-Z in the host become lower case. Both are empty for a null URL and one without ://.
    """
    begin = F.instr(url, "://")
    rest = F.when(begin > 0, url.substr(begin + 3, F.char_length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), LETTERS, LETTERS.lower())
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def rule_keys(host: Column, path: Column, rules: list[str]) -> Column:
    """What rules could name of a URL, as an array: for each shape of a rule, so many host labels and path characters."""
    shapes = sorted({(rule.partition("/")[0].count(".") + 1, len(rule) - rule.find("/")) for rule in rules})
    return F.array(*(F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, size)) for labels, size in shapes)).cast("array<string>")


def judge_urls(pages: DataFrame, blocked: list[str], allowed: list[str], *, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Per page: its id, host, path, rule and verdict.

    Rules are texts like ``example.com/de/``: a host and the beginning of a path. A rule fits its
    host and all subdomains; of several that fit, the longest decides. Pages that no rule fits
    have a null rule and are allowed. Repeated rows are judged alike; an empty table gives no rows.
    """
    if wrong := [rule for rule in blocked + allowed if "/" not in rule] + sorted({*blocked} & {*allowed}):
        raise ValueError(f"rules need a path and one verdict: {wrong}")
    host, path = url_parts(pages[url_column])
    parts = pages.select(pages[id_column].alias(id_column), host.alias("host"), path.alias("path"))
    if not blocked + allowed:
        return parts.select("*", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))
    named = parts.withColumn("_keys", rule_keys(F.col("host"), F.col("path"), blocked + allowed))
    universe = named.select(F.explode("_keys").alias("text")).select(F.xxhash64("text").alias("key"))
    size = universe.agg(F.approx_count_distinct("key")).first()[0]
    hashes = F.transform("_keys", lambda key: F.xxhash64(key))
    for column, rules in (("_blocked", blocked), ("_allowed", allowed)):
        named = named.withColumn(column, arrow_test(build_cascade(rules, universe, size).contains)(hashes))
    fitting = F.transform("_keys", lambda key, at: F.when(F.col("_blocked")[at] | F.col("_allowed")[at], F.struct(F.char_length(key), key.alias("rule"), F.col("_blocked")[at].alias("blocked"))))
    best = named.withColumn("_best", F.array_max(fitting))
    verdict = F.when(F.col("_best.blocked"), "block").otherwise("allow")
    return best.select(id_column, "host", "path", F.col("_best.rule").alias("rule"), verdict.alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on all pages' URLs."""
    return judge_urls(read_table(spark, data_dir, "pages"), BLOCKED, ALLOWED)
