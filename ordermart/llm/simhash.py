"""Find near-duplicate documents by SimHash fingerprints and an exact tiled comparison.

A fingerprint's bit is set if it is set in over half the hashes of the text's word
shingles. Documents whose fingerprints differ in few bits are linked. Each distinct
fingerprint is compared once, whatever the number of its copies. Fingerprints are dealt
into tiles by the number of their set bits; since that number changes by at most one with
every differing bit, tiles further apart than the radius are never paired. Inside a pair of
tiles the same rule, applied to the upper half of the bits, picks the slices to compare.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField
from xxhash import xxh64_intdigest

from ordermart.llm.texts import map_texts
from ordermart.operators.components import connected_components
from ordermart.session import checkpoint_dir
from ordermart.sources.tables import read_table

SEED = 42

#: Distinct fingerprints in a tile, about; two tiles meet in one task.
TILE_ROWS = 32_768

#: Fingerprints of one tile compared with fingerprints of another at once.
STRIPE, SPAN = 64, 4096


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of the text's word shingles, as a signed 64-bit integer.

    A-Z count as lower case, words are split at ASCII white space, and repeated shingles count
    each time. A text with fewer words is one shingle; one without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles, count = [b" ".join(words)], 1
    else:
        shingles, count = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False)), len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 65_536):
        part = hashes[start : start + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def join_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the groups of linked positions; each position's label is the first position of its group."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(further := labels[labels], labels):
            labels[:] = further


def slices(first: np.ndarray, second: np.ndarray, radius: int) -> Iterator[tuple[int, int, int, int]]:
    """Ranges of two tiles, ordered by the set bits in their upper halves, that can hold links.

    All fingerprints of a tile have equally many set bits. With `more` in the second tile, the
    upper halves of a link differ by no less than -slack and no more than more + slack.
    """
    upper = [np.bitwise_count(tile >> np.uint64(32)).astype(np.int64) for tile in (first, second)]
    more = int(np.bitwise_count(second[0])) - int(np.bitwise_count(first[0]))
    slack = (radius - more) // 2
    for count in np.unique(upper[0]):
        begin, end = np.searchsorted(upper[0], [count, count + 1])
        low, high = np.searchsorted(upper[1], [count - slack, count + more + slack + 1])
        for at in range(begin, end, STRIPE):
            for across in range(low, high, SPAN):
                yield at, min(at + STRIPE, end), across, min(across + SPAN, high)


def tile_links(first: np.ndarray, second: np.ndarray, radius: int) -> np.ndarray:
    """Group labels of the fingerprints of two tiles, the first tile's first.

    Both are ordered as `in_order` gives them; the second has no fewer set bits. Labels of a
    whole group are equal, so they keep every link without listing all pairs.
    """
    labels = np.arange(len(first) + len(second))
    for at, to, across, on in slices(first, second, radius):
        near = np.bitwise_count(first[at:to, None] ^ second[None, across:on]) <= radius
        if near.any():
            left, right = np.nonzero(near)
            join_labels(labels, left + at, right + (across + len(first)))
    return labels


def in_order(tile: np.ndarray) -> np.ndarray:
    """The order of a tile's fingerprints by the set bits in their upper halves."""
    return np.argsort(np.bitwise_count(tile >> np.uint64(32)), kind="stable")


def link_fingerprints(prints: DataFrame, radius: int, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links that connect all fingerprints within `radius` bits: columns a, b, of key values.

    `prints` has distinct values in column fingerprint and a key column, both long, and must be
    written or checkpointed. A group of near fingerprints gives few links, not all its pairs.
    """
    ones = F.bit_count("fingerprint")
    sizes = {row[0]: row[1] for row in prints.groupBy(ones).count().collect()}  # 65 rows at most
    starts = np.cumsum([0, *(-(-sizes.get(n, 0) // tile_rows) for n in range(65))]).tolist()

    def by_ones(values: list[int]) -> Column:
        return F.element_at(F.lit(values), ones + 1)

    begin, end = by_ones(starts[:-1]), by_ones(starts[1:])
    nearest = by_ones([starts[max(0, n - radius)] for n in range(65)])
    furthest = by_ones([starts[min(65, n + radius + 1)] - 1 for n in range(65)])
    tiles = prints.withColumn("_tile", begin + F.pmod(F.xxhash64("fingerprint"), end - begin))
    met = tiles.withColumn("_other", F.explode(F.sequence(nearest.cast("long"), furthest.cast("long"))))

    def compare(table: pa.Table) -> pa.Table:
        tile = table.column("_tile").to_numpy()
        keys, bits = table.column("key").to_numpy(), table.column("fingerprint").to_numpy().view(np.uint64)
        own = np.flatnonzero(tile == tile.min())
        other = np.flatnonzero(tile == tile.max())
        own, other = own[in_order(bits[own])], other[in_order(bits[other])]
        both = np.concatenate([keys[own], keys[other]])
        alone = table.column("_low")[0] != table.column("_high")[0] and len(own) + len(other) > len(tile)
        labels = np.arange(len(both)) if alone else tile_links(bits[own], bits[other], radius)
        moved = np.flatnonzero(both != both[labels])
        return pa.table({"a": both[moved], "b": both[labels[moved]]})

    pairs = met.select("key", "fingerprint", "_tile", F.least("_tile", "_other").alias("_low"), F.greatest("_tile", "_other").alias("_high"))
    return pairs.groupBy("_low", "_high").applyInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Per document: its id, fingerprint (16 hexadecimal digits) and component_id.

    component_id is the smallest id reachable over links of at most `radius` differing bits,
    the document's own included. Ids are integers; a document whose id is null takes part
    only if its fingerprint is shared, and otherwise has no component. Null texts count as
    empty; all texts without words share fingerprint 0. Repeated rows stay repeated.
    """
    checkpoint_dir(docs.sparkSession)

    def handle(texts: list[str]) -> list[pa.Array]:
        return [pa.array([fingerprint(text, shingle_words) for text in texts], pa.int64())]

    found = map_texts(docs, handle, [StructField("fingerprint", LongType())], id_column, text_column).checkpoint()
    classes = found.where(F.col(id_column).isNotNull()).groupBy("fingerprint").agg(F.min(id_column).cast("long").alias("key")).checkpoint()
    groups = connected_components(link_fingerprints(classes, radius), "a", "b").withColumnRenamed("node", "key")
    labelled = classes.join(groups, "key", "left").select("fingerprint", F.coalesce("component", "key").alias("component_id"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.join(labelled, "fingerprint", "left").select(id_column, digits.alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
