"""Find secrets in texts and tell live-looking credentials from widely copied examples.

Candidates of known forms are findings by themselves. Mixed runs of letters and digits are
candidates too, but most of them are harmless. How the corpus spreads a value decides: a hash of
every candidate is counted over the distinct repositories and owners that hold it. An example from
a manual turns up with many owners, a real credential with one. So each finding tells how many
hold it, and a mixed run becomes a finding only if a single owner has it.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ordermart.llm.texts import TEXTS_AT_ONCE
from ordermart.session import scratch_path
from ordermart.sources.tables import read_table

#: Known forms in the order in which findings at one place are listed; the last group is the value.
KNOWN_FORMS = {
    "assign": re.compile(r"""(?=[pPsStTaA])((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII),
    "access": re.compile(r"(AKIA[A-Z0-9]{16,})"),
    "hex": re.compile(r"([0-9a-f]{24,})"),
}
#: Values of assignments have at least so many characters.
ASSIGNED_CHARS = 6

#: A run of letters and digits that is a finding only if one owner alone has it.
MIXED = "mixed"
MIXED_RUN = re.compile(r"[A-Za-z0-9+/_-]{20,}")
#: Bits per character of a mixed run at least; words and paths have fewer.
MIXED_BITS = 3.5

KINDS = (*KNOWN_FORMS, MIXED)
SPANS = "array<struct<kind: int, start: int, end: int, digest: binary>>"


def bits_per_character(value: str) -> float:
    """The entropy of a value's characters."""
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def looks_random(value: str) -> bool:
    """Whether a run mixes digits with letters of both cases, as generated keys do."""
    return all(re.search(kind, value) for kind in ("[0-9]", "[a-z]", "[A-Z]")) and bits_per_character(value) >= MIXED_BITS


def candidates(text: str) -> list[tuple[int, int, int, bytes]]:
    """Kind, start, end (exclusive) and a digest of the value of every candidate, by start and kind."""
    found = []
    for kind, form in enumerate(KNOWN_FORMS.values()):
        for match in form.finditer(text):
            value = match[match.lastindex]
            if kind or len(value) >= ASSIGNED_CHARS:
                found.append((kind, *match.span(), value))
    taken = sorted((start, end) for _, start, end, _ in found)
    at, reached = 0, 0
    for match in MIXED_RUN.finditer(text):
        while at < len(taken) and taken[at][0] < match.end():
            reached, at = max(reached, taken[at][1]), at + 1
        if reached <= match.start() and looks_random(match[0]):
            found.append((len(KNOWN_FORMS), *match.span(), match[0]))
    found.sort(key=lambda span: (span[1], span[0]))
    return [(kind, start, end, hashlib.sha256(value.encode()).digest()[:16]) for kind, start, end, value in found]


def document_candidates(docs: DataFrame, id_column: str, text_column: str, repository: Column, owner: Column) -> DataFrame:
    """Per document its id, repository, owner and an array `spans` of candidates."""
    kind = docs.schema[id_column].dataType
    schema = StructType([StructField(id_column, kind), *StructType.fromDDL(f"repository string, owner string, spans {SPANS}")])
    spans = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("digest", pa.binary())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                rows = [[dict(zip(("kind", "start", "end", "digest"), span, strict=True)) for span in candidates(text)] for text in part.column(3).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(rows, spans)], names=schema.names)

    text = F.coalesce(docs[text_column].cast("string"), F.lit(""))
    rows = docs.select(docs[id_column].alias(id_column), repository.cast("string").alias("repository"), owner.cast("string").alias("owner"), text.alias("_text"))
    return rows.mapInArrow(run, schema)


def value_spread(found: DataFrame) -> DataFrame:
    """Per candidate digest the number of distinct repositories and owners that hold it.

    Copies inside a repository are merged before the shuffle, and repositories of an owner before
    the owners are counted, so a value that is everywhere costs no task more than its owners.
    """
    held = found.select(F.explode(F.array_distinct(F.col("spans.digest"))).alias("digest"), "repository", "owner").distinct()
    owners = held.groupBy("digest", "owner").agg(F.count("repository").alias("_n"))
    return owners.groupBy("digest").agg(F.sum("_n").alias("n_repositories"), F.count("owner").alias("n_owners"))


def scan_secrets(
    docs: DataFrame,
    repository: str | Column,
    owner: str | Column,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Per document its id and `findings`, an array ordered by start and kind.

    A finding has kind, start and end (code points, end exclusive), n_repositories and n_owners
    that hold its value anywhere in `docs`, and `live`: a single owner has it. Values are never
    returned. A repository belongs to one owner; where it has several, it counts for each. Rows
    without an owner or repository are scanned but not counted. Null and empty texts have no
    findings, repeated rows stay repeated, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    repository, owner = (docs[name] if isinstance(name, str) else name for name in (repository, owner))
    path = scratch_path(spark, "secret-candidates")
    scanned = document_candidates(docs, id_column, text_column, repository, owner)
    scanned.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    found = spark.read.parquet(path)
    some = found.where(F.size("spans") > 0)
    spans = some.select(id_column, "_row", F.explode("spans").alias("span")).select(id_column, "_row", "span.*")
    judged = spans.join(value_spread(some), "digest", "left").withColumn("live", F.coalesce(F.col("n_owners") == 1, F.lit(False)))
    names = F.element_at(F.lit(list(KINDS)), F.col("kind") + 1)
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_repositories", "n_owners")]
    finding = F.struct("start", F.col("kind").alias("place"), "end", names.alias("kind"), *counts, "live")
    kept = F.when((F.col("kind") < len(KNOWN_FORMS)) | F.col("live"), finding)
    rows = judged.groupBy("_row").agg(F.first(id_column).alias(id_column), F.array_sort(F.collect_list(kept)).alias("findings"))
    none = found.where(F.size("spans") == 0).select(id_column, F.array().cast(rows.schema["findings"].dataType).alias("findings"))
    return rows.select(id_column, "findings").unionByName(none)


def span_list(findings: Column) -> Column:
    """The findings as text: kind:start:end, separated by commas."""
    return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings in all documents, counted and listed; a document is a repository, its source the owner."""
    found = scan_secrets(read_table(spark, data_dir, "documents"), "doc_id", "source")

    def count(condition: Column) -> Column:
        return F.size(F.filter("findings", lambda x: condition(x))).cast("long")

    known = F.filter("findings", lambda x: x["kind"] != MIXED)
    return found.select(
        "doc_id",
        *(count(lambda x, kind=kind: x["kind"] == kind).alias(f"n_{kind}") for kind in KNOWN_FORMS),
        F.sha2(span_list(known), 256).alias("base_sha256"),
        span_list(F.col("findings")).alias("spans"),
        count(lambda x: x["live"]).alias("n_live"),
    )
