"""Find known licences by the digest of a canonical text.

A text becomes canonical by dropping copyright lines and titles, taking lower case, turning
punctuation into spaces and unifying equivalent spellings and the parts that differ between copies
of one licence, such as the names of its givers. Its digest is then looked up among those of the
known licence texts with a hash join. Two kinds of text are looked up whole: documents, and
single lines, since short notices stand on lines of their own.

Everything is made of Spark's own column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.license_texts import EQUIVALENT_SPELLINGS, KNOWN_TEXTS, TITLE, VARIABLE_PARTS
from ordermart.sources.tables import read_table

#: Characters that count as a space: ASCII punctuation and white space, typographic quotes and dashes.
PUNCTUATION = "\t\r\x0b\f!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~“”‘’«»–—•·\xa0"

#: What stands around a line in source code, as comments have it.
COMMENT_MARKS = " \t\r#/*;!%-.<>"

COPYRIGHT = r"^(copyright\b(?! (notice|holder|owner|law))|\(c\)|©|all rights reserved)"


def canonical_lines(text: Column) -> Column:
    """The canonical form of each line of a text, with copyright lines, titles and others without words left empty."""
    cleaned = F.ltrim(F.lower(text))
    lines = F.split(cleaned, "\n")
    return F.transform(lines, lambda line: F.when(F.btrim(line, F.lit(COMMENT_MARKS)).rlike(COPYRIGHT), F.lit("")).otherwise(canonical(line)))


def canonical(line: Column) -> Column:
    """A lower-case line with single spaces for punctuation and unified spellings."""
    spaced = F.translate(line, PUNCTUATION, " " * len(PUNCTUATION))
    for variant, standard in EQUIVALENT_SPELLINGS:
        spaced = F.replace(spaced, F.lit(variant), F.lit(standard))
    return F.regexp_replace(F.btrim(F.regexp_replace(spaced, " {2,}", " ")), TITLE, "")


def whole(lines: Column) -> Column:
    """Canonical lines as one canonical text."""
    return F.array_join(F.filter(lines, lambda line: line != ""), " ")


def digest(text: Column) -> Column:
    """SHA-256 of a canonical text with its variable parts unified, as hexadecimal digits."""
    unified, varies = text, F.lit(False)
    for phrase, pattern, standard in VARIABLE_PARTS:
        unified = F.regexp_replace(unified, pattern, standard)
        varies |= text.contains(phrase)
    return F.sha2(F.when(varies, unified).otherwise(text), 256)


def known_digests(spark: SparkSession, texts: list[tuple[str, str]]) -> DataFrame:
    """Columns license_id and digest of known texts, one row per digest; the first text counts."""
    table = spark.createDataFrame([(at, name, text) for at, (name, text) in enumerate(texts)], "at int, license_id string, text string")
    found = table.withColumn("text", whole(canonical_lines(F.col("text")))).withColumn("digest", digest(F.col("text")))
    return found.groupBy("digest").agg(F.min_by("license_id", "at").alias("license_id"))


def scan_licenses(docs: DataFrame, known: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document and licence found in it: the id, license_id, whole_text and n_lines.

    whole_text tells whether the whole document is a text of that licence; n_lines counts the
    lines that are by themselves. `known` has columns digest and license_id, and is small
    enough to send to every task, like a list of licences. Null and empty texts and documents
    without known licences give no rows. Rows that share an id are counted together.
    """
    lines = docs.select(docs[id_column].alias(id_column), canonical_lines(docs[text_column]).alias("_lines"))
    texts = F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), whole(F.col("_lines")).alias("text"))),
        F.transform("_lines", lambda line: F.struct(F.lit(False).alias("whole"), line.alias("text"))),
    )
    units = lines.select(id_column, F.inline(F.filter(texts, lambda unit: unit["text"] != ""))).withColumn("digest", digest(F.col("text")))
    found = units.join(F.broadcast(known), "digest")
    return found.groupBy(id_column, "license_id").agg(F.bool_or("whole").alias("whole_text"), F.count_if(~F.col("whole")).alias("n_lines"))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licences and notices in all documents."""
    return scan_licenses(read_table(spark, data_dir, "documents"), known_digests(spark, KNOWN_TEXTS))
