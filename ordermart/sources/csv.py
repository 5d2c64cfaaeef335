"""CSV import and export with values kept exactly.

Fields are quoted with ``"`` and a quote inside a value is doubled, so
backslashes are ordinary characters.  Leading and trailing spaces are kept,
line breaks stay inside quoted fields, a null is an empty field and empty
text is ``""``, so the two stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


# Text the parser gives an unquoted empty field while reading; Spark then
# reads it as null.  A stored value equal to it would also read as null, so it
# is made of control characters that text columns do not hold.
_READ_NULL = "\u0000\u0001null\u0001\u0000"


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a CSV folder at ``path``: a header line, no index column, one line per row.

    Array and struct columns are written as JSON text.  An existing folder is
    replaced only when the caller passes ``mode="overwrite"``.
    """
    cols = [F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (T.ArrayType, T.StructType))
            else F.col(f.name) for f in df.schema.fields]
    df.select(*cols).write.mode(mode).options(**_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV folder or file with a header line.

    With a schema, values are typed by it and a quoted empty field is empty text,
    as ``write_csv`` writes it.  Without one, column types are inferred and all
    empty fields read as null.
    """
    # The parser gives an unquoted empty field its null text, which Spark turns into null.
    empty = _READ_NULL if schema is None else ""
    reader = spark.read.options(**{**_OPTIONS, "nullValue": _READ_NULL, "emptyValue": empty}) \
        .option("multiLine", "true")
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)


def read_csv_records(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Every record of a CSV folder or file with a header line, however many fields it has.

    The fields stand as text in ``columns``, and the record as ``record``. ``n_fields`` counts its fields;
    surplus ones stand only in ``record``, and missing ones are null.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*columns, "_damaged"]])
    found = spark.read.options(**{**_OPTIONS, "nullValue": _READ_NULL, "emptyValue": ""}).option("multiLine", "true") \
        .option("columnNameOfCorruptRecord", "_damaged").schema(schema).csv(path)
    # Spark keeps the text of records with another number of fields. Commas outside of quotes part their fields.
    outside = F.regexp_replace("_damaged", '"[^"]*"', "")
    n_fields = F.char_length(F.regexp_replace(outside, "[^,]", "")) + 1
    text = F.to_csv(F.struct(*columns), {name: value for name, value in _OPTIONS.items() if name != "header"})
    return found.select(*columns, F.coalesce("_damaged", text).alias("record"), F.coalesce(n_fields, F.lit(len(columns))).alias("n_fields"))
