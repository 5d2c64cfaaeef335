"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed at either end of a tag: every character with the Unicode
# White_Space property plus the information separators U+001C to U+001F.
# Java's (?U)\s is the White_Space property; zero-width spaces are not in it.
_EDGE_SPACE = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"

# Collation used wherever names are "equal ignoring case and accents".
FOLD_COLLATION = "UNICODE_CI_AI"


def strip_unicode_space(c: Column) -> Column:
    """Remove Unicode white space from both ends; inner white space stays.

    Spark's ``trim`` only removes the ASCII space, so a regular expression
    with Unicode character classes is used instead.
    """
    return F.regexp_replace(c, _EDGE_SPACE, "")


def capitalize_first(c: Column) -> Column:
    """First character upper case, every other character lower case.

    Unlike ``initcap`` this is not word-wise: ``non binARY`` gives ``Non binary``.
    """
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(c.substr(F.lit(2), F.lit(2147483647))))


def fold_key(c: Column) -> Column:
    """The name under a case- and accent-insensitive collation.

    Grouping, joining and comparing on this column treats ``Cookware``,
    ``COOKWARE`` and ``cookware`` (or ``naive`` and ``naïve``) as one value.
    """
    return F.collate(c, FOLD_COLLATION)


def unfold(c: Column) -> Column:
    """Back to the default binary collation, for output and binary ordering."""
    return F.collate(c, "UTF8_BINARY")
