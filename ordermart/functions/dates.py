"""Date typing for received text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date alone, or followed by a time, an optional fraction and an
# optional zone: 2024-05-23, 2024-05-23T08:00:00.000Z, 2024-05-23T23:30:00-05:00.
_ISO_DATE_TIME = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
                  r"(T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z")

# Year, then a one- or two-digit month and day: 1996-5-30 or 1996-05-30.
# Patterns end in \z, not $: Java's $ also matches before a final line break.
_LOOSE_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def iso_date_text(c: Column) -> Column:
    """The calendar date written in ISO timestamp text, in the text's own offset.

    The date part is taken as written and never shifted to another zone
    (``2024-05-23T23:30:00-05:00`` gives 2024-05-23).  Text of any other shape
    and impossible dates (``2025-13-45``) give null.
    """
    return F.when(c.rlike(_ISO_DATE_TIME),
                  F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def birth_date(c: Column) -> Column:
    """Year-month-day text with one- or two-digit month and day; impossible dates give null."""
    return F.when(c.rlike(_LOOSE_DATE), F.try_to_date(c, "yyyy-M-d"))
