"""Number typing as the warehouse stores values.

Spark casts a double to a decimal through its shortest decimal text and
rounds half away from zero, so ``18.545`` becomes ``18.55`` and
``27.679999999`` becomes ``27.68``.  ``try_cast`` turns values with too many
integer digits (and NaN) into null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.functions.text import strip_unicode_space


def double_to_decimal(c: Column, precision: int, scale: int) -> Column:
    """Round a double half away from zero to ``DECIMAL(precision, scale)``; overflow gives null."""
    return c.try_cast(f"decimal({precision},{scale})")


def text_to_decimal(c: Column, precision: int, scale: int) -> Column:
    """Read trimmed decimal text (sign, fraction and exponent allowed).

    NaN, empty text, ``9,99`` and other text give null, and so does a value
    with too many integer digits after rounding half away from zero.
    """
    return strip_unicode_space(c).try_cast(f"decimal({precision},{scale})")


def text_to_integer(c: Column, type_name: str = "bigint") -> Column:
    """Read number text as an integer, rounding half away from zero (``209.0`` gives 209)."""
    return text_to_decimal(c, 38, 0).try_cast(type_name)
