"""Column expressions built only from Spark's built-in functions."""

from ordermart.functions.dates import birth_date, iso_date_text
from ordermart.functions.numbers import double_to_decimal, text_to_decimal, text_to_integer
from ordermart.functions.text import (
    capitalize_first,
    fold_key,
    strip_unicode_space,
    unfold,
)

__all__ = [
    "birth_date",
    "iso_date_text",
    "double_to_decimal",
    "text_to_decimal",
    "text_to_integer",
    "capitalize_first",
    "fold_key",
    "strip_unicode_space",
    "unfold",
]
