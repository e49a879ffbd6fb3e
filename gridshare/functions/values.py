"""Coercion of values received as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign and ASCII digits, with surrounding spaces allowed.
INTEGER_TEXT = r"^ *(-?[0-9]+) *\z"
# Reporting days arrive as ISO dates.
PERIOD_FORMAT = "yyyy-MM-dd"


def lenient_int(text: Column) -> Column:
    """Text to a nullable 32-bit integer under the lenient rule.

    Leading and trailing spaces are ignored; anything other than an optional
    minus and digits (decimals, exponents, underscores, blanks) or a value
    outside the int range gives NULL instead of failing the batch.
    """
    digits = F.regexp_extract(text, INTEGER_TEXT, 1)
    return F.when(digits != "", digits.try_cast("int"))


def period_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd`` text to a zone-less timestamp at midnight; NULL if invalid."""
    return F.try_to_date(text, PERIOD_FORMAT).cast("timestamp_ntz")
