"""Strict numeric parsing and half-up rounding as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal or exponent number, optionally signed, after trimming spaces.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_DIGITS_PATTERN = r"^[0-9]{1,18}\z"
_PLAIN_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def parse_integer(text: Column, kind: str = "int") -> Column:
    """Parse number text into an integer column, truncating toward zero.

    The text is trimmed of spaces and must be a decimal or exponent number;
    anything else (empty, junk, '1,5', values beyond the target type) is NULL.
    Spark's own cast trims tabs and other control characters, so the pattern
    gates it. Plain numbers are truncated on the text itself, which avoids any
    rounding of long fractions; exponent forms go through a wide decimal.
    """
    t = F.trim(text)
    int_part = F.regexp_extract(t, r"^([+-]?)([0-9]*)", 2)
    sign = F.regexp_extract(t, r"^([+-]?)", 1)
    plain = F.concat(sign, F.when(int_part == "", F.lit("0")).otherwise(int_part))
    value = (
        F.when(t.rlike(_DIGITS_PATTERN), t.try_cast("decimal(38,0)"))
        .when(t.rlike(_PLAIN_PATTERN), plain.try_cast("decimal(38,0)"))
        .when(t.rlike(NUMBER_PATTERN), t.try_cast("decimal(38,18)"))
    )
    return value.try_cast(kind)


def r2(value: Column) -> Column:
    """Round a double half-up to 2 places (Spark's round is HALF_UP)."""
    return F.round(value.cast("double"), 2)


def ratio_r2(numerator: Column, denominator: Column) -> Column:
    """Half-up rounded ratio to 2 places; NULL when the denominator is 0 or NULL."""
    return F.round(F.try_divide(numerator.cast("double"), denominator.cast("double")), 2)
