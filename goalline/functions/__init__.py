"""Column expressions shared by the operators; all are JVM-side built-ins."""

from goalline.functions.numbers import parse_integer, r2, ratio_r2
from goalline.functions.times import parse_utc_timestamp
from goalline.functions.text import trim_unicode

__all__ = ["parse_integer", "r2", "ratio_r2", "parse_utc_timestamp", "trim_unicode"]
