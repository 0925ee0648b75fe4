"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (tabs, line breaks, no-break and typographic spaces)
# plus the ASCII separator controls that str.isspace also treats as space.
_EDGE_SPACE = r"^[\p{IsWhite_Space}\x{1C}-\x{1F}]+|[\p{IsWhite_Space}\x{1C}-\x{1F}]+$"


def trim_unicode(text: Column) -> Column:
    """Trim white space at both ends, Unicode spaces included."""
    return F.regexp_replace(text, _EDGE_SPACE, "")
