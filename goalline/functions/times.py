"""Timestamp parsing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date or date-time: 'T' or space, optional seconds and fraction,
# optional 'Z' or +hh:mm / -hh:mm offset.
ISO_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
_OFFSET = r"([+-])([0-9]{2}):([0-9]{2})\z"


def parse_utc_timestamp(text: Column) -> Column:
    """ISO-8601 text to a UTC wall-clock TIMESTAMP_NTZ; other text gives NULL.

    'Z' or no zone both mean UTC, a bare date means midnight, and an offset is
    subtracted so the result is UTC. Arithmetic stays on TIMESTAMP_NTZ values,
    so the session time zone never enters the result.
    """
    t = F.trim(text)
    local = F.regexp_replace(t, r"(Z|[+-][0-9]{2}:[0-9]{2})\z", "")
    base = F.when(t.rlike(ISO_PATTERN), local.try_cast("timestamp_ntz"))
    sign = F.when(F.regexp_extract(t, _OFFSET, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.regexp_extract(t, _OFFSET, 2)
    minutes = F.regexp_extract(t, _OFFSET, 3)
    offset_min = F.when(
        hours != "", sign * (hours.cast("int") * 60 + minutes.cast("int"))
    ).otherwise(F.lit(0))
    return base - F.make_dt_interval(F.lit(0), F.lit(0), offset_min)
