"""The earliest row of each goal event, for streams and for the stores they fill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalline.schema import GOAL_COLUMNS

_RANKED = [c for c in GOAL_COLUMNS if c not in ("event_id", "event_ts")]


def earliest_per_event(goals: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """For every event id its row with the earliest goal time, then the smallest
    remaining columns in table order, NULLs last; `extra` columns stay with their row.

    On a stream (output mode 'update') each batch gives the best row so far of the
    events it touched, from the JVM state store. Rows combine before the shuffle,
    so a heavily re-sent event does not gather in one task.
    """
    extra = extra or []
    parts = [F.col("event_ts")]
    for c in _RANKED:
        parts += [F.col(c).isNull().alias(f"_n_{c}"), F.col(c).alias(c)]
    best = goals.groupBy("event_id").agg(F.min(F.struct(*parts, *extra)).alias("_best"))
    return best.select("event_id", *[F.col("_best")[c].alias(c) for c in ["event_ts", *_RANKED, *extra]]).select(*GOAL_COLUMNS, *extra)
