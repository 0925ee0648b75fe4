"""Clean (and enriched) goal stores kept current from the goal stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from goalline.operators import goals as g
from goalline.plans.jobs import with_goal_month
from goalline.schema import GOAL_COLUMNS, GOAL_SCHEMA
from goalline.storage import cut_lineage
from goalline.streaming.dedup import earliest_per_event
from goalline.streaming.sources import start, trigger_options
from goalline.streaming.store import append_batch, read_batches

MONTH = ["year", "month"]
_MONTH_FIELDS = [T.StructField(c, T.StringType()) for c in MONTH]


def clean_goal_stream(
    spark: SparkSession,
    stream: DataFrame,
    store_path: str,
    checkpoint: str,
    interval: str | None = None,
    matches: DataFrame | None = None,
    enriched_path: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep a clean goal store (one row per event id, earliest goal time) under
    year=/month= of the goal time, from good records of the stream.

    Late records are never dropped. The best row so far of each event id is kept in
    streaming state on disk, so memory stays flat as events grow; a batch appends that row for the events it touched, and readers
    take the earliest of an event's stored rows, whichever months they lie in. When
    `matches` and `enriched_path` are given, the same batches keep an enriched
    copy, joined with a match lookup built once before the stream starts (a
    stream-static join).
    """
    lookup = cut_lineage(g.match_lookup(matches)) if matches is not None and enriched_path else None
    prepared = g.drop_unkeyed(g.trim_goal_text(g.parse_goal_records(stream, keep=[])))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if lookup is None:
            append_batch(with_goal_month(batch), batch_id, store_path, MONTH)
            return
        batch.persist()
        try:
            append_batch(with_goal_month(batch), batch_id, store_path, MONTH)
            append_batch(with_goal_month(g.enrich_goals_with_lookup(batch, lookup)), batch_id, enriched_path, MONTH)
        finally:
            batch.unpersist()

    writer = (
        earliest_per_event(prepared).writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .trigger(**trigger_options(interval))
    )
    return start(writer, state_partitions, on_disk=True)


def read_clean_store(spark: SparkSession, path: str) -> DataFrame:
    """The clean goal store; empty before its first good record."""
    return earliest_per_event(read_batches(spark, path, T.StructType(GOAL_SCHEMA.fields + _MONTH_FIELDS)))


def read_enriched_store(spark: SparkSession, path: str, matches: DataFrame) -> DataFrame:
    """The enriched goal store; empty before its first good record. `matches` gives
    the types of the match columns."""
    extra = [f for f in g.match_lookup(matches).schema.fields if not f.name.startswith("_")]
    fields = GOAL_SCHEMA.fields + extra + _MONTH_FIELDS
    return earliest_per_event(read_batches(spark, path, T.StructType(fields)), ["matched", *[alias for _, alias in g.ENRICH_COLUMNS]])
