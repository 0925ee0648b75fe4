"""Live tallies over the goal stream, kept current as records arrive.

Tallies run in update mode: a batch appends the new figures of the keys it
touched, and readers take each key's latest. The tally by league is small and is
rewritten whole instead. All aggregations combine partially
before the shuffle, so a heavily replayed match key does not gather its rows in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from goalline.operators.goals import classify_records, parse_goal_records
from goalline.streaming.sources import start, trigger_options
from goalline.streaming.store import append_batch, read_latest, replace_all

ERROR_KEYS = ["arrival_date", "error_type"]
INTAKE_KEYS = ["hour_start", "shard_id"]
MATCH_KEYS = ["match_key"]


def goals_by_league_tally(stream: DataFrame) -> DataFrame:
    goals = parse_goal_records(stream, keep=[])
    return goals.groupBy("league").agg(
        F.count(F.lit(1)).alias("goal_records"), F.avg("minute").alias("avg_minute")
    )


def error_counts_tally(stream: DataFrame) -> DataFrame:
    return (
        classify_records(stream)
        .groupBy(F.to_date("arrival_ts").alias("arrival_date"), "error_type")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def hourly_intake_tally(stream: DataFrame) -> DataFrame:
    """Tumbling one-hour windows of arrival time per shard; no watermark, so
    records are counted however late they arrive."""
    rows = classify_records(stream)
    return (
        rows.groupBy(F.window("arrival_ts", "1 hour").alias("w"), "shard_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum(F.octet_length("payload")).cast("bigint").alias("payload_bytes"),
            F.count_if(F.col("error_type").isNotNull()).alias("error_records"),
        )
        .select(F.col("w.start").cast("timestamp_ntz").alias("hour_start"), "shard_id", "records",
                "payload_bytes", "error_records")
    )


def match_goal_tally(stream: DataFrame) -> DataFrame:
    goals = parse_goal_records(stream, keep=["arrival_ts"])
    return goals.groupBy("match_key").agg(
        F.count(F.lit(1)).alias("goal_records"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
    )


def run_tally(
    tally: DataFrame, path: str, checkpoint: str, interval: str | None = None, state_partitions: int | None = None, whole: bool = False
) -> StreamingQuery:
    """Keep a tally of the stream at `path`. The work of an update follows the keys it touched, unless the
    `whole` tally is to be rewritten every time; that one is read with `read_newest`."""
    store = replace_all if whole else append_batch
    writer = (
        tally.writeStream.outputMode("complete" if whole else "update")
        .foreachBatch(lambda batch, batch_id: store(batch, batch_id, path))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(interval))
    )
    return start(writer, state_partitions)


def read_tally(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The current figures of a tally, one row per key."""
    return read_latest(spark, path, schema, keys)
