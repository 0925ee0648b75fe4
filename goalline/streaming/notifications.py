"""Live goal alerts: every goal notifies once, with the running score of its match.

The notifications already sent are the state of the job: a goal whose event id is among them
is a re-send, and the highest counts of a match are its score so far. Each micro-batch looks both up,
orders its new goals by arrival and appends their notifications. A batch that is replayed after a
stop sees only what earlier batches sent and replaces its own rows, so it repeats and loses nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from goalline.operators.goals import parse_goal_records
from goalline.schema import struct_type
from goalline.streaming.sources import trigger_options
from goalline.streaming.store import append_batch, read_batches

GOAL = ["match_key", "league", "home_team", "away_team", "scorer_team", "scorer", "minute"]
COUNTS = ["home_goals", "away_goals", "total_goals"]
NOTIFICATION_SCHEMA = struct_type(
    [("event_id", "string")]
    + [(name, "int" if name == "minute" else "string") for name in GOAL]
    + [("notified_at", "timestamp_ntz")]
    + [(name, "bigint") for name in COUNTS]
)


def scored_at_home() -> Column:
    """Whether the goal counts for the home side; NULL where the record does not tell."""
    home, away = F.col("scorer_team") == F.col("home_team"), F.col("scorer_team") == F.col("away_team")
    only = lambda a, b: F.coalesce(a, F.lit(False)) & ~F.coalesce(b, F.lit(False))
    return F.coalesce(F.col("is_home"), F.when(only(home, away), True).when(only(away, home), False))


def first_records(goals: DataFrame) -> DataFrame:
    """The record of each event id that arrived first. Re-sends combine before the shuffle."""
    first = F.min(F.struct("arrival_ts", "seq", *GOAL, scored_at_home().alias("at_home")))
    return goals.where("event_id is not null").groupBy("event_id").agg(first.alias("first")).select("event_id", "first.*")


def notifications(goals: DataFrame, sent: DataFrame) -> DataFrame:
    """One row per goal of `goals` that is not among those `sent`, its match's score continued from there."""
    new = first_records(goals).join(sent.select("event_id"), "event_id", "left_anti")
    before = sent.groupBy("match_key").agg(*(F.max(name).alias(f"_{name}") for name in COUNTS)).withColumnRenamed("match_key", "_match")
    so_far = Window.partitionBy("match_key").orderBy("arrival_ts", "seq", "event_id").rowsBetween(Window.unboundedPreceding, 0)
    counted = {"home_goals": F.col("at_home"), "away_goals": ~F.col("at_home"), "total_goals": F.lit(True)}
    return (
        new.withColumns({name: F.count_if(counts).over(so_far) for name, counts in counted.items()})
        .join(before, F.col("match_key").eqNullSafe(F.col("_match")), "left")
        .withColumns({name: F.col(name) + F.coalesce(F.col(f"_{name}"), F.lit(0)) for name in COUNTS})
        .withColumnRenamed("arrival_ts", "notified_at")
        .select(*NOTIFICATION_SCHEMA.names)
    )


def notify_goals(spark: SparkSession, stream: DataFrame, path: str, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Append the notifications of each micro-batch of goal records to the store at `path`."""

    def notify(batch: DataFrame, batch_id: int) -> None:
        earlier = read_batches(spark, path, NOTIFICATION_SCHEMA).where(F.col("batch_id") < batch_id)
        append_batch(notifications(batch, earlier), batch_id, path)

    writer = parse_goal_records(stream).writeStream.foreachBatch(notify)
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger_options(interval)).start()


def read_notifications(spark: SparkSession, path: str) -> DataFrame:
    return read_batches(spark, path, NOTIFICATION_SCHEMA).drop("batch_id")
