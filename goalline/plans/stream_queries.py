"""Streaming jobs run over a folder of tables: each function takes
(spark, data_dir), consumes the goal record table as a file stream until all
available records are processed, and returns the stored result read back.

Every run uses fresh output and checkpoint folders under the shared
checkpoint folder; a production deployment keeps them fixed and runs the same
jobs with a processing-time trigger.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from goalline.sources.tables import match_results, table_path
from goalline.storage import fresh_dir
from goalline.streaming import archive, delivery, goals, notifications, routing, tallies
from goalline.streaming.sources import read_event_stream
from goalline.streaming.store import read_newest


def goal_record_stream(spark: SparkSession, data_dir: str, table: str = "goal_records", **options: str) -> DataFrame:
    """A table of goal records in `data_dir` as a file stream."""
    path = table_path(data_dir, table)
    if os.path.isdir(path):
        return read_event_stream(spark, path, **options)
    return read_event_stream(spark, data_dir.rstrip("/"), pathGlobFilter=os.path.basename(path), **options)


def _run(query) -> None:
    query.awaitTermination()


def _state_partitions(spark: SparkSession) -> int:
    """State partitions for a fresh stateful query: one per core available."""
    return spark.sparkContext.defaultParallelism


TASK_BYTES = 32 << 20
"""Stored input that one task of a batch gets, about, where rows are sorted by event."""


def _bounded_batches(spark: SparkSession) -> dict[str, str]:
    """Source options that grow the number of batches with the input, not the tasks of a batch."""
    return {"maxBytesPerTrigger": str(TASK_BYTES * spark.sparkContext.defaultParallelism)}


def archive_goal_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "archive")
    stream = goal_record_stream(spark, data_dir, maxBytesPerTrigger=str(delivery.MAX_BYTES))
    _run(archive.archive_raw_events(stream, f"{root}/goals_raw", f"{root}/_checkpoint", interval=None))
    return archive.read_archive(spark, f"{root}/goals_raw")


def route_goal_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "route")
    _run(routing.route_errors(goal_record_stream(spark, data_dir), f"{root}/goals_good",
                              f"{root}/goals_errors", f"{root}/_checkpoint"))
    return routing.read_routed(spark, f"{root}/goals_good", f"{root}/goals_errors")


def clean_goal_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "clean")
    _run(goals.clean_goal_stream(spark, goal_record_stream(spark, data_dir, **_bounded_batches(spark)), f"{root}/goals_clean",
                                 f"{root}/_checkpoint", state_partitions=_state_partitions(spark)))
    return goals.read_clean_store(spark, f"{root}/goals_clean")


def enrich_goal_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "enrich")
    _run(goals.clean_goal_stream(
        spark, goal_record_stream(spark, data_dir, **_bounded_batches(spark)), f"{root}/goals_clean", f"{root}/_checkpoint",
        matches=match_results(spark, data_dir), enriched_path=f"{root}/goals_enriched",
        state_partitions=_state_partitions(spark),
    ))
    return goals.read_enriched_store(spark, f"{root}/goals_enriched", match_results(spark, data_dir))


def goal_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """One notification per goal of the stream, with the running score of its match."""
    root = fresh_dir(spark, "notify")
    _run(notifications.notify_goals(spark, goal_record_stream(spark, data_dir), f"{root}/notifications", f"{root}/_checkpoint"))
    return notifications.read_notifications(spark, f"{root}/notifications")


def _tally(spark: SparkSession, data_dir: str, build: Callable[[DataFrame], DataFrame], keys: list[str], name: str) -> DataFrame:
    root = fresh_dir(spark, name)
    tally = build(goal_record_stream(spark, data_dir))
    _run(tallies.run_tally(tally, f"{root}/tally", f"{root}/_checkpoint", state_partitions=_state_partitions(spark)))
    return tallies.read_tally(spark, f"{root}/tally", tally.schema, keys)


def stream_goals_by_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goal records and mean minute per league, rewritten whole as the stream arrives."""
    root = fresh_dir(spark, "goals_by_league")
    tally = tallies.goals_by_league_tally(goal_record_stream(spark, data_dir))
    _run(tallies.run_tally(tally, f"{root}/tally", f"{root}/_checkpoint", state_partitions=_state_partitions(spark), whole=True))
    return read_newest(spark, f"{root}/tally", tally.schema)


def buffered_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries of the backlog, closed by size or time, read back from their log."""
    root = fresh_dir(spark, "delivery")
    stream = goal_record_stream(spark, data_dir, "goal_backlog")
    _run(delivery.deliver(spark, stream, f"{root}/archive", f"{root}/log", f"{root}/_checkpoint"))
    return delivery.read_deliveries(spark, f"{root}/log")


def stream_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per arrival day and error type, kept current over the stream."""
    return _tally(spark, data_dir, tallies.error_counts_tally, tallies.ERROR_KEYS, "error_counts")


def stream_hourly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, bytes and errors per arrival hour and shard, kept current over the stream."""
    return _tally(spark, data_dir, tallies.hourly_intake_tally, tallies.INTAKE_KEYS, "hourly_intake")


def stream_match_goal_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goal records and first and last arrival per match, kept current over the stream."""
    return _tally(spark, data_dir, tallies.match_goal_tally, tallies.MATCH_KEYS, "match_tally")
