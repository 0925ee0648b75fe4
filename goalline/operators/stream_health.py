"""Health of the goal record stream: hot keys, lateness and delivery delay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalline.operators.goals import parse_goal_records


def hot_partition_keys(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Partition keys carrying at least `min_share` of all records.

    The total is a one-row aggregate joined on a constant key (a broadcast of
    one row), so no window over the whole stream is needed.
    """
    per_key = records.groupBy("partition_key").agg(F.count(F.lit(1)).alias("records"))
    total = records.agg(F.count(F.lit(1)).alias("_total"))
    return (
        per_key.withColumn("_one", F.lit(1))
        .join(F.broadcast(total.withColumn("_one", F.lit(1))), "_one")
        .filter(F.col("records") >= F.lit(min_share) * F.col("_total"))
        .select("partition_key", "records", (F.col("records") / F.col("_total")).alias("share"))
    )


def _delay_seconds() -> F.Column:
    """arrival_ts - event_ts in seconds, computed on the wall clocks themselves
    (both hold UTC), so no session time zone or daylight-saving shift enters."""
    return F.expr("CAST(CAST(arrival_ts - event_ts AS INTERVAL SECOND) AS DECIMAL(20, 6))").cast("double")


def late_goal_arrivals(records: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Good records that arrived more than `max_delay_hours` after they were built.

    Both timestamps are UTC wall clocks.
    """
    goals = parse_goal_records(records, keep=["seq", "partition_key", "arrival_ts"])
    delay_h = _delay_seconds() / 3600.0
    return (
        goals.filter(F.col("event_ts").isNotNull())
        .select("seq", "partition_key", "event_ts", "arrival_ts", delay_h.alias("delay_hours"))
        .filter(F.col("delay_hours") > max_delay_hours)
    )


def approx_arrival_delay_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per arrival day: exact record count and approximate delay percentiles
    (p50, p95, p99 in seconds) of parsed goals with a goal time."""
    goals = parse_goal_records(records, keep=["arrival_ts"]).filter(F.col("event_ts").isNotNull())
    q = F.percentile_approx(_delay_seconds(), [0.5, 0.95, 0.99], accuracy)
    return (
        goals.groupBy(F.to_date("arrival_ts").alias("arrival_date"))
        .agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
        .select(
            "arrival_date", "records",
            F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p95_seconds"), F.col("_q")[2].alias("p99_seconds"),
        )
    )


def delivery_lag_by_shard(records: DataFrame, target_seconds: float = 300.0) -> DataFrame:
    """Per shard and arrival hour: good records with a goal time, how many
    arrived more than `target_seconds` after they were built, and their share
    (the delivery target is five minutes)."""
    goals = parse_goal_records(records, keep=["shard_id", "arrival_ts"]).filter(F.col("event_ts").isNotNull())
    late = _delay_seconds() > F.lit(target_seconds)
    return (
        goals.groupBy(F.window("arrival_ts", "1 hour").alias("hour"), "shard_id")
        .agg(F.count(F.lit(1)).alias("records"), F.count_if(late).alias("late_records"))
        .select(
            F.col("hour.start").alias("hour_start"), "shard_id", "records", "late_records",
            (F.col("late_records") / F.col("records")).alias("late_share"),
        )
    )
