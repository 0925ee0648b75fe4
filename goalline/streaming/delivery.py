"""Delivering the goal stream in batches that close by size or by time, with a log of every delivery.

Each shard fills its own deliveries in order of arrival: one closes with the record that brings its
payloads to `MAX_BYTES`, or when a record arrives `INTERVAL` after it opened. The arrival time is the
clock, so a backlog drains as fast as it can be read, and neither restarts nor other cuts of the
stream into micro-batches change a delivery. A delivery still open after a micro-batch is logged as
far as it came; the next one takes it up from there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from goalline.schema import struct_type
from goalline.streaming.archive import archive_lines
from goalline.streaming.sources import trigger_options
from goalline.streaming.store import append_batch, read_latest

MAX_BYTES = 5 * 1024 * 1024
INTERVAL = np.timedelta64(300, "s")
KEY = ["shard_id", "delivery_no"]
LOG_SCHEMA = struct_type(
    [("shard_id", "string"), ("delivery_no", "bigint"), ("opened_at", "timestamp_ntz"), ("records", "bigint"), ("payload_bytes", "bigint"), ("closed_by", "string")]
)


def cut_deliveries(max_bytes: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Log rows of the deliveries that the records of each shard, in order, fill. A row with a
    `delivery_no` is no record but the shard's latest delivery, which comes first."""
    shard = latest = None
    for batch in batches:
        log = []
        shards = batch.column("shard_id")
        edges = [0, *(np.flatnonzero(pc.not_equal(shards[1:], shards[:-1]).to_numpy(zero_copy_only=False)) + 1).tolist(), len(shards)]
        for start, end in zip(edges, edges[1:]):
            if start == end:
                continue
            if shards[start].as_py() != shard:
                if latest and latest[4] is None:
                    log.append((shard, *latest))
                shard, latest = shards[start].as_py(), [0, None, 0, 0, "before the first"]
            if batch.column("delivery_no")[start].is_valid:
                latest = [batch.column(name)[start].as_py() for name in LOG_SCHEMA.names[1:]]
                latest[1] = np.datetime64(latest[1])
                start += 1
            times = batch.column("opened_at")[start:end].to_numpy(zero_copy_only=False)
            sizes = np.cumsum(batch.column("payload_bytes")[start:end].to_numpy())
            at, taken = 0, 0
            while at < len(times):
                if latest[4] is not None:
                    latest = [latest[0] + 1, times[at], 0, 0, None]
                late = int(np.searchsorted(times, latest[1] + INTERVAL))
                full = int(np.searchsorted(sizes, max_bytes - latest[3] + taken)) + 1
                upto = max(at, min(late, full, len(times)))
                total = int(sizes[upto - 1]) if upto else 0
                latest[2] += upto - at
                latest[3] += total - taken
                if full <= min(late, len(times)):
                    latest[4] = "size"
                elif late < len(times):
                    latest[4] = "time"
                if latest[4]:
                    log.append((shard, *latest))
                at, taken = upto, total
        if log:
            yield _log(log)
    if latest and latest[4] is None:
        yield _log([(shard, *latest)])


def _log(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int64(), pa.timestamp("us"), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=LOG_SCHEMA.names)


def log_deliveries(records: DataFrame, log: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Deliveries that `records` open, continue or close after those in `log`. Only arrival times and
    sizes travel, so a busy shard is a long but narrow list for its task."""
    latest = log.groupBy("shard_id").agg(F.max_by(F.struct(*LOG_SCHEMA.names[1:]), "delivery_no").alias("last")).select("shard_id", "last.*")
    sizes = records.select(
        "shard_id", F.lit(None).cast("bigint").alias("delivery_no"), F.col("arrival_ts").alias("opened_at"), F.lit(1).cast("bigint").alias("records"),
        F.coalesce(F.octet_length("payload"), F.lit(0)).cast("bigint").alias("payload_bytes"), F.lit(None).cast("string").alias("closed_by"), "seq",
    )
    rows = latest.join(records.select("shard_id").distinct(), "shard_id", "left_semi").withColumn("seq", F.lit(None).cast("bigint")).unionByName(sizes)
    ordered = rows.repartition("shard_id").sortWithinPartitions("shard_id", F.col("delivery_no").isNull(), "opened_at", "seq")
    return ordered.mapInArrow(partial(cut_deliveries, max_bytes), LOG_SCHEMA)


def deliver(
    spark: SparkSession, stream: DataFrame, path: str, log_path: str, checkpoint: str, interval: str | None = None, max_bytes: int = MAX_BYTES
) -> StreamingQuery:
    """Write the payloads of the stream to the archive at `path`, and the deliveries to `log_path`.
    A replayed micro-batch replaces what it wrote before."""

    def run(batch: DataFrame, batch_id: int) -> None:
        lines = archive_lines(batch).withColumn("batch_id", F.lit(batch_id))
        writer = lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year", "month", "day", "batch_id")
        writer.text(path, compression="gzip", lineSep="\n")
        earlier = read_latest(spark, log_path, LOG_SCHEMA, KEY, before=batch_id)
        append_batch(log_deliveries(batch, earlier, max_bytes), batch_id, log_path)

    return stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint).trigger(**trigger_options(interval)).start()


def read_deliveries(spark: SparkSession, log_path: str) -> DataFrame:
    """Every delivery; one that is still open will close by time if nothing more arrives."""
    return read_latest(spark, log_path, LOG_SCHEMA, KEY).fillna("time", ["closed_by"])
