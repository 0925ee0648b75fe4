"""Streaming sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql import types as T

from goalline.schema import GOAL_RECORD_SCHEMA


def read_event_stream(
    spark: SparkSession,
    path: str,
    format: str = "parquet",
    schema: T.StructType = GOAL_RECORD_SCHEMA,
    **options: str,
) -> DataFrame:
    """Consume record files landing under `path` incrementally, as opaque records.

    Options pass through to the file source: for example `pathGlobFilter` to
    pick files, `maxBytesPerTrigger` or `maxFilesPerTrigger` to cap a batch.
    """
    reader = spark.readStream.format(format).schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


def trigger_options(interval: str | None) -> dict:
    """Keyword arguments for DataStreamWriter.trigger: a processing-time
    interval, or process everything available and stop when None."""
    return {"processingTime": interval} if interval else {"availableNow": True}


ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
"""Settings that keep a query's state on the executors' disks with a bounded cache, and store only
each batch's changes in the checkpoint."""


def start(writer: DataStreamWriter, state_partitions: int | None = None, path: str | None = None, on_disk: bool = False) -> StreamingQuery:
    """Start a streaming query. A stateful query takes its number of state partitions and its kind
    of state store from the session when it first starts (later restarts keep them), so
    `state_partitions` and `on_disk`, for state that grows without end, are applied just for the
    start and the session's settings are restored afterwards."""
    settings = dict(ON_DISK) if on_disk else {}
    if state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    conf = SparkSession.getActiveSession().conf
    old = {key: conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            conf.set(key, value)
        return writer.start(path) if path else writer.start()
    finally:
        for key, value in old.items():
            conf.unset(key) if value is None else conf.set(key, value)
