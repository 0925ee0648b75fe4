"""Raw archive of the goal stream: every payload unchanged, gzip text files
under year=/month=/day= of arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from goalline.streaming.sources import trigger_options

DELIVERY_INTERVAL = "300 seconds"

ESCAPE = "\x1e"
"""Marks a line break inside a payload, or itself: JSON text cannot hold this control character."""


def arrival_partitions(stream: DataFrame) -> list:
    """Zero-padded year, month and day of arrival (UTC wall clock)."""
    ts = F.col("arrival_ts")
    return [
        F.date_format(ts, "yyyy").alias("year"),
        F.date_format(ts, "MM").alias("month"),
        F.date_format(ts, "dd").alias("day"),
    ]


def archive_lines(stream: DataFrame) -> DataFrame:
    """Payloads as lines of the archive, with their folders. Only line breaks and ESCAPE itself change."""
    text = F.replace(F.coalesce("payload", F.lit("")), F.lit(ESCAPE), F.lit(f"{ESCAPE}s"))
    return stream.select(F.replace(text, F.lit("\n"), F.lit(f"{ESCAPE}n")).alias("value"), *arrival_partitions(stream))


def archive_raw_events(
    stream: DataFrame, path: str, checkpoint: str, interval: str | None = DELIVERY_INTERVAL
) -> StreamingQuery:
    """Archive payloads, one line per record, gzip-compressed.

    The file sink commits each batch atomically through its metadata log, so
    a restart from the checkpoint neither loses nor repeats records.
    """
    return (
        archive_lines(stream).writeStream.format("text")
        .option("lineSep", "\n")
        .option("compression", "gzip")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("year", "month", "day")
        .trigger(**trigger_options(interval))
        .start()
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive read back: payload byte for byte and its year, month, day folders."""
    text = F.replace(F.replace("value", F.lit(f"{ESCAPE}n"), F.lit("\n")), F.lit(f"{ESCAPE}s"), F.lit(ESCAPE))
    lines = spark.read.schema("value string, year string, month string, day string").format("text").option("lineSep", "\n").load(path)
    return lines.select(text.alias("payload"), "year", "month", "day")
