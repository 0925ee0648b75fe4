"""Append-only Parquet stores that streams keep current, one micro-batch at a time.

A batch adds the newest row of every key it touched, in partitions of its own
(`batch_id`), and neither reads nor rewrites what earlier batches stored. A stop
in the middle of a write loses nothing: the replayed batch replaces its own
partitions only. Readers pick one row per key. A store and the checkpoint of
the stream that fills it belong together.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMPACTED = -1
"""Batch id of rows carried over from another store; every batch of a stream comes after it."""


def append_batch(rows: DataFrame, batch_id: int, path: str, part_cols: list[str] | None = None) -> None:
    """Store the rows of one batch under their partition columns and the batch id."""
    (
        rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*(part_cols or []), "batch_id")
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Everything stored at `path`, with its batch id; empty before the first batch."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)


def read_latest(spark: SparkSession, path: str, schema: T.StructType, keys: list[str], before: int | None = None) -> DataFrame:
    """The row that the latest batch, of those `before` one where given, stored for each key."""
    rows = read_batches(spark, path, schema)
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*schema.names), "batch_id").alias("_row"))
    return latest.select("_row.*")


def replace_all(rows: DataFrame, batch_id: int, path: str) -> None:
    """Store a whole new version of a small table in place of the one before last, so readers
    always find a complete one."""
    versioned = rows.withColumns({"batch_id": F.lit(batch_id).cast("bigint"), "slot": F.lit(batch_id % 2)})
    versioned.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slot").parquet(path)


def read_newest(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest version of a table kept by replace_all."""
    rows = read_batches(spark, path, schema)
    newest = rows.agg(F.max("batch_id").alias("batch_id"))
    return rows.join(F.broadcast(newest), "batch_id").select(*schema.names)


def compact(current: DataFrame, path: str, part_cols: list[str] | None = None) -> None:
    """Start a new store at `path` from the current rows of an old one.

    Run it while the stream is stopped, then restart the stream with its checkpoint
    and the new path; the old folder is no longer needed.
    """
    append_batch(current, COMPACTED, path, part_cols)
