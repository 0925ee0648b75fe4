"""Split the goal stream into good records and error records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from goalline.operators.goals import classify_records
from goalline.streaming.store import read_batches
from goalline.streaming.sources import trigger_options


def classified(stream: DataFrame) -> DataFrame:
    """seq, arrival_date, payload and error_type of every record."""
    return classify_records(stream).select(
        "seq", F.to_date("arrival_ts").alias("arrival_date"), "payload", "error_type"
    )


def route_errors(
    stream: DataFrame, good_path: str, error_path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Good records to `good_path` by arrival date; error records to
    `error_path` by arrival date and error type.

    Each micro-batch writes into its own batch_id partition with dynamic
    partition overwrite, so replaying a batch after a failure rewrites the
    same files instead of adding copies.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(batch_id)).persist()
        try:
            (
                rows.filter(F.col("error_type").isNull()).drop("error_type")
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("arrival_date", "batch_id").parquet(good_path)
            )
            (
                rows.filter(F.col("error_type").isNotNull())
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("arrival_date", "error_type", "batch_id").parquet(error_path)
            )
        finally:
            rows.unpersist()

    return (
        classified(stream).writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(interval))
        .start()
    )


def read_routed(spark: SparkSession, good_path: str, error_path: str) -> DataFrame:
    """Both stores read back as one table: seq, arrival_date, payload, error_type.
    A store that never received a record reads as empty."""
    good_schema = T.StructType.fromDDL("seq bigint, payload string, arrival_date date")
    bad_schema = T.StructType.fromDDL(
        "seq bigint, payload string, arrival_date date, error_type string"
    )
    good = read_batches(spark, good_path, good_schema)
    bad = read_batches(spark, error_path, bad_schema)
    cols = ["seq", "arrival_date", "payload", "error_type"]
    return good.withColumn("error_type", F.lit(None).cast("string")).select(*cols).unionByName(bad.select(*cols))
