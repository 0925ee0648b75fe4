"""File sources and sinks: CSV scans, partitioned and snapshot Parquet, exports."""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True}


def scan_csv_inferred(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """CSV file or folder with a header; column types inferred from the data.

    Inference costs an extra pass over the files; prefer scan_csv_text plus the
    strict casts of the cleaning operators for production loads. `line_breaks` as in scan_csv_text.
    """
    return spark.read.options(**CSV_OPTIONS | {"multiLine": line_breaks}).csv(path, inferSchema=True)


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """File names grouped by the text of their first line."""
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at"),
        F.col("_metadata.file_block_start").alias("start"),
    )
    headers = lines.where("start = 0").groupBy("file").agg(F.min_by("value", "at").alias("header"))
    groups = headers.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files"))
    return [[unquote(f) for f in row.files] for row in groups.orderBy("header").collect()]


def scan_csv_text(spark: SparkSession, path: str, with_file_name: bool = True, line_breaks: bool = True) -> DataFrame:
    """CSV file or folder read by header name, every value a string.

    Files of different column orders may sit in one folder: files with the same
    header are read together, and columns that some lack are NULL there. Quoted
    values may hold line breaks, so one task reads a whole file; for a feed known to have none,
    `line_breaks=False` lets many tasks share a large file. Finding the headers costs a pass over the text. The
    source file of each row is kept in `src_file` when asked, for quarantine reports.
    """
    parts = [spark.read.options(**CSV_OPTIONS | {"multiLine": line_breaks}).csv(files) for files in _files_by_header(spark, path)]
    if with_file_name:
        parts = [part.withColumn("src_file", F.col("_metadata.file_path")) for part in parts]
    if not parts:
        return spark.createDataFrame([], "src_file string")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def write_partitioned(df: DataFrame, path: str, by: str | list[str] = "season") -> None:
    """Replace the whole dataset at `path` with Parquet, one folder per key value.

    The rebalance hint lets adaptive execution split a large partition value
    over several tasks and merge small ones, instead of a fixed coalesce that
    caps parallelism.
    """
    keys = [by] if isinstance(by, str) else list(by)
    (
        df.hint("rebalance", *keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*keys)
        .parquet(path)
    )


def write_snapshot(df: DataFrame, path: str, compression: str = "gzip") -> None:
    """Replace an unpartitioned Parquet snapshot; many part files are allowed."""
    df.write.mode("overwrite").option("compression", compression).parquet(path)


EXPORT_CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
NO_VALUE = "\x00"
"""Read in place of a field with nothing in it, so that one with quoted empty text stays text."""


def export_result(df: DataFrame, path: str, format: str = "csv", mode: str = "overwrite") -> None:
    """Store a query result at `path` as files with a header (CSV by default). Text keeps its spaces
    and line breaks; a NULL is an empty field, an empty text a quoted one."""
    df.write.mode(mode).format(format).options(**EXPORT_CSV if format == "csv" else {}).save(path)


def read_export(spark: SparkSession, path: str, schema, format: str = "csv") -> DataFrame:
    """Read back an exported result with its schema."""
    options = EXPORT_CSV | {"multiLine": True, "nullValue": NO_VALUE} if format == "csv" else {}
    return spark.read.format(format).schema(schema).options(**options).load(path)
