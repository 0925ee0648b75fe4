"""Read the football tables from a folder of Parquet files.

Each table is `<folder>/<name>.parquet` (a file or a folder of part files).
Readers select the canonical columns by name and cast them to their canonical
types, so column order in the files never matters; casts between equal types
are removed by the optimizer and column pruning still reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalline.schema import (
    FEED_COLUMNS,
    GOAL_FIELDS,
    GOAL_RECORD_FIELDS,
    MATCH_FIELDS,
    MATCH_SHEET_FIELDS,
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _conform(df: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    present = set(df.columns)
    return df.select(
        *[
            (F.col(n).cast(t) if n in present else F.lit(None).cast(t)).alias(n)
            for n, t in fields
        ]
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated matches, 33 canonical columns."""
    return _conform(read_table(spark, data_dir, "match_results"), MATCH_FIELDS)


def match_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw match rows as delivered, every value text, with the source file name."""
    return _conform(read_table(spark, data_dir, "match_feed"), [(c, "string") for c in FEED_COLUMNS])


def goal_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goal stream records as received (batch view)."""
    return _conform(read_table(spark, data_dir, "goal_records"), GOAL_RECORD_FIELDS)


def goal_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals stored earlier in the clean goal store, canonical goal columns."""
    return _conform(read_table(spark, data_dir, "goal_archive"), GOAL_FIELDS)


def match_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score sheets, one row per played match with all its goals."""
    return _conform(read_table(spark, data_dir, "match_sheets"), MATCH_SHEET_FIELDS)
