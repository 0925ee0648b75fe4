"""Reading corpus tables and the column conventions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goalline.llm.hashing import MISSING_ID


BATCH_ROWS = 512
"""Texts can be long, so this many travel between Spark and Python at once."""


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the corpus. Lowers the session's rows per Arrow batch to BATCH_ROWS."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def doc_key(id_col: str = "doc_id") -> Column:
    """The document id as a long that is never NULL."""
    return F.coalesce(F.col(id_col).cast("long"), F.lit(MISSING_ID))


def text_bytes(text_col: str = "text") -> Column:
    """The text's UTF-8 bytes; a NULL text counts as empty."""
    return F.coalesce(F.col(text_col), F.lit("")).cast("binary")


def total_bytes(df: DataFrame, text_col: str = "text") -> int:
    return df.agg(F.sum(F.octet_length(F.col(text_col)))).first()[0] or 0
