"""Spreading CPU-heavy row work over the cluster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread_rows(df: DataFrame) -> DataFrame:
    """Deal the rows of a batch input out anew, so per-row parsing uses every core
    also when the input is one large unsplittable file. Spark picks the number of
    partitions from the size of the data. Streams pass through."""
    return df if df.isStreaming else df.hint("rebalance")


def fence_column() -> Column:
    """The partition id, a non-deterministic column. Projected after expensive
    expressions and referenced by the filter that follows, it keeps the
    optimizer from pushing that filter (and filters applied later) below the
    projection, where they would be rewritten in terms of, and re-evaluate, the
    expressions that produced their columns, possibly before rows are spread."""
    return F.spark_partition_id()
