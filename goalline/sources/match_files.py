"""Match CSV files of differing layouts, read by header name in one pass.

Spark reads the records with numbered columns, a file by one task and in order, so the first record
of a file is its header. A step over whole columns then puts every value under the name that its
own file gives it: the plan stays the same however many layouts there are, and nothing is read
twice. Quoted values may hold commas, quotes and line breaks; empty values are NULL.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goalline.functions.numbers import NUMBER_PATTERN
from goalline.functions.times import parse_utc_timestamp
from goalline.schema import FEED_COLUMNS

MAX_COLUMNS = 100
"""Columns that a file may have; a wider one is refused rather than cut."""
TYPES = ["int", "bigint", "double", "timestamp", "string"]
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str | None], pa.RecordBatch]]:
    """Consecutive records of one file, with the file's name and header."""
    file, header = None, []
    for batch in batches:
        files = batch.column("file")
        starts = [0, *(np.flatnonzero(pc.not_equal(files[1:], files[:-1]).to_numpy(zero_copy_only=False)) + 1).tolist()] if len(files) else []
        for start, end in zip(starts, [*starts[1:], len(files)]):
            if files[start].as_py() != file:
                file = files[start].as_py()
                header = [batch.column(i)[start].as_py() for i in range(MAX_COLUMNS + 1)]
                if header[MAX_COLUMNS] is not None:
                    raise ValueError(f"{file} has more than {MAX_COLUMNS} columns")
                start += 1
            yield file, header, batch.slice(start, end - start)


def _records(spark: SparkSession, path: str) -> DataFrame:
    columns = ", ".join(f"_{i} string" for i in range(MAX_COLUMNS + 1))
    options = {"header": False, "escape": '"', "multiLine": True, "recursiveFileLookup": True}
    return spark.read.options(**options).schema(columns).csv(path).select("*", F.col("_metadata.file_path").alias("file"))


def scan_match_files(spark: SparkSession, path: str, columns: list[str] = FEED_COLUMNS) -> DataFrame:
    """All records of the CSV files under `path` as text in `columns`, by header name; columns that a
    file lacks are NULL. `src_file`, where wanted, is the path of the record's file."""

    def by_name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, header, rows in _segments(batches):
            values = [rows.column(header.index(c)) if c in header else pa.nulls(len(rows), pa.string()) for c in columns]
            if "src_file" in columns:
                values[columns.index("src_file")] = rows.column("file")
            yield pa.RecordBatch.from_arrays(values, names=columns)

    return _records(spark, path).mapInArrow(by_name, ", ".join(f"`{c}` string" for c in columns))


def type_level(text: Column) -> Column:
    """Place in TYPES of the first type that a value fits, spaces around it ignored; NULL if empty."""
    value = F.trim(text)
    integer = value.rlike(INTEGER_PATTERN)
    return (
        F.when(value == "", None)
        .when(integer & value.try_cast("int").isNotNull(), 0)
        .when(integer & value.try_cast("bigint").isNotNull(), 1)
        .when(value.rlike(NUMBER_PATTERN), 2)
        .when(parse_utc_timestamp(value).isNotNull(), 3)
        .when(value.isNotNull(), 4)
    )


def match_file_schemas(spark: SparkSession, path: str) -> DataFrame:
    """Per file and column of its header: records with a value, and the first type all of them fit.

    Types widen in order, but a timestamp beside a number leaves only text. What a column has seen is
    kept as the widest number and whether dates or text came up, which tasks merge in any order.
    """

    def long_form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, header, rows in _segments(batches):
            for i, name in enumerate(header):
                if name is not None and header.index(name) == i:
                    values = pa.concat_arrays([pa.array([None], pa.string()), rows.column(i).cast(pa.string())])
                    columns = [pa.repeat(file, len(values)), pa.repeat(name, len(values)), values]
                    yield pa.RecordBatch.from_arrays(columns, names=["src_file", "column_name", "value"])

    values = _records(spark, path).mapInArrow(long_form, "src_file string, column_name string, value string")
    seen = values.withColumn("level", type_level(F.col("value"))).groupBy("src_file", "column_name").agg(
        F.count("level").alias("filled"), F.min("level").alias("least"), F.max("level").alias("most")
    )
    mixed = (F.col("most") == 3) & (F.col("least") < 3)
    level = F.when(F.col("filled") == 0, 4).when(mixed, 4).otherwise(F.col("most"))
    return seen.select("src_file", "column_name", F.element_at(F.array(*map(F.lit, TYPES)), level + 1).alias("inferred_type"), "filled")
