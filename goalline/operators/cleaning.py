"""Turning raw text match rows into typed, canonical match rows.

Two loading policies exist and both are kept:
  * strict (curated table): bad numbers become NULL and rows without a
    parsable match id are dropped;
  * zero-fill (snapshot table): bad or missing numbers become 0 and no row is
    dropped.
Stored goal difference, totals, outcome and points are cast, never recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalline.functions.numbers import parse_integer
from goalline.functions.times import parse_utc_timestamp
from goalline.operators.parallel import spread_rows
from goalline.schema import CORE_MATCH_FIELDS, MATCH_ALIASES, MATCH_FIELDS

# Feed columns read as numbers, with their integer width.
NUMBER_COLUMNS: dict[str, str] = {
    name: ("bigint" if name == "match_id" else "int")
    for name, kind in MATCH_FIELDS
    if kind in ("int", "bigint")
}
# Alias columns checked as numbers too.
ALIAS_NUMBER_COLUMNS = {"ref_id": "int"}
DATE_COLUMNS = ["date_utc"]


def _text(df: DataFrame, name: str) -> Column:
    return F.col(name).cast("string") if name in df.columns else F.lit(None).cast("string")


def _with_alias(df: DataFrame, canonical: str, parse) -> Column:
    """Parsed canonical column, falling back to its aliases where NULL."""
    value = parse(_text(df, canonical))
    for alias, target in MATCH_ALIASES.items():
        if target == canonical and alias in df.columns:
            value = F.coalesce(value, parse(_text(df, alias)))
    return value


def cast_columns(feed: DataFrame, fields: list[tuple[str, str]] = MATCH_FIELDS) -> DataFrame:
    """Canonical typed columns from text: strict numbers (NULL when they do not
    parse), ISO-8601 kick-off times in UTC, text kept byte for byte, aliases
    filling canonical columns where those are NULL, absent columns NULL."""
    cols = []
    for name, kind in fields:
        if kind in ("int", "bigint"):
            value = _with_alias(feed, name, lambda c, k=kind: parse_integer(c, k))
        elif kind == "timestamp_ntz":
            value = _with_alias(feed, name, parse_utc_timestamp)
        else:
            value = _with_alias(feed, name, lambda c: c)
        cols.append(value.alias(name))
    return spread_rows(feed).select(*cols)


def drop_missing_keys(m: DataFrame, key: str = "match_id") -> DataFrame:
    """Drop rows whose key is NULL; repeats stay."""
    return m.filter(F.col(key).isNotNull())


def zero_fill(m: DataFrame, columns: list[str]) -> DataFrame:
    """NULL numbers (unparsable, missing or out of range) become 0."""
    return m.withColumns({c: F.coalesce(F.col(c), F.lit(0)) for c in columns if c in m.columns})


def coerce_snapshot(feed: DataFrame) -> DataFrame:
    """Zero-fill policy: the 23 core columns with 32-bit ids, bad numbers as 0."""
    fields = [(n, "int" if k in ("int", "bigint") else k) for n, k in CORE_MATCH_FIELDS]
    typed = cast_columns(feed, fields)
    return zero_fill(typed, [n for n, k in fields if k == "int"])


def feed_value_rejects(feed: DataFrame) -> DataFrame:
    """One row per (feed row, checked column) whose non-empty text does not
    parse as the loader reads it: src_file, raw match_id, column, raw text."""
    checked = {**{c: k for c, k in NUMBER_COLUMNS.items()}, **ALIAS_NUMBER_COLUMNS}
    entries = []
    for name, kind in checked.items():
        if name in feed.columns:
            raw = F.col(name)
            entries.append(F.struct(F.lit(name).alias("column_name"), raw.alias("raw_value"),
                                    parse_integer(raw, kind).isNull().alias("failed")))
    for name in DATE_COLUMNS:
        if name in feed.columns:
            raw = F.col(name)
            entries.append(F.struct(F.lit(name).alias("column_name"), raw.alias("raw_value"),
                                    parse_utc_timestamp(raw).isNull().alias("failed")))
    src = F.col("src_file") if "src_file" in feed.columns else F.lit(None).cast("string")
    return (
        feed.select(src.alias("src_file"), F.col("match_id").alias("_raw_id"), F.inline(F.array(*entries)))
        .filter(F.col("raw_value").isNotNull() & (F.trim(F.col("raw_value")) != "") & F.col("failed"))
        .select("src_file", F.col("_raw_id").alias("match_id"), "column_name", "raw_value")
    )


def cleaning_counts(typed: DataFrame, key: str = "match_id") -> DataFrame:
    """Row counts of a load before and after dropping rows without a key."""
    return typed.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.col(key)).alias("rows_kept"),
    ).withColumn("rows_dropped", F.col("rows_read") - F.col("rows_kept"))
