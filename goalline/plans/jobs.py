"""End-to-end batch jobs: loading matches, refreshing the snapshot, rebuilding
the clean goal store, publishing goal events, exporting and registering views.

Each job takes DataFrames or paths and returns a small dict of what it did;
all heavy work is a Spark plan with one scan of its input.
"""

from __future__ import annotations

import logging
import warnings

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goalline.operators import cleaning, events, goals, merging, reports, sheets
from goalline.schema import CORE_MATCH_SCHEMA, GOAL_COLUMNS, GOAL_SCHEMA, MATCH_COLUMNS, MATCH_SCHEMA
from goalline.sources import files
from goalline.sources.catalog import register_table, register_views

log = logging.getLogger(__name__)


# --------------------------------------------------------------------------
# Matches
# --------------------------------------------------------------------------


def load_matches(
    spark: SparkSession,
    feed: DataFrame,
    out_path: str,
    table: str | None = None,
    rejects_path: str | None = None,
) -> dict:
    """Curated load: cast, parse kick-off times, drop keyless rows, write by season.

    Row counts before and after dropping keyless rows are gathered with an
    observation during the write, so the input is scanned once. Values that
    failed to parse are written beside the table when `rejects_path` is set.
    """
    typed = cleaning.cast_columns(feed)
    counts = Observation("load_matches")
    observed = typed.observe(
        counts, F.count(F.lit(1)).alias("rows_read"), F.count("match_id").alias("rows_kept")
    )
    files.write_partitioned(cleaning.drop_missing_keys(observed), out_path, "season")
    result = {"path": out_path, **counts.get}
    log.info("load_matches: %(rows_read)s rows read, %(rows_kept)s kept with a match id", result)
    if rejects_path:
        cleaning.feed_value_rejects(feed).write.mode("overwrite").parquet(rejects_path)
        result["rejects_path"] = rejects_path
    if table:
        register_table(spark, table, out_path, MATCH_SCHEMA, partition_by=["season"])
        result["table"] = table
    return result


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """The curated match table written by load_matches, canonical column order."""
    return spark.read.schema(MATCH_SCHEMA).parquet(path).select(*MATCH_COLUMNS)


def load_matches_from_csv(spark: SparkSession, csv_path: str, out_path: str, table: str | None = None,
                          rejects_path: str | None = None, line_breaks: bool = True) -> dict:
    """load_matches over CSV files read by header name, all values text."""
    return load_matches(spark, files.scan_csv_text(spark, csv_path, line_breaks=line_breaks), out_path, table, rejects_path)


def merge_match_deliveries(spark: SparkSession, current: DataFrame, feed: DataFrame, out_path: str, table: str | None = None) -> dict:
    """Bring the curated matches up to date with the raw rows of delivered files.

    The merged table is written whole to `out_path`, a new folder, and `table` is pointed there
    afterwards, so readers and a failed run keep the old one. Returns how many matches were added
    and changed.
    """
    counts = Observation("merge_match_deliveries")
    merged = merging.merge_matches(current, feed).observe(
        counts, F.count_if(F.col("change") == "added").alias("added"), F.count_if(F.col("change") == "changed").alias("changed")
    )
    spark.createDataFrame([], MATCH_SCHEMA).write.mode("errorifexists").parquet(out_path)
    files.write_partitioned(merged.drop("change"), out_path, "season")
    result = {"path": out_path, **counts.get}
    log.info("merge_match_deliveries: %(added)s matches added, %(changed)s changed", result)
    if table:
        register_table(spark, table, out_path, MATCH_SCHEMA, partition_by=["season"])
        result["table"] = table
    return result


def complete_match_scores(spark: SparkSession, current: DataFrame, match_sheets: DataFrame, out_path: str, table: str | None = None) -> dict:
    """Write the match table with missing final scores taken from the score sheets to `out_path`, a new
    folder, then point `table` there. Returns how many rows were repaired."""
    counts = Observation("complete_match_scores")
    rows = sheets.complete_scores(current, match_sheets).observe(counts, F.count_if("repaired").alias("repaired"))
    spark.createDataFrame([], MATCH_SCHEMA).write.mode("errorifexists").parquet(out_path)
    files.write_partitioned(rows.drop("repaired"), out_path, "season")
    result = {"path": out_path, **counts.get}
    log.info("complete_match_scores: %(repaired)s rows repaired", result)
    if table:
        register_table(spark, table, out_path, MATCH_SCHEMA, partition_by=["season"])
        result["table"] = table
    return result


def refresh_snapshot(spark: SparkSession, feed: DataFrame, out_path: str, table: str) -> dict:
    """Zero-fill load into one gzip Parquet snapshot, recreate its table and
    run the load check. A failed check only warns."""
    files.write_snapshot(cleaning.coerce_snapshot(feed), out_path, "gzip")
    register_table(spark, table, out_path, CORE_MATCH_SCHEMA)
    result = {"path": out_path, "table": table}
    try:
        check = reports.verify_load(spark.table(table)).first().asDict()
        result["check"] = check
        log.info("refresh_snapshot: load check %s", check)
        if not check["total_rows"]:
            warnings.warn(f"load check: table {table} is empty", stacklevel=2)
    except Exception as exc:
        warnings.warn(f"load check failed: {exc}", stacklevel=2)
        result["check"] = None
    return result


# --------------------------------------------------------------------------
# Goals
# --------------------------------------------------------------------------


def with_goal_month(g: DataFrame) -> DataFrame:
    """Add zero-padded year and month of the goal time as partition columns."""
    return g.withColumn("year", F.date_format("event_ts", "yyyy")).withColumn(
        "month", F.date_format("event_ts", "MM")
    )


def read_goal_store(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType(
        GOAL_SCHEMA.fields + [T.StructField("year", T.StringType()), T.StructField("month", T.StringType())]
    )
    return spark.read.schema(schema).parquet(path).select(*GOAL_COLUMNS)


def rebuild_clean_goals(records: DataFrame, out_path: str) -> dict:
    """Batch replay: parse every raw record, clean, and replace the whole clean
    goal store, partitioned by year and month of the goal time."""
    clean = goals.clean_goals(goals.parse_goal_records(records))
    files.write_partitioned(with_goal_month(clean), out_path, ["year", "month"])
    return {"path": out_path}


def publish_goal_events(m: DataFrame, target: str, format: str = "parquet") -> dict:
    """Expand scores into goal events and append them, keyed by match id, to
    the stream target; a match's events stay together and in goal order.
    Returns the number of events sent."""
    sent = Observation("publish_goal_events")
    ordered = events.publish_order(m).observe(sent, F.count(F.lit(1)).alias("events_sent"))
    ordered.write.mode("append").format(format).save(target)
    result = {"target": target, **sent.get}
    log.info("publish_goal_events: %(events_sent)s events sent to %(target)s", result)
    return result


def backfill_missing_goals(m: DataFrame, known: DataFrame, target: str) -> dict:
    """Append the goals that final scores demand and neither `known` (event_id, match_key) nor the stream
    target holds to that target, in the form of publish_goal_events. Returns the number of goals
    published; running it again publishes none."""
    spark = m.sparkSession
    form = events.encode_events(events.expand_goals(m))
    spark.createDataFrame([], form.schema).write.mode("append").parquet(target)
    published = spark.read.schema(form.schema).parquet(target).select(events.event_id().alias("event_id"), F.col("key").alias("match_key"))
    sent = Observation("backfill_missing_goals")
    missing = events.missing_goals(m, known.select("event_id", "match_key").union(published))
    placed = missing.repartitionByRange("match_id").sortWithinPartitions("match_id", F.col("is_home").desc(), "goal_number")
    events.encode_events(placed).observe(sent, F.count(F.lit(1)).alias("goals_published")).write.mode("append").parquet(target)
    result = {"target": target, **sent.get}
    log.info("backfill_missing_goals: %(goals_published)s goals published to %(target)s", result)
    return result


# --------------------------------------------------------------------------
# Serving
# --------------------------------------------------------------------------

REPORT_VIEWS = [
    "match_stats", "competition_stats", "home_team_performance", "away_team_performance",
    "team_overall_ranking", "high_scoring_matches", "season_summary", "home_away_comparison",
    "matches_detail", "referee_statistics", "recent_matches", "goals_by_season", "home_away_goals",
]


def register_report_views(spark: SparkSession, m: DataFrame) -> DataFrame:
    """Register the match reports and saved queries as temporary views, so
    plain SQL can select them by name; registering again replaces them."""
    views = {name: getattr(reports, name)(m) for name in REPORT_VIEWS}
    return register_views(spark, views)
