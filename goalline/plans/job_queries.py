"""Batch jobs run over a folder of tables: each function takes (spark, data_dir),
runs the job into a fresh folder under the shared checkpoint folder and returns
what the job stored, read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalline.operators import cleaning, events, goals, reports
from goalline.plans import jobs
from goalline.schema import CORE_MATCH_COLUMNS
from goalline.sources import files
from goalline.sources.tables import goal_archive, goal_records, match_feed, match_results, match_sheets
from goalline.storage import fresh_dir


def load_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated match table loaded from the raw feed, read back (33 columns)."""
    root = fresh_dir(spark, "load")
    jobs.load_matches(spark, match_feed(spark, data_dir), f"{root}/matches", table="curated_matches",
                      rejects_path=f"{root}/matches_rejects")
    return jobs.read_curated(spark, f"{root}/matches")


def merge_match_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated matches with every delivered file merged in, read back."""
    out = f"{fresh_dir(spark, 'merge')}/matches"
    jobs.merge_match_deliveries(spark, match_results(spark, data_dir), match_feed(spark, data_dir), out, table="merged_matches")
    return jobs.read_curated(spark, out)


def complete_match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The match table after its missing scores were filled in from the score sheets, read back."""
    out = f"{fresh_dir(spark, 'scores')}/matches"
    jobs.complete_match_scores(spark, match_results(spark, data_dir), match_sheets(spark, data_dir), out, table="completed_matches")
    return jobs.read_curated(spark, out)


def feed_value_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values that failed to parse during the curated load, read back from the
    quarantine folder written beside the table."""
    root = fresh_dir(spark, "load")
    jobs.load_matches(spark, match_feed(spark, data_dir), f"{root}/matches", rejects_path=f"{root}/matches_rejects")
    return spark.read.parquet(f"{root}/matches_rejects").select("src_file", "match_id", "column_name", "raw_value")


def refresh_match_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zero-filled snapshot table (23 core columns) after a refresh."""
    root = fresh_dir(spark, "snapshot")
    jobs.refresh_snapshot(spark, match_feed(spark, data_dir), f"{root}/match_snapshot", "match_snapshot")
    return spark.table("match_snapshot").select(*CORE_MATCH_COLUMNS)


def rebuild_clean_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean goal store rebuilt from every raw goal record, read back."""
    out = f"{fresh_dir(spark, 'goals')}/clean_goals"
    jobs.rebuild_clean_goals(goal_records(spark, data_dir), out)
    return jobs.read_goal_store(spark, out)


def publish_goal_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goal events published from every match score, read back from the target."""
    target = f"{fresh_dir(spark, 'publish')}/goal_events"
    jobs.publish_goal_events(match_results(spark, data_dir), target)
    return spark.read.parquet(target).select("key", "match_id", "is_home", "goal_number", "value")


def backfill_missing_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals published because neither the goal records nor the goal store held them, read back."""
    target = f"{fresh_dir(spark, 'backfill')}/goal_events"
    stored = goal_archive(spark, data_dir).select("event_id", "match_key")
    received = goals.parse_goal_records(goal_records(spark, data_dir)).select("event_id", "match_key")
    jobs.backfill_missing_goals(match_results(spark, data_dir), stored.union(received), target)
    names = F.from_json("value", "team string, opponent string")
    return spark.read.parquet(target).select(events.event_id().alias("event_id"), "match_id", "is_home", "goal_number", names.alias("names")).select(
        "event_id", "match_id", "is_home", "goal_number", "names.*"
    )


def register_report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.register_report_views(spark, match_results(spark, data_dir))


def export_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """The league table exported as CSV files with a header, read back."""
    ranking = reports.team_overall_ranking(match_results(spark, data_dir))
    out = f"{fresh_dir(spark, 'export')}/team_overall_ranking"
    files.export_result(ranking, out, format="csv")
    return files.read_export(spark, out, ranking.schema)


def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read from the raw feed, rows kept by the curated load and rows
    dropped for an unparsable match id."""
    return cleaning.cleaning_counts(cleaning.cast_columns(match_feed(spark, data_dir)))
