"""Match reports over a folder of tables: each function takes (spark, data_dir).

`data_dir` holds `match_results.parquet` and the other tables; every function
reads the whole table and returns the report DataFrame without acting on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from goalline.operators import quality, reports, tables
from goalline.operators import events as ev
from goalline.sources.tables import match_results


def match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.match_stats(match_results(spark, data_dir))


def match_stats_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.match_stats_basic(match_results(spark, data_dir))


def competition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.competition_stats(match_results(spark, data_dir))


def competition_stats_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.competition_stats_basic(match_results(spark, data_dir))


def home_team_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.home_team_performance(match_results(spark, data_dir))


def home_team_performance_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.home_team_performance_basic(match_results(spark, data_dir))


def away_team_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.away_team_performance(match_results(spark, data_dir))


def away_team_performance_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.away_team_performance_basic(match_results(spark, data_dir))


def season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.season_summary(match_results(spark, data_dir))


def season_summary_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.season_summary_basic(match_results(spark, data_dir))


def referee_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.referee_statistics(match_results(spark, data_dir))


def goals_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.goals_by_season(match_results(spark, data_dir))


def verify_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.verify_load(match_results(spark, data_dir))


def smoke_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.smoke_counts(match_results(spark, data_dir))


def goal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.goal_totals(match_results(spark, data_dir))


def team_overall_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.team_overall_ranking(match_results(spark, data_dir))


def team_overall_ranking_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.team_overall_ranking_basic(match_results(spark, data_dir))


def home_away_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.home_away_comparison(match_results(spark, data_dir))


def home_away_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.home_away_goals(match_results(spark, data_dir))


def known_season_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.known_season_matches(match_results(spark, data_dir))


def high_scoring_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.high_scoring_matches(match_results(spark, data_dir), min_goals=4)


def high_scoring_matches_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.high_scoring_matches_basic(match_results(spark, data_dir), min_goals=4)


def matches_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.matches_detail(match_results(spark, data_dir))


def recent_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recent_matches(match_results(spark, data_dir), n=100)


def preview_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.preview(match_results(spark, data_dir), n=10)


def slice_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole table in match id order (start 0, no limit)."""
    return reports.slice_matches(match_results(spark, data_dir), start=0, limit=None)


def expand_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.expand_goals(match_results(spark, data_dir))


def duplicate_match_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_match_ids(match_results(spark, data_dir))


def stored_result_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.stored_result_mismatches(match_results(spark, data_dir))


def team_name_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.team_name_changes(match_results(spark, data_dir))


def competition_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.competition_standings(match_results(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.head_to_head(match_results(spark, data_dir))


def referee_card_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.referee_card_trends(match_results(spark, data_dir))


def team_form_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.team_form_table(match_results(spark, data_dir), last=5)


def match_attendance_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.match_attendance_trends(match_results(spark, data_dir))
