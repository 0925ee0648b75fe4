"""Goal analytics over a folder of tables: each function takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from goalline.operators import goals as g
from goalline.operators import stream_health as sh
from goalline.sources.tables import goal_archive, goal_records, match_results

# Leagues of the dashboard filter's default selection: a name and a code.
DEFAULT_LEAGUES = ["Northvale League", "NVL"]


def parse_goal_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.parse_goal_records(goal_records(spark, data_dir))


def clean_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.clean_goals(goal_archive(spark, data_dir))


def live_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.live_goals(goal_archive(spark, data_dir), n=100)


def goals_by_league(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.goals_by_league(goal_archive(spark, data_dir))


def top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.top_scorers(goal_archive(spark, data_dir), n=10)


def goals_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.goals_by_minute(goal_archive(spark, data_dir), width=1)


def goal_match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.goal_match_summary(goal_archive(spark, data_dir))


def team_goal_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.team_goal_comparison(goal_archive(spark, data_dir))


def league_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.league_trends(goal_archive(spark, data_dir))


def filter_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.filter_leagues(goal_archive(spark, data_dir), DEFAULT_LEAGUES)


def enrich_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.enrich_goals(goal_archive(spark, data_dir), match_results(spark, data_dir))


def enriched_goals_by_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.enriched_goals_by_competition(
        g.enrich_goals(goal_archive(spark, data_dir), match_results(spark, data_dir))
    )


def goal_score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.goal_score_reconciliation(
        g.clean_goals(goal_archive(spark, data_dir)), match_results(spark, data_dir)
    )


def approx_distinct_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.approx_distinct_scorers(goal_archive(spark, data_dir))


def approx_goal_minute_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.approx_goal_minute_quantiles(goal_archive(spark, data_dir))


def hot_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return sh.hot_partition_keys(goal_records(spark, data_dir))


def late_goal_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sh.late_goal_arrivals(goal_records(spark, data_dir))


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sh.approx_arrival_delay_quantiles(goal_records(spark, data_dir))


def goal_timing_by_league(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.goal_timing_by_league(goal_archive(spark, data_dir), period=15)


def delivery_lag_by_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    return sh.delivery_lag_by_shard(goal_records(spark, data_dir))
