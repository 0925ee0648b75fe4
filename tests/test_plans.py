"""Plan shapes: one scan per report, pruned columns, pushed filters,
partition pruning and no Python in the data path."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from goalline.operators import goals, reports, quality, tables
from goalline.plans import jobs
from goalline.sources.tables import goal_archive, goal_records, match_feed, match_results


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def m(spark, data_root):
    return match_results(spark, f"{data_root}/sf0.01")


@pytest.mark.parametrize("report", [
    reports.team_overall_ranking, reports.team_overall_ranking_basic, reports.home_away_comparison,
    reports.home_away_goals, tables.competition_standings, quality.team_name_changes,
])
def test_side_reports_scan_once(m, report):
    text = plan_text(report(m))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1


def test_league_table_has_one_shuffle_before_the_sort(m):
    text = plan_text(reports.team_overall_ranking(m))
    assert len(re.findall(r"Exchange \(\d+\)\n.*\n?.*hashpartitioning", text)) <= 1
    assert text.count("hashpartitioning") == 1


def test_scans_read_only_needed_columns(m):
    text = plan_text(reports.referee_statistics(m))
    schema = re.search(r"ReadSchema: struct<(.*)>", text).group(1)
    names = {f.split(":")[0] for f in schema.split(",")}
    assert names == {"referee_id", "referee", "fulltime_home", "fulltime_away", "yellow_cards_home",
                     "yellow_cards_away", "red_cards_home", "red_cards_away", "date_utc"}


def test_filters_reach_the_scan(m):
    text = plan_text(reports.high_scoring_matches(m))
    assert "PushedFilters: [IsNotNull(fulltime_home), IsNotNull(fulltime_away)]" in text


def test_known_season_prunes_partitions(spark, data_root, scratch):
    jobs.load_matches(spark, match_feed(spark, f"{data_root}/sf0.01"), f"{scratch}/m")
    curated = jobs.read_curated(spark, f"{scratch}/m")
    text = plan_text(reports.goals_by_season(curated))
    assert "PartitionFilters: [isnotnull(season" in text


@pytest.mark.parametrize("build", [
    lambda s, d: goals.clean_goals(goals.parse_goal_records(goal_records(s, d))),
    lambda s, d: goals.enrich_goals(goal_archive(s, d), match_results(s, d)),
    lambda s, d: reports.team_overall_ranking(match_results(s, d)),
])
def test_no_python_in_the_data_path(spark, data_root, build):
    text = plan_text(build(spark, f"{data_root}/sf0.01"))
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_goal_filters_stay_above_the_parse(spark, data_root):
    text = plan_text(goals.clean_goals(goals.parse_goal_records(goal_records(spark, f"{data_root}/sf0.01"))))
    scan_filter = re.search(r"^\(\d+\) Filter\n.*\nCondition : (.*)$", text, re.M)
    # no filter evaluates JSON parsing in the scan task
    first_filter = text.split("(1) Scan parquet", 1)[1].split("Exchange", 1)[0]
    assert "parseJson" not in first_filter
    assert scan_filter is not None
