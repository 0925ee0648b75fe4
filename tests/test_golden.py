"""Hand-checkable match rows with NULL scores, and empty input."""

from __future__ import annotations

import datetime as dt

import pytest

from goalline.operators import events, reports
from goalline.schema import MATCH_SCHEMA


def _matches(spark, scores, season="2024/2025"):
    rows = []
    names = {"A": 1, "B": 2, "C": 3}
    for i, (home, away, fh, fa) in enumerate(scores, start=1):
        row = {f.name: None for f in MATCH_SCHEMA.fields}
        row.update(match_id=i, home_team=home, away_team=away, home_team_id=names[home],
                   away_team_id=names[away], fulltime_home=fh, fulltime_away=fa, season=season,
                   date_utc=dt.datetime(2024, 8, 1, 15, 0) + dt.timedelta(days=i), status="FINISHED")
        rows.append(tuple(row[f.name] for f in MATCH_SCHEMA.fields))
    return spark.createDataFrame(rows, MATCH_SCHEMA)


GOLDEN = [("A", "B", 3, 1), ("B", "C", 0, 0), ("C", "A", 2, 2), ("A", "C", None, None), ("B", "A", 1, None), ("C", "B", 0, 1)]


def test_league_table_golden(spark):
    rows = reports.team_overall_ranking(_matches(spark, GOLDEN)).collect()
    got = [(r.team_name, r.total_matches, r.total_wins, r.total_draws, r.total_losses, r.total_goals_for,
            r.total_goals_against, r.goal_difference, r.total_points, r.win_percentage, r.avg_goals_per_match)
           for r in rows]
    assert got == [
        ("A", 4, 1, 1, 0, 5, 4, 1, 4, 25.0, 1.25),
        ("B", 4, 1, 1, 1, 3, 3, 0, 4, 25.0, 0.75),
        ("C", 4, 0, 2, 1, 2, 3, -1, 2, 0.0, 0.5),
    ]


def test_golden_means_and_labels(spark):
    m = _matches(spark, GOLDEN)
    assert reports.match_stats(m).first().avg_goals_per_match == 2.25
    assert reports.goals_by_season(m).first().avg_goals_per_match == 1.5
    home = {r.home_team: r for r in reports.home_team_performance(m).collect()}
    basic = {r.home_team: r for r in reports.home_team_performance_basic(m).collect()}
    assert home["A"].avg_goals_home == 3.0 and basic["A"].avg_home_goals == 1.5
    assert sorted(r.match_id for r in reports.high_scoring_matches(m).collect()) == [1, 3]
    labels = {r.match_id: r.result_type for r in reports.matches_detail(m).collect()}
    assert [labels[i] for i in (2, 3, 4, 5)] == ["Draw"] * 4
    assert events.expand_goals(m).count() == 10


def test_goals_per_match_is_ratio_of_side_means(spark):
    m = _matches(spark, [("A", "B", 2, 0), ("B", "A", None, None)])
    a = [r for r in reports.team_overall_ranking(m).collect() if r.team_name == "A"][0]
    assert a.avg_goals_per_match == 2.0


def test_half_up_rounding(spark):
    m = _matches(spark, [("A", "B", 2, 0)] + [("A", "B", 1, 0)] * 199)
    assert reports.match_stats(m).first().avg_goals_per_match == 1.01


def test_single_match_season_has_null_stddev(spark):
    rows = reports.home_away_goals(_matches(spark, [("A", "B", 1, 0)])).collect()
    assert len(rows) == 2 and all(r.stddev_goals is None for r in rows)


def test_empty_input(spark):
    empty = spark.createDataFrame([], MATCH_SCHEMA)
    stats = reports.match_stats(empty).collect()
    assert len(stats) == 1 and stats[0].total_matches == 0 and stats[0].avg_goals_per_match is None
    comparison = reports.home_away_comparison(empty).collect()
    assert [r.location for r in comparison] == ["Away", "Home"]
    assert all(r.matches == 0 and r.wins is None and r.win_percentage is None for r in comparison)
    assert reports.goal_totals(empty).first().total_goals == 0
    for report in (reports.competition_stats, reports.team_overall_ranking, reports.referee_statistics):
        assert report(empty).count() == 0


@pytest.mark.parametrize("parts", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, data_root, parts):
    from goalline.sources.tables import match_results

    m = match_results(spark, f"{data_root}/odd")
    base = sorted(map(tuple, reports.team_overall_ranking(m).collect()), key=repr)
    again = sorted(map(tuple, reports.team_overall_ranking(m.repartition(parts)).collect()), key=repr)
    assert base == again
    table = reports.team_overall_ranking(m).collect()
    assert sum(r.total_wins for r in table) == sum(r.total_losses for r in table)
    assert sum(r.total_goals_for or 0 for r in table) == sum(r.total_goals_against or 0 for r in table)
    assert sum(r.total_matches for r in table) == 2 * m.count()


def test_loader_golden_cases(spark):
    from goalline.operators import cleaning
    from goalline.schema import FEED_COLUMNS

    # Made-up feed rows for the test.
    texts = [
        {"match_id": "1", "fulltime_home": "2", "date_utc": "2024-08-16T19:00:00Z"},
        {"match_id": "2", "fulltime_home": "2.7", "date_utc": "2024-08-16 19:00:00+02:00"},
        {"match_id": "3", "fulltime_home": "x", "date_utc": "junk"},
        {"match_id": "x", "fulltime_home": "", "date_utc": None},
    ]
    rows = [tuple(t.get(c) for c in FEED_COLUMNS) for t in texts]
    feed = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in FEED_COLUMNS))
    strict = cleaning.cast_columns(feed).select("match_id", "fulltime_home", "date_utc").collect()
    assert [(r.match_id, r.fulltime_home) for r in strict] == [(1, 2), (2, 2), (3, None), (None, None)]
    assert [r.date_utc for r in strict] == [dt.datetime(2024, 8, 16, 19), dt.datetime(2024, 8, 16, 17), None, None]
    assert cleaning.drop_missing_keys(cleaning.cast_columns(feed)).count() == 3
    zero = cleaning.coerce_snapshot(feed).select("match_id", "fulltime_home").collect()
    assert [(r.match_id, r.fulltime_home) for r in zero] == [(1, 2), (2, 2), (3, 0), (0, 0)]
