"""Season forecasts against full enumeration; scoring runs and referee bias against plain loops."""

from __future__ import annotations

from collections import defaultdict
from itertools import product

import pytest

from goalline.operators.forecast import season_forecast
from goalline.operators.form import referee_home_bias, scorer_streaks
from goalline.schema import MATCH_COLUMNS, MATCH_SCHEMA
from goalline.sources.tables import match_results, match_sheets


def test_forecast_of_a_small_league(spark):
    season = {"season": "s", "stage": "REGULAR_SEASON", "competition_code": "X"}
    match = lambda i, h, a, fh=None, fa=None, **other: season | dict(match_id=i, home_team_id=h, away_team_id=a, fulltime_home=fh, fulltime_away=fa) | other
    rows = [
        match(1, 1, 2, 2, 0), match(1, 1, 2, 2, 0), match(2, 3, 4, 1, 1), match(3, 2, 3, 0, 1), match(4, 4, 1), match(5, 1, 3), match(6, 2, 4), match(7, 3, 1, 2), match(8, 2, 1),
        match(9, 1, 2, 1, 0), match(9, 1, 2, 1, 1), match(10, 5, 5, 1, 0), match(11, 6, 7, 3, 3, competition_code="Y"), match(12, 8, 9, 0, 0, season="old"),
        match(13, 8, 9, 0, 4, season=None), match(14, 10, 11, competition_code=None),
    ]
    scored = [(r["fulltime_home"], r["fulltime_away"]) for r in rows if None not in (r["fulltime_home"], r["fulltime_away"])]
    shares = [sum(f(h, a) for h, a in scored) / len(scored) for f in (lambda h, a: h > a, lambda h, a: h == a, lambda h, a: h < a)]
    left = [(4, 1), (1, 3), (2, 4), (3, 1), (2, 1)]
    title, expected = defaultdict(float), defaultdict(float)
    for results in product(range(3), repeat=len(left)):
        chance, points = 1.0, {1: 3, 2: 0, 3: 4, 4: 1}
        for (home, away), result in zip(left, results):
            chance *= shares[result]
            points[home] += (3, 1, 0)[result]
            points[away] += (0, 1, 3)[result]
        first = [t for t, p in points.items() if p == max(points.values())]
        for team, p in points.items():
            expected[team] += chance * p
            title[team] += chance * (team in first) / len(first)
    table = spark.createDataFrame([tuple(r.get(c) for c in MATCH_COLUMNS) for r in rows], MATCH_SCHEMA)
    found = {r.team_id: r for r in season_forecast(table, "s").collect()}
    assert {t: (r.points, r.remaining) for t, r in found.items()} == {1: (3, 4), 2: (0, 2), 3: (4, 2), 4: (1, 2), 6: (1, 0), 7: (1, 0)}
    for team in (1, 2, 3, 4):
        assert found[team].expected_points == pytest.approx(expected[team], abs=1e-9)
        assert found[team].title_probability == pytest.approx(title[team], abs=0.01)
    assert found[6].title_probability == found[7].title_probability == 0.5 and found[6].expected_points == 1.0
    assert sum(found[t].title_probability for t in (1, 2, 3, 4)) == pytest.approx(1, abs=1e-9)


def test_scorer_streaks(spark, data_root):
    # Made-up sheets beside the stored ones: equally long runs, a goal of unknown side, a padded name.
    sheets = match_sheets(spark, f"{data_root}/odd")
    known = sheets.where("date_utc is not null").first().date_utc
    goal = lambda name, home=True: (1, home, name, "x")
    made = [(10**9 + i, known, -1, -2 if i else -1, [goal(n, h) for n, h in goals]) for i, goals in enumerate(
        [[("Self", True)], [("Ann", True), (" Ann ", True), ("Bo", False)], [("Ann", None)], [("Ann", True), (None, True), ("", True)], [], [("Ann", True), ("Bo", False)], [("Bo", False)]]
    )]
    sheets = sheets.unionByName(spark.createDataFrame([*made, made[1]], sheets.schema))
    matches = {r.match_id: r for r in sheets.collect()}
    played = defaultdict(list)
    for r in sorted(matches.values(), key=lambda r: (r.date_utc, r.match_id)):
        if r.home_team_id != r.away_team_id:
            for team, home in ((r.home_team_id, True), (r.away_team_id, False)):
                played[team].append((r.date_utc, {g.scorer.strip() for g in r.goals if g.is_home is home and g.scorer and g.scorer.strip()}))
    expected = set()
    for team, games in played.items():
        for name in set().union(*(names for _, names in games)):
            best, run = [], []
            for date, names in games:
                run = [*run, date] if name in names else []
                best = run if len(run) > len(best) else best
            expected.add((team, name, len(best), best[0], best[-1]))
    found = [tuple(r) for r in scorer_streaks(sheets).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert {r[:3] for r in found if r[0] < 0} == {(-1, "Ann", 1), (-2, "Bo", 2)}


def test_referee_home_bias(spark, data_root):
    table = match_results(spark, f"{data_root}/odd")
    rows = [r for r in table.collect() if r.competition_code is not None]
    scored = lambda r: r.fulltime_home is not None and r.fulltime_away is not None
    cards = lambda r: (r.yellow_cards_home, r.red_cards_home, r.yellow_cards_away, r.red_cards_away)
    carded = lambda r: None not in cards(r)
    figures = [(scored, lambda r: r.fulltime_home > r.fulltime_away), (carded, lambda r: sum(cards(r)[:2])), (carded, lambda r: sum(cards(r)[2:]))]
    mean = lambda values: sum(values) / len(values) if values else None
    average = {(i, c): mean([f(r) for r in rows if r.competition_code == c and has(r)]) for i, (has, f) in enumerate(figures) for c in {r.competition_code for r in rows}}
    found = {r.referee_id: tuple(r) for r in referee_home_bias(table).collect()}
    twice = {r.referee_id: tuple(r) for r in referee_home_bias(table.unionByName(table)).collect()}
    assert set(found) == {r.referee_id for r in rows} - {None} == set(twice)
    for referee, result in found.items():
        ours = [r for r in rows if r.referee_id == referee]
        pairs = [(mean([f(r) for r in ours if has(r)]), mean([average[i, r.competition_code] for r in ours if has(r)])) for i, (has, f) in enumerate(figures)]
        n, m = sum(map(scored, ours)), sum(map(carded, ours))
        name = min((r.referee.encode() for r in ours if r.referee is not None), default=b"").decode() or None
        values = lambda k: (referee, name, k * n, *pairs[0], k * m, *pairs[1], *pairs[2])
        assert result == pytest.approx(values(1)) and twice[referee] == pytest.approx(values(2))
