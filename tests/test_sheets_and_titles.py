"""Title decisions, in-play chances, repaired scores and missing goals against plain loops."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from goalline.operators.events import missing_goals
from goalline.operators.goals import parse_goal_records
from goalline.operators.sheets import complete_scores, in_play_chances
from goalline.operators.titles import title_decisions
from goalline.plans import jobs
from goalline.schema import MATCH_COLUMNS, MATCH_SCHEMA, MATCH_SHEET_FIELDS
from goalline.sources.tables import goal_archive, goal_records, match_results, match_sheets

SHEETS = ", ".join(f"{name} {kind}" for name, kind in MATCH_SHEET_FIELDS)


def table(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in MATCH_COLUMNS) for r in rows], MATCH_SCHEMA)


def expected_titles(rows):
    versions = defaultdict(set)
    for r in rows:
        if r.stage == "REGULAR_SEASON" and None not in (r.competition_code, r.season, r.home_team_id, r.away_team_id) and r.home_team_id != r.away_team_id:
            versions[r.match_id].add((r.competition_code, r.season, r.home_team_id, r.away_team_id, r.date_utc, r.fulltime_home, r.fulltime_away))
    leagues = defaultdict(list)
    for (first, *others) in versions.values():
        if not others:
            leagues[first[:2]].append(first[2:])
    found = {}
    for league, matches in leagues.items():
        is_played = lambda m, t: None not in m[2:] and m[2] <= t
        found[league] = None, None, None
        for t in sorted({m[2] for m in matches if None not in m[2:]}):
            points, reach = Counter(), Counter()
            for m in matches:
                home, away, _, h, a = m
                won = ((3, 0) if h > a else (0, 3) if h < a else (1, 1)) if is_played(m, t) else (0, 0)
                for team, w in zip((home, away), won):
                    points[team] += w
                    reach[team] += w if is_played(m, t) else 3
            best = max(points, key=lambda team: points[team])
            if all(points[best] > reach[team] for team in reach if team != best):
                found[league] = best, t, sum(not is_played(m, t) for m in matches)
                break
    return found


def test_title_decisions(spark, data_root):
    at = lambda day: dt.datetime(2024, 5, day, 15)
    league = {"season": "s", "stage": "REGULAR_SEASON", "competition_code": "X"}
    match = lambda i, h, a, day, fh=None, fa=None, **other: league | dict(match_id=i, home_team_id=h, away_team_id=a, date_utc=day and at(day), fulltime_home=fh, fulltime_away=fa) | other
    rows = [
        match(1, 1, 2, 1, 2, 0), match(1, 1, 2, 1, 2, 0), match(2, 2, 3, 1, 1, 1), match(3, 1, 3, 2, 1, 0), match(4, 3, 1, 3, 0, 3), match(5, 2, 1, 4, 0, 1), match(6, 3, 2, None),
        match(7, 1, 2, 1, 1, 1, competition_code="level"), match(8, 1, 2, 9, 1, 0, season="one"), match(9, 1, 2, None, 1, 0, season="undated"),
        match(10, 2, 1, 1, 5, 0), match(10, 2, 1, 1, 5, 1), match(11, 4, 4, 1, 1, 0), match(12, 5, 6, 1, 1, 0, stage="FINAL"), match(13, 5, 6, 1, 1, 0, season=None),
    ]
    for m in (table(spark, rows), match_results(spark, f"{data_root}/odd"), match_results(spark, f"{data_root}/sf0.001")):
        found = {(r.competition_code, r.season): (r.champion_id, r.decided_at, r.matches_left) for r in title_decisions(m).collect()}
        assert found == expected_titles(m.collect())
    found = {(r.competition_code, r.season): r for r in title_decisions(table(spark, rows)).collect()}
    assert found["X", "s"].champion_id == 1 and found["X", "s"].matches_left == 2
    assert found["level", "s"].champion_id is None and found["X", "undated"].matches_left is None


def made_up_sheets(spark):
    goal = lambda minute, home=True: (minute, home, "made up", "x")
    goals = [[], [goal(0)], [goal(10), goal(10, False), goal(95)], [goal(90, False), goal(3)], [goal(None)], [None], [goal(5, None)], [goal(-2), goal(91, False), goal(91, False)]]
    rows = [(10**9 + i, dt.datetime(2024, 5, 1), 1, 2, g) for i, g in enumerate(goals)]
    return spark.createDataFrame([*rows, rows[2]], SHEETS)


def test_in_play_chances(spark, data_root):
    sheets = made_up_sheets(spark).unionByName(match_sheets(spark, f"{data_root}/odd"))
    ended, used = defaultdict(Counter), 0
    for r in {r.match_id: r for r in sheets.collect()}.values():
        if any(g is None or g.minute is None or g.is_home is None for g in r.goals):
            continue
        used += 1
        lead = lambda last: sum(1 if g.is_home else -1 for g in r.goals if g.minute <= last)
        final = lead(10**6)
        for minute in range(91):
            ended[minute, lead(minute)][(final > 0) - (final < 0)] += 1
    found = {(r.minute, r.goal_difference): (r.matches, r.home_win, r.draw, r.away_win) for r in in_play_chances(sheets).collect()}
    assert found.keys() == ended.keys()
    for key, results in ended.items():
        n = sum(results.values())
        assert found[key] == pytest.approx((n, results[1] / n, results[0] / n, results[-1] / n))
    assert sum(n for (minute, _), (n, *_) in found.items() if minute == 45) == used


def test_complete_scores(spark, data_root, scratch):
    m, sheets = match_results(spark, f"{data_root}/odd"), match_sheets(spark, f"{data_root}/odd")
    base = {"home_team_id": 1, "away_team_id": 2, "status": "", "match_outcome": ""}
    made = [base | dict(match_id=10**9 + i) for i in range(8)] + [base | dict(match_id=10**9 + 2, fulltime_home=4, home_points=7), base | dict(match_id=10**9 + 1, away_team_id=3)]
    m, sheets = m.unionByName(table(spark, made)), sheets.unionByName(made_up_sheets(spark))
    sheet = {(r.match_id, r.home_team_id, r.away_team_id): r.goals for r in sheets.collect()}
    expected, repaired = Counter(), 0
    for r in m.collect():
        r = {k: None if v == "" else v for k, v in r.asDict().items()}
        goals = sheet.get((r["match_id"], r["home_team_id"], r["away_team_id"]))
        if None in (r["fulltime_home"], r["fulltime_away"]) and goals is not None and all(g is not None and g.is_home is not None for g in goals):
            repaired += 1
            fill = lambda name, value: r.__setitem__(name, value if r[name] is None else r[name])
            fill("fulltime_home", sum(g.is_home for g in goals))
            fill("fulltime_away", sum(not g.is_home for g in goals))
            h, a = r["fulltime_home"], r["fulltime_away"]
            fill("goal_difference", h - a)
            fill("total_goals", h + a)
            fill("match_outcome", "HOME_WIN" if h > a else "AWAY_WIN" if h < a else "DRAW")
            fill("home_points", 3 if h > a else int(h == a))
            fill("away_points", 3 if h < a else int(h == a))
        expected[tuple(r[c] for c in MATCH_COLUMNS)] += 1
    result = jobs.complete_match_scores(spark, m, sheets, f"{scratch}/matches")
    stored = jobs.read_curated(spark, f"{scratch}/matches")
    assert Counter(map(tuple, stored.collect())) == expected and result["repaired"] == repaired > 0
    assert complete_scores(stored, sheets).where("repaired").isEmpty()


def test_missing_goals(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    day = dt.datetime(2024, 5, 1, 23, 30)
    base = {"date_utc": day, "home_team": "Made", "away_team": "Up", "fulltime_home": 2, "fulltime_away": 1}
    made = [base | dict(match_id=10**9 + i, home_team=f"Made {i}") for i in range(6)] + [base | dict(match_id=10**9 + 5), base | dict(match_id=10**9, home_team="Made 0", matchday=3)]
    n = 10**9
    known = [
        (f"{n}:H:1", str(n)), (f"{n + 1}:A:1", "match_2024-05-01_Made 1_Up"), (None, str(n + 2)), ("simulated", "match_2024-05-01_Made 3_Up"), (f"{n + 4}:H", str(n + 4)), (f"{n + 1}:H:9", str(n + 1)),
    ]
    m = match_results(spark, folder).unionByName(table(spark, made))
    records = parse_goal_records(goal_records(spark, folder)).select("event_id", "match_key")
    goals = goal_archive(spark, folder).select("event_id", "match_key").union(records).union(spark.createDataFrame(known, "event_id string, match_key string"))
    goals = spark.createDataFrame(goals.collect(), goals.schema)
    versions, ids, by_key = defaultdict(set), set(), defaultdict(set)
    for r in m.collect():
        versions[r.match_id].add((r.date_utc, r.home_team, r.away_team, r.fulltime_home, r.fulltime_away))
    for r in goals.collect():
        ids.add(r.event_id)
        by_key[r.match_key].add(r.event_id or "")
    expected = set()
    for match_id, (first, *others) in versions.items():
        if others or None in first[3:]:
            continue
        keys = [str(match_id)] + ([f"match_{first[0]:%Y-%m-%d}_{first[1]}_{first[2]}"] if None not in first[:3] else [])
        if all(e.startswith((f"{match_id}:H:", f"{match_id}:A:")) for key in keys for e in by_key[key]):
            names = first[1:3]
            for side, score, (team, opponent) in (("H", first[3], names), ("A", first[4], names[::-1])):
                expected |= {(f"{match_id}:{side}:{k}", match_id, side == "H", k, team, opponent) for k in range(1, score + 1) if f"{match_id}:{side}:{k}" not in ids}
    columns = ["event_id", "match_id", "is_home", "goal_number", "team", "opponent"]
    found = [tuple(r) for r in missing_goals(m, goals).select(*columns).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    assert {f for f in found if f[1] >= n} == {f for f in expected if f[1] in (n, n + 1)} != set()
    sent = [jobs.backfill_missing_goals(m, goals, f"{scratch}/events")["goals_published"] for _ in range(2)]
    assert sent == [len(expected), 0]
    assert spark.read.parquet(f"{scratch}/events").count() == len(expected)
