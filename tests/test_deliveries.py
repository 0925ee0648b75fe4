"""Merging match deliveries and sending goal notifications, against plain Python."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from goalline.operators.cleaning import cast_columns
from goalline.operators.goals import parse_goal_records
from goalline.operators.merging import merge_matches
from goalline.plans import jobs
from goalline.schema import GOAL_RECORD_SCHEMA, MATCH_COLUMNS
from goalline.sources.tables import goal_records, match_feed, match_results
from goalline.streaming import notifications
from goalline.streaming.sources import read_event_stream
from tests.compare import normalized


def ascending(row: tuple) -> tuple:
    return tuple((v is None, 0 if v is None else v.encode() if isinstance(v, str) else v) for v in row)


def merged_plainly(current: list[tuple], deliveries: dict[str, list[tuple]]) -> list[tuple]:
    ranked: dict[int, list[tuple]] = {}
    for rows in [*(deliveries[name] for name in sorted(deliveries, key=str.encode, reverse=True)), current]:
        for row in sorted(rows, key=ascending):
            if row[0] is not None:
                ranked.setdefault(row[0], []).append(row)
    return [tuple(next((v for v in column if v is not None), None) for column in zip(*rows)) for rows in ranked.values()]


@pytest.fixture(scope="module")
def tables(spark, data_root):
    current, feed = match_results(spark, f"{data_root}/odd"), match_feed(spark, f"{data_root}/odd")
    known = [r.match_id for r in current.select("match_id").distinct().orderBy("match_id").limit(40).collect()]
    again = feed.limit(40).withColumn("match_id", F.element_at(F.array(*map(F.lit, map(str, known))), F.pmod(F.hash("match_id"), F.lit(40)) + 1))
    return current, feed.unionByName(again.withColumn("src_file", F.lit("zz"))).cache()


def test_merge_matches_a_plain_merge(spark, tables):
    current, feed = tables
    null = lambda df: df.replace("", None, [n for n, t in df.dtypes if t == "string"])
    deliveries = {
        r.src_file: [tuple(x) for x in cast_columns(null(feed.where(F.col("src_file") == r.src_file))).select(*MATCH_COLUMNS).collect()]
        for r in feed.select("src_file").distinct().collect()
    }
    old = [tuple(r) for r in null(current).collect()]
    found = merge_matches(current, feed).collect()
    assert normalized(tuple(r)[:-1] for r in found) == normalized(merged_plainly(old, deliveries))
    before = {r[0]: r for r in merged_plainly(old, {})}
    change = lambda r: "added" if r[0] not in before else None if before[r[0]] == tuple(r)[:-1] else "changed"
    assert all(r.change == change(r) for r in found) and {r.change for r in found} == {None, "added", "changed"}


def test_merging_in_steps_or_again_changes_nothing(spark, tables, scratch):
    current, feed = tables
    whole = jobs.merge_match_deliveries(spark, current, feed, f"{scratch}/whole", "merge_test")
    expected = normalized(map(tuple, jobs.read_curated(spark, whole["path"]).collect()))
    step, added = current, 0
    for i, row in enumerate(feed.select("src_file").distinct().orderBy("src_file").collect()):
        result = jobs.merge_match_deliveries(spark, step, feed.where(F.col("src_file") == row.src_file), f"{scratch}/step-{i}")
        step, added = jobs.read_curated(spark, result["path"]), added + result["added"]
    assert normalized(map(tuple, step.collect())) == expected and added == whole["added"] > 0
    again = jobs.merge_match_deliveries(spark, step, feed, f"{scratch}/again", "merge_test")
    assert (again["added"], again["changed"]) == (0, 0)
    assert normalized(map(tuple, spark.table("merge_test").select(*MATCH_COLUMNS).collect())) == expected
    with pytest.raises(Exception, match="(?i)exists"):
        jobs.merge_match_deliveries(spark, step, feed, f"{scratch}/again")


def notified_plainly(goals: list) -> list[tuple]:
    seen, score, result = set(), {}, []
    for g in sorted(goals, key=lambda g: (g.arrival_ts, g.seq)):
        if g.event_id is None or g.event_id in seen:
            continue
        seen.add(g.event_id)
        known = lambda team: g.scorer_team is not None and g.scorer_team == team
        home = g.is_home if g.is_home is not None else known(g.home_team) if known(g.home_team) != known(g.away_team) else None
        counts = score.setdefault(g.match_key, [0, 0, 0])
        for i, counted in enumerate((home is True, home is False, True)):
            counts[i] += counted
        row = (g.event_id, g.match_key, g.league, g.home_team, g.away_team, g.scorer_team, g.scorer, g.minute, g.arrival_ts, *counts)
        result.append(row)
    return result


def test_notifications_over_batches_and_a_restart(spark, data_root, scratch):
    # Made-up records beside the stored ones: a goal re-sent days later, and teams that do not tell the side.
    late = dt.datetime(2026, 2, 1)
    made = [
        (10**9 + i, "s", "k", json.dumps({"match_id": 77, "minute": m, "scorer_team": t, "home_team": "A", "away_team": b}), late + dt.timedelta(days=i))
        for i, (m, t, b) in enumerate([(5, "A", "B"), (9, "B", "B"), (5, "A", "B"), (30, "A", "A"), (31, "C", "B"), (9, "B", "B")])
    ]
    records = goal_records(spark, f"{data_root}/odd").unionByName(spark.createDataFrame(made, GOAL_RECORD_SCHEMA)).cache()
    expected = normalized(notified_plainly(parse_goal_records(records).collect()))
    cuts = [dt.datetime(1970, 1, 1), dt.datetime(2025, 11, 20), dt.datetime(2025, 12, 10), late + dt.timedelta(days=1), dt.datetime(2100, 1, 1)]

    def run() -> None:
        stream = read_event_stream(spark, f"{scratch}/landing", maxFilesPerTrigger="1")
        notifications.notify_goals(spark, stream, f"{scratch}/sent", f"{scratch}/checkpoint").awaitTermination()

    for i, (start, end) in enumerate(zip(cuts, cuts[1:])):
        records.where((F.col("arrival_ts") >= start) & (F.col("arrival_ts") < end)).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        if i:
            run()
    run()
    found = notifications.read_notifications(spark, f"{scratch}/sent")
    assert normalized(map(tuple, found.collect())) == expected
    assert [r.total_goals for r in found.where("match_key = '77'").orderBy("notified_at").collect()] == [1, 2, 3, 4]
