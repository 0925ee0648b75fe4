"""Deliveries closed by size or time against a plain walk; the archive and what else must keep every byte."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from goalline.operators import events
from goalline.operators.goals import goal_score_reconciliation
from goalline.schema import GOAL_COLUMNS, GOAL_RECORD_SCHEMA, GOAL_SCHEMA, MATCH_COLUMNS, MATCH_SCHEMA
from goalline.sources import files
from goalline.streaming import archive, delivery
from goalline.streaming.sources import read_event_stream
from tests.compare import normalized


def test_deliveries_over_batches_and_a_restart(spark, scratch):
    # Made-up records: bursts, quiet hours, and payloads with line breaks and separators.
    pick, now, rows = random.Random(2), dt.datetime(2025, 11, 30, 23), []
    for seq in range(3000):
        now += dt.timedelta(seconds=pick.choice([0, 0, 1, 2, 5, 60, 300 if seq % 9 == 0 else 1]))
        text = pick.choice(["", "é\n\x1e\x1en\r", "\x1es\x1e\n", "x" * pick.randrange(900)])
        rows.append((seq, pick.choice(["a", "a", "a", "b", "c"]), "k", text, now))
    expected, opened = [], {}
    for _, shard, _, text, at in [*rows, rows[0][:4] + (now + dt.timedelta(1),)]:
        size, last = len(text.encode()), opened.get(shard)
        if last and not last[5] and at - last[2] >= dt.timedelta(seconds=300):
            last[5] = "time"
        if not last or last[5]:
            last = opened[shard] = [shard, last[1] + 1 if last else 1, at, 0, 0, None]
            expected.append(last)
        last[3], last[4] = last[3] + 1, last[4] + size
        last[5] = "size" if last[4] >= 3000 else None
    rows.append((9999, *rows[0][1:4], now + dt.timedelta(1)))
    expected = [tuple(r[:5]) + (r[5] or "time",) for r in expected]
    table = spark.createDataFrame(rows, GOAL_RECORD_SCHEMA)

    def run() -> None:
        stream = read_event_stream(spark, f"{scratch}/landing", maxFilesPerTrigger="1")
        delivery.deliver(spark, stream, f"{scratch}/archive", f"{scratch}/log", f"{scratch}/checkpoint", max_bytes=3000).awaitTermination()

    for start, end in [(0, 700), (700, 701), (701, 2200), (2200, 10000)]:
        table.where((F.col("seq") >= start) & (F.col("seq") < end)).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        if start:
            run()
    run()
    assert normalized(map(tuple, delivery.read_deliveries(spark, f"{scratch}/log").collect())) == normalized(expected)
    stored = archive.read_archive(spark, f"{scratch}/archive")
    assert sorted(map(tuple, stored.collect())) == sorted((r[3], *r[4].strftime("%Y %m %d").split()) for r in rows)


def test_published_times_do_not_depend_on_the_session(spark):
    kick_off = dt.datetime(2025, 3, 30, 2, 30)  # an hour that Berlin's clocks skip
    row = {"match_id": 1, "date_utc": kick_off, "home_team": "A", "away_team": "B", "fulltime_home": 1, "fulltime_away": 0}
    matches = spark.createDataFrame([tuple(row.get(c) for c in MATCH_COLUMNS)], MATCH_SCHEMA)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        value = events.publish_order(matches, F.lit("now")).first().value
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert json.loads(value)["date_utc"] == "2025-03-30T02:30:00Z"


def test_scores_that_disagree_in_part_are_unknown(spark):
    match = lambda i, home, away: tuple({"match_id": i, "fulltime_home": home, "fulltime_away": away}.get(c) for c in MATCH_COLUMNS)
    matches = spark.createDataFrame([match(1, 2, 1), match(1, 2, 3), match(2, 1, 0), match(2, 1, 0), match(3, 1, None)], MATCH_SCHEMA)
    goal = lambda i: tuple({"event_id": f"e{i}", "match_id": i, "is_home": True}.get(c) for c in GOAL_COLUMNS)
    found = goal_score_reconciliation(spark.createDataFrame([goal(i) for i in (1, 2, 3, 4)], GOAL_SCHEMA), matches)
    assert {r.match_id: (r.score_home, r.score_away, r.verdict) for r in found.collect()} == {
        1: (None, None, "score_unknown"), 2: (1, 0, "ok"), 3: (1, None, "score_unknown"), 4: (None, None, "match_missing")
    }


def test_exported_text_returns_unchanged(spark, scratch):
    rows = [(1, " a "), (2, "two\nlines, \"quoted\""), (3, ""), (4, None), (None, "x\\"), (5, "\r\n")]
    files.export_result(spark.createDataFrame(rows, "n int, text string"), f"{scratch}/out")
    assert set(map(tuple, files.read_export(spark, f"{scratch}/out", "n int, text string").collect())) == set(rows)
