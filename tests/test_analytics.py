"""Ratings, prediction, approximations, slices and top-k lists against
brute-force versions."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from goalline.operators import goals as g
from goalline.operators import prediction, reports, stream_health
from goalline.sources.tables import goal_archive, goal_records, match_results
from tests import brute


def test_outcome_prediction_is_valid_and_not_worse_than_base_rates(spark, data_root):
    m = match_results(spark, f"{data_root}/sf0.01")
    out = {r.match_id: r for r in prediction.outcome_prediction(m, "2025/2026").collect()}
    played = m.filter("fulltime_home IS NOT NULL AND fulltime_away IS NOT NULL")
    target = played.filter("season = '2025/2026'").collect()
    train = played.filter("season < '2025/2026'").collect()
    assert set(out) == {r.match_id for r in target}
    for r in out.values():
        p = (r.p_home, r.p_draw, r.p_away)
        assert all(0 <= x <= 1 for x in p) and abs(sum(p) - 1) < 1e-6

    def label(r):
        return 0 if r.fulltime_home > r.fulltime_away else 1 if r.fulltime_home == r.fulltime_away else 2

    freq = [sum(label(r) == i for r in train) / len(train) for i in range(3)]
    model = sum(-math.log(max((out[r.match_id].p_home, out[r.match_id].p_draw, out[r.match_id].p_away)[label(r)],
                              1e-15)) for r in target) / len(target)
    base = sum(-math.log(freq[label(r)]) for r in target) / len(target)
    assert model <= base + 1e-9


def test_approx_distinct_scorers_within_five_percent(spark, data_root):
    archive = goal_archive(spark, f"{data_root}/sf0.01")
    exact = {r.league: r.n for r in archive.groupBy("league").agg(F.countDistinct("scorer").alias("n")).collect()}
    got = {r.league: r.approx_scorers for r in g.approx_distinct_scorers(archive).collect()}
    assert set(got) == set(exact)
    for league, n in exact.items():
        assert abs(got[league] - n) <= 0.05 * n


def _within_rank(values, v, q):
    values = sorted(values)
    n = len(values)
    lo_rank = values.index(v) + 1
    hi_rank = n - values[::-1].index(v)
    lo, hi = math.floor(q * n - 0.01 * n), math.ceil(q * n + 0.01 * n)
    return hi_rank >= lo and lo_rank <= hi


def test_minute_quantiles_within_rank_bounds(spark, data_root):
    archive = goal_archive(spark, f"{data_root}/odd")
    minutes = defaultdict(list)
    for r in archive.filter("minute IS NOT NULL").select("league", "minute").collect():
        minutes[r.league].append(r.minute)
    got = g.approx_goal_minute_quantiles(archive).collect()
    assert {r.league for r in got} == set(minutes)
    for r in got:
        for q, v in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)]:
            assert _within_rank(minutes[r.league], v, q), (r.league, q, v)


def test_delay_quantiles_and_late_arrivals(spark, data_root):
    records = goal_records(spark, f"{data_root}/odd")
    delays = defaultdict(list)
    late = []
    for r in records.select("seq", "partition_key", "payload", "arrival_ts").collect():
        goal = brute.parse_goal(r.payload)
        if goal is None or goal["event_ts"] is None:
            continue
        seconds = (r.arrival_ts - goal["event_ts"]).total_seconds()
        delays[r.arrival_ts.date()].append(seconds)
        if seconds > 24 * 3600:
            late.append(r.seq)
    got = stream_health.approx_arrival_delay_quantiles(records).collect()
    assert {r.arrival_date for r in got} == set(delays)
    for r in got:
        assert r.records == len(delays[r.arrival_date])
        for q, v in [(0.5, r.p50_seconds), (0.95, r.p95_seconds), (0.99, r.p99_seconds)]:
            assert _within_rank([round(x, 6) for x in delays[r.arrival_date]], round(v, 6), q)
    assert sorted(r.seq for r in stream_health.late_goal_arrivals(records).collect()) == sorted(late)


@pytest.mark.parametrize("start,limit", [(0, None), (10, 25), (5000, 0), (0, 7)])
def test_slice_matches(spark, data_root, start, limit):
    m = match_results(spark, f"{data_root}/odd")
    ids = sorted(r.match_id for r in m.select("match_id").collect())
    want = ids[start:start + limit] if limit else ids[start:]
    got = [r.match_id for r in reports.slice_matches(m, start, limit).collect()]
    assert got == want


def test_top_k_lists(spark, data_root):
    m = match_results(spark, f"{data_root}/odd")
    rows = [r for r in m.collect() if r.season is not None]
    key = sorted(rows, key=lambda r: (r.date_utc is None, -(r.date_utc.timestamp() if r.date_utc else 0), r.match_id))
    got = reports.recent_matches(m, 100).collect()
    assert [(r.date, r.match_id) for r in got] == [(r.date_utc, r.match_id) for r in key[:100]]
    archive = goal_archive(spark, f"{data_root}/odd")
    goals_sorted = sorted(archive.collect(), key=lambda r: (-r.event_ts.timestamp(), r.event_id))
    assert [(r.event_ts, r.event_id) for r in g.live_goals(archive, 100).collect()] == [
        (r.event_ts, r.event_id) for r in goals_sorted[:100]]
    preview = reports.preview(m, 10).collect()
    all_rows = Counter(tuple(r) for r in m.collect())
    assert len(preview) == 10 and all(all_rows[tuple(r)] >= c for r, c in Counter(tuple(r) for r in preview).items())


def test_delivery_lag_by_shard(spark, data_root):
    records = goal_records(spark, f"{data_root}/odd")
    expected = defaultdict(lambda: [0, 0])
    for r in records.select("shard_id", "payload", "arrival_ts").collect():
        goal = brute.parse_goal(r.payload)
        if goal is None or goal["event_ts"] is None:
            continue
        key = (r.arrival_ts.replace(minute=0, second=0, microsecond=0), r.shard_id)
        expected[key][0] += 1
        expected[key][1] += (r.arrival_ts - goal["event_ts"]).total_seconds() > 300
    got = {(r.hour_start, r.shard_id): (r.records, r.late_records, r.late_share)
           for r in stream_health.delivery_lag_by_shard(records).collect()}
    assert got == {k: (n, late, late / n) for k, (n, late) in expected.items()}


def test_arrival_hours_where_clocks_change(spark, data_root):
    half_past = F.lit("2024-03-31 02:30:00").cast("timestamp_ntz")
    records = goal_records(spark, f"{data_root}/sf0.001").withColumn("arrival_ts", half_past)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        hours = {str(r.hour_start) for r in stream_health.delivery_lag_by_shard(records).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert hours == {"2024-03-31 02:00:00"}
