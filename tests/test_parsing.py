"""Strict parsing rules against plain-Python statements of them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from goalline.functions.numbers import parse_integer
from goalline.functions.text import trim_unicode
from goalline.functions.times import parse_utc_timestamp
from goalline.operators.goals import classify_records, parse_goal_records
from goalline.schema import GOAL_COLUMNS
from goalline.sources.tables import goal_records
from tests import brute
from tests.compare import normalized

NUMBER_TEXTS = [
    "2", " 3 ", "2.7", "-2.7", "x", "", None, "1,5", "N/A", "99999999999", "1e2", "1E-3", ".5", "5.",
    "+4", "-", "\t3", "2147483647", "2147483648", "-2147483648", "123.0", "0.0000000000000000001e20",
    "2.99999999999999999999999",
]
DATE_TEXTS = [
    "2024-08-16T19:00:00Z", "2024-08-16 19:00:00", "2024-08-16T21:00:00+02:00", "2024-08-16",
    "16/08/2024 19:00", "TBD", None, "2024-08-16T19:00:00.123456Z", "2024-02-30", "2024-08-16T19:00",
    "2024-08-16 19:00:00+02:00", "2024-01-01T00:30:00+01:00", "2024-08-16T19:00:00-05:30", " 2024-08-16 ",
    "junk", "",
]


def test_parse_integer_matches_rules(spark):
    df = spark.createDataFrame([(t,) for t in NUMBER_TEXTS], "t string")
    got = df.select("t", parse_integer(F.col("t")).alias("i"), parse_integer(F.col("t"), "bigint").alias("b"))
    for row in got.collect():
        assert row.i == brute.parse_number(row.t, "int"), row.t
        assert row.b == brute.parse_number(row.t, "bigint"), row.t


def test_parse_timestamp_matches_rules(spark):
    df = spark.createDataFrame([(t,) for t in DATE_TEXTS], "t string")
    for row in df.select("t", parse_utc_timestamp(F.col("t")).alias("ts")).collect():
        assert row.ts == brute.parse_timestamp(row.t), row.t


def test_timestamp_ignores_session_zone(spark):
    df = spark.createDataFrame([("2024-08-16T21:00:00+02:00",), ("2024-08-16",)], "t string")
    before = [r[0] for r in df.select(parse_utc_timestamp(F.col("t"))).collect()]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = [r[0] for r in df.select(parse_utc_timestamp(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after == [dt.datetime(2024, 8, 16, 19, 0), dt.datetime(2024, 8, 16)]


def test_trim_unicode(spark):
    texts = ["  a b ", " x ", "\tq\n", None, "", "　"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(trim_unicode(F.col("t"))).collect()]
    assert got == ["a b", "x", "q", None, "", ""]


# Made-up payloads for the test, covering every shape and the usual faults.
ODD_PAYLOADS = [
    '{"match_id": 7, "date_utc": "2024-01-01T15:00:00Z", "team": "A", "is_home": true, "goal_number": 2,'
    ' "total_goals_team": 2, "opponent": "B", "match_status": "FINISHED", "timestamp": "2025-11-03T10:00:00"}',
    '{"match_id": 7, "minute": 12, "scorer_team_id": 3, "scorer_team": "B", "home_team": "A", "away_team": "B",'
    ' "timestamp": "2025-11-03T10:00:00Z"}',
    '{"event_id": "goal_1", "timestamp": "2025-11-03T10:00:00", "league": "NVL", "home_team": "A",'
    ' "away_team": "B", "scorer": "X. Y", "minute": 3, "goal_type": "Header", "match_id": "match_2024-01-01_A_B"}',
    '{"match_id": 8, "minute": "54", "home_team": "A", "timestamp": "bad"}',
    '{"match_id": 9.0, "minute": 1e1, "timestamp": "2025-11-03 10:00:00+01:00"}',
    '{"match_id": 9.5, "minute": 4}',
    '{"match_id": ""}', '{"match_id": null}', '{"goal": "yes", "team": "A"}', '{"match_id": true}',
    '{"match', "", "null", "[]", "{}", "heartbeat", '{"match_id": "abc", "minute": 2}',
    '{"match_id": 99999999999999999999, "minute": 5}', '{"match_id": 5, "is_home": "true", "goal_number": 1}',
]


@pytest.fixture(scope="module")
def odd_records(spark):
    rows = [(i, "s0", "k", p, dt.datetime(2025, 11, 3, 10, 0)) for i, p in enumerate(ODD_PAYLOADS)]
    return spark.createDataFrame(rows, "seq bigint, shard_id string, partition_key string, payload string, arrival_ts timestamp_ntz")


def _expected_goals(payloads):
    out = []
    for seq, p in payloads:
        g = brute.parse_goal(p)
        if g is not None:
            out.append(tuple(g[c] for c in GOAL_COLUMNS) + (seq,))
    return out


def test_parse_goal_records_made_up_payloads(odd_records):
    got = parse_goal_records(odd_records, keep=["seq"]).collect()
    assert normalized(got) == normalized(_expected_goals(enumerate(ODD_PAYLOADS)))


def test_classify_made_up_payloads(odd_records):
    got = {r.seq: r.error_type for r in classify_records(odd_records).collect()}
    assert got == {i: brute.error_type(p) for i, p in enumerate(ODD_PAYLOADS)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_goal_records_whole_table(spark, data_root, folder):
    records = goal_records(spark, f"{data_root}/{folder}")
    raw = [(r.seq, r.payload) for r in records.select("seq", "payload").collect()]
    got = parse_goal_records(records, keep=["seq"]).collect()
    assert normalized(got) == normalized(_expected_goals(raw))
    classes = classify_records(records).select("seq", "payload", "error_type").collect()
    assert all(r.error_type == brute.error_type(r.payload) for r in classes)


def test_delays_ignore_session_zone(spark, data_root):
    from goalline.operators import stream_health

    records = goal_records(spark, f"{data_root}/odd")
    before = sorted(tuple(r) for r in stream_health.late_goal_arrivals(records).collect())
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        after = sorted(tuple(r) for r in stream_health.late_goal_arrivals(records).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after
