"""Inputs at the edge of what the jobs promise; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from goalline.functions.numbers import parse_integer
from goalline.functions.times import parse_utc_timestamp
from goalline.operators.goals import classify_records
from goalline.operators.reports import slice_matches
from goalline.operators.stream_health import late_goal_arrivals
from goalline.sources.tables import match_results


def test_text_with_a_final_line_break_is_no_value(spark):
    rows = spark.createDataFrame([("12\n", "2025-01-01\n"), ("12", "2025-01-01")], "n string, t string")
    found = rows.select(parse_integer(F.col("n")).alias("n"), parse_utc_timestamp(F.col("t")).alias("t")).collect()
    assert [tuple(r) for r in found] == [(None, None), (12, dt.datetime(2025, 1, 1))]


def test_a_payload_is_exactly_one_object(spark):
    good = ['{"match_id": 1}', '\n\t {"match_id": 1}', '{"match_id": 1, "match_id": 2}', '{"match_id": 1} ']
    bad = ['{"match_id": 1} xyz', '{"match_id": 1}{"match_id": 2}', '{"match_id": 1}, 5', "[]", "null", "", None, '{"match_id"']
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(good + bad)], "seq long, payload string")
    found = {r.seq: r.error_type for r in classify_records(rows).collect()}
    assert [found[i] for i in range(len(good))] == [None] * len(good)
    assert {found[i] for i in range(len(good), len(found))} == {"malformed_json"}


def test_slices_are_whole_and_ordered_over_many_partitions(spark, data_root):
    matches = match_results(spark, f"{data_root}/sf0.01")
    settings = {"spark.sql.shuffle.partitions": "60", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        ids = sorted(r[0] for r in matches.where("match_id is not null").select("match_id").collect())
        for start, limit in ((0, None), (700, 300), (len(ids) - 5, 100)):
            found = [r.match_id for r in slice_matches(matches, start, limit).collect() if r.match_id is not None]
            assert found == ids[start : start + limit if limit else None]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_delays_ignore_the_session_time_zone(spark):
    arrival = dt.datetime(2025, 11, 2, 7, 30)
    payload = '{"match_id": 1, "goal_number": 1, "is_home": true, "timestamp": "2025-11-02T05:30:00Z"}'
    rows = spark.createDataFrame([(1, "1", payload, arrival)], "seq long, partition_key string, payload string, arrival_ts timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert [r.delay_hours for r in late_goal_arrivals(rows, 0.5).collect()] == [2.0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
