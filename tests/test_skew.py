"""A key holding most of the rows must not land in a single task, and the
results must stay exact."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from goalline.operators import events, goals, reports
from goalline.schema import MATCH_SCHEMA


@pytest.fixture()
def no_coalescing(spark):
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)


def _matches(spark, hot_copies=3000, others=1000):
    rows = []
    base = {f.name: None for f in MATCH_SCHEMA.fields}
    for i in range(hot_copies + others):
        mid = 1 if i < hot_copies else i + 2
        row = dict(base, match_id=mid, home_team="H", away_team="A", home_team_id=1, away_team_id=2,
                   fulltime_home=2, fulltime_away=1, status="FINISHED", season="2024/2025",
                   date_utc=dt.datetime(2024, 8, 1) + dt.timedelta(hours=mid))
        rows.append(tuple(row[f.name] for f in MATCH_SCHEMA.fields))
    return spark.createDataFrame(rows, MATCH_SCHEMA)


def test_published_hot_match_spans_tasks(spark, no_coalescing):
    m = _matches(spark)
    ordered = events.publish_order(m, F.lit("t"))
    tagged = ordered.withColumn("task", F.spark_partition_id())
    hot_tasks = tagged.filter(F.col("key") == "1").select("task").distinct().count()
    assert hot_tasks > 1
    parts = tagged.filter(F.col("key") != "1").groupBy("key").agg(F.countDistinct("task").alias("parts"))
    assert parts.filter("parts > 1").isEmpty()
    assert ordered.count() == 3 * m.count()


def test_full_match_list_splits_a_hot_date(spark, no_coalescing):
    m = _matches(spark)
    detail = reports.matches_detail(m).withColumn("task", F.spark_partition_id())
    assert detail.filter(F.col("match_id") == 1).select("task").distinct().count() > 1
    dates = [r.date_utc for r in reports.matches_detail(m).collect()]
    assert dates == sorted(dates, reverse=True)


def test_hot_event_id_cleans_exactly(spark):
    # Made-up goals for the test: one event id re-sent thousands of times.
    rows = [("e1", 1, dt.datetime(2025, 1, 1) + dt.timedelta(seconds=i), 10, "L", None, None, None, None,
             None, True, None, None, "1") for i in range(5000)]
    rows += [("e2", 2, dt.datetime(2025, 1, 2), 5, "L", None, None, None, None, None, False, None, None, "2")]
    schema = ("event_id string, match_id bigint, event_ts timestamp_ntz, minute int, league string, "
              "season string, home_team string, away_team string, scorer_team_id int, scorer_team string, "
              "is_home boolean, scorer string, goal_type string, match_key string")
    cleaned = {r.event_id: r.event_ts for r in goals.clean_goals(spark.createDataFrame(rows, schema)).collect()}
    assert cleaned == {"e1": dt.datetime(2025, 1, 1), "e2": dt.datetime(2025, 1, 2)}
