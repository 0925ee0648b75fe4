"""Streaming jobs: multi-batch runs must equal the batch computation, and a
restart from the same checkpoint must neither lose nor repeat rows."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from goalline.operators import goals as g
from goalline.plans import stream_queries
from goalline.plans.jobs import with_goal_month
from goalline.schema import GOAL_COLUMNS
from goalline.sources.tables import goal_records, match_results
from goalline.streaming import archive, goals, routing, tallies
from goalline.streaming.sources import read_event_stream
from goalline.streaming.store import compact, read_newest
from tests.compare import normalized

CUTS = [dt.datetime(2025, 11, 20), dt.datetime(2025, 12, 5), dt.datetime(2025, 12, 20)]


def _write_chunk(rows, path):
    table = pa.Table.from_pylist(
        rows,
        schema=pa.schema([("seq", pa.int64()), ("shard_id", pa.string()), ("partition_key", pa.string()),
                          ("payload", pa.string()), ("arrival_ts", pa.timestamp("us"))]),
    )
    pq.write_table(table, path)


@pytest.fixture(scope="module")
def landing(spark, data_root, tmp_path_factory):
    """The odd goal records split into arrival-ordered files; the last chunk
    is held back to arrive after a restart."""
    root = tmp_path_factory.mktemp("landing")
    rows = [r.asDict() for r in goal_records(spark, f"{data_root}/odd").collect()]
    bounds = [dt.datetime.min] + CUTS + [dt.datetime.max]
    chunks = [[r for r in rows if lo <= r["arrival_ts"] < hi] for lo, hi in zip(bounds, bounds[1:])]
    for i, chunk in enumerate(chunks[:-1]):
        _write_chunk(chunk, str(root / f"part-{i}.parquet"))
    return {"dir": str(root), "rows": rows, "late": chunks[-1], "late_path": str(root / "part-9.parquet")}


def _stream(spark, landing):
    return read_event_stream(spark, landing["dir"], maxFilesPerTrigger="1")


def _all_records(spark, landing):
    return spark.read.parquet(landing["dir"])


def _deliver_late(landing):
    if not os.path.exists(landing["late_path"]):
        _write_chunk(landing["late"], landing["late_path"])


def test_stream_jobs(spark, data_root, landing, scratch):
    out = scratch
    runs = {
        "archive": lambda: archive.archive_raw_events(_stream(spark, landing), f"{out}/raw", f"{out}/c1", None),
        "route": lambda: routing.route_errors(_stream(spark, landing), f"{out}/good", f"{out}/bad", f"{out}/c2"),
        "clean": lambda: goals.clean_goal_stream(
            spark, _stream(spark, landing), f"{out}/clean", f"{out}/c3",
            matches=match_results(spark, f"{data_root}/odd"), enriched_path=f"{out}/enriched"),
        "league": lambda: tallies.run_tally(
            tallies.goals_by_league_tally(_stream(spark, landing)), f"{out}/league", f"{out}/c4", whole=True),
        "errors": lambda: tallies.run_tally(
            tallies.error_counts_tally(_stream(spark, landing)), f"{out}/errors", f"{out}/c5"),
        "hourly": lambda: tallies.run_tally(
            tallies.hourly_intake_tally(_stream(spark, landing)), f"{out}/hourly", f"{out}/c6"),
        "tally": lambda: tallies.run_tally(
            tallies.match_goal_tally(_stream(spark, landing)), f"{out}/matches", f"{out}/c7"),
    }
    # first run, a rerun with no new input, then a run after late files arrive
    for phase in ("first", "rerun", "late"):
        if phase == "late":
            _deliver_late(landing)
        for run in runs.values():
            run().awaitTermination()
        _check_all(spark, data_root, landing, out, phase)


def _check_all(spark, data_root, landing, out, phase):
    records = _all_records(spark, landing)
    # archive: payload multiset and per-day counts
    arch = archive.read_archive(spark, f"{out}/raw")
    assert sorted(r.payload for r in arch.collect()) == sorted(r.payload for r in records.collect()), phase
    per_day = records.groupBy(
        F.date_format("arrival_ts", "yyyy").alias("year"), F.date_format("arrival_ts", "MM").alias("month"),
        F.date_format("arrival_ts", "dd").alias("day")).count()
    assert normalized(arch.groupBy("year", "month", "day").count().collect()) == normalized(per_day.collect())
    # routing: one row per record with its class
    routed = routing.read_routed(spark, f"{out}/good", f"{out}/bad")
    assert normalized(routed.collect()) == normalized(routing.classified(records).collect()), phase
    # clean store: clean_goals of all parsed good records
    expected_clean = g.clean_goals(g.parse_goal_records(records, keep=[]))
    clean = goals.read_clean_store(spark, f"{out}/clean")
    assert normalized(clean.collect()) == normalized(expected_clean.collect()), phase
    enriched = goals.read_enriched_store(spark, f"{out}/enriched", match_results(spark, f"{data_root}/odd"))
    expected_enriched = g.enrich_goals(expected_clean, match_results(spark, f"{data_root}/odd"))
    assert normalized(enriched.collect()) == normalized(expected_enriched.collect()), phase
    # tallies against their batch forms
    for name, build, keys in [
        ("league", tallies.goals_by_league_tally, None),
        ("errors", tallies.error_counts_tally, tallies.ERROR_KEYS),
        ("hourly", tallies.hourly_intake_tally, tallies.INTAKE_KEYS),
        ("matches", tallies.match_goal_tally, tallies.MATCH_KEYS),
    ]:
        expected = build(records)
        got = tallies.read_tally(spark, f"{out}/{name}", expected.schema, keys) if keys else read_newest(spark, f"{out}/{name}", expected.schema)
        assert normalized(got.collect()) == normalized(expected.collect()), (name, phase)


def test_clean_store_has_one_row_per_event(spark, landing, scratch):
    q = goals.clean_goal_stream(spark, _stream(spark, landing), f"{scratch}/clean", f"{scratch}/ck")
    q.awaitTermination()
    assert any(name.startswith("rocksdb") for name in q.lastProgress["stateOperators"][0]["customMetrics"])
    store = goals.read_clean_store(spark, f"{scratch}/clean")
    assert store.groupBy("event_id").count().filter("count > 1").count() == 0
    assert store.columns == GOAL_COLUMNS


def _goal(seq, event_id, time):
    """A made-up goal record for the test."""
    payload = json.dumps({"event_id": event_id, "match_id": 7, "timestamp": time})
    return {"seq": seq, "shard_id": "s", "partition_key": "7", "payload": payload, "arrival_ts": dt.datetime(2026, 1, seq)}


def test_goal_that_moves_to_another_month_leaves_no_copy(spark, tmp_path):
    landing = {"dir": str(tmp_path / "in")}
    os.mkdir(landing["dir"])
    for seq, time in [(1, "2025-12-03T10:00:00Z"), (2, "2025-11-30T10:00:00Z")]:
        _write_chunk([_goal(seq, "moved", time)], f"{landing['dir']}/part-{seq}.parquet")
        goals.clean_goal_stream(spark, _stream(spark, landing), f"{tmp_path}/clean", f"{tmp_path}/ck").awaitTermination()
    store = goals.read_clean_store(spark, f"{tmp_path}/clean")
    assert [(r.event_id, r.event_ts) for r in store.collect()] == [("moved", dt.datetime(2025, 11, 30, 10))]
    compact(with_goal_month(store), f"{tmp_path}/compacted", goals.MONTH)
    assert goals.read_clean_store(spark, f"{tmp_path}/compacted").collect() == store.collect()


def test_stores_without_good_records_are_empty(spark, data_root, tmp_path):
    landing = {"dir": str(tmp_path / "in")}
    os.mkdir(landing["dir"])
    _write_chunk([_goal(1, "x", "2025-12-03T10:00:00Z") | {"payload": "not JSON"}], f"{landing['dir']}/part-1.parquet")
    matches = match_results(spark, f"{data_root}/odd")
    goals.clean_goal_stream(spark, _stream(spark, landing), f"{tmp_path}/clean", f"{tmp_path}/ck",
                            matches=matches, enriched_path=f"{tmp_path}/enriched").awaitTermination()
    assert goals.read_clean_store(spark, f"{tmp_path}/clean").isEmpty()
    assert goals.read_enriched_store(spark, f"{tmp_path}/enriched", matches).isEmpty()


def test_clean_stream_takes_a_large_table_in_several_batches(spark, data_root, scratch, monkeypatch):
    records = goal_records(spark, f"{data_root}/sf0.001")
    records.repartition(4).write.parquet(f"{scratch}/goal_records.parquet")
    monkeypatch.setattr(stream_queries, "TASK_BYTES", 1, raising=False)
    found = stream_queries.clean_goal_stream(spark, scratch)
    expected = g.clean_goals(g.parse_goal_records(records)).select(*found.columns)
    assert normalized(found.collect()) == normalized(expected.collect())
    batches = {name.split("batch_id=")[1].split("/")[0] for name in found.inputFiles()}
    assert len(batches) == 4
