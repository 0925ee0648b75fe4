"""Batch jobs: loaders against brute force, sinks as round trips, view laws."""

from __future__ import annotations

import json
import warnings

import pytest
from pyspark.sql import functions as F

from goalline.operators import goals, reports
from goalline.operators.cleaning import NUMBER_COLUMNS
from goalline.plans import jobs
from goalline.schema import CORE_MATCH_FIELDS, FEED_COLUMNS, GOAL_COLUMNS, MATCH_FIELDS
from goalline.sources import files
from goalline.sources.tables import goal_records, match_feed, match_results
from tests import brute
from tests.compare import normalized

ALIASES = {"referee_id": "ref_id", "competition_name": "competition"}


def _expected_row(raw: dict, fields, zero_fill=False):
    out = []
    for name, kind in fields:
        text = raw.get(name)
        if kind in ("int", "bigint"):
            v = brute.parse_number(text, kind)
            if v is None and name in ALIASES:
                v = brute.parse_number(raw.get(ALIASES[name]), kind)
            if zero_fill and v is None:
                v = 0
        elif kind == "timestamp_ntz":
            v = brute.parse_timestamp(text)
        else:
            v = text if text is not None else raw.get(ALIASES.get(name, ""), None)
        out.append(v)
    return tuple(out)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_load_matches_against_brute_force(spark, data_root, scratch, folder):
    feed = match_feed(spark, f"{data_root}/{folder}")
    raw = [r.asDict() for r in feed.collect()]
    result = jobs.load_matches(spark, feed, f"{scratch}/m", table=f"curated_{folder.replace('.', '_')}",
                               rejects_path=f"{scratch}/rejects")
    expected = [r for r in (_expected_row(x, MATCH_FIELDS) for x in raw) if r[0] is not None]
    loaded = jobs.read_curated(spark, f"{scratch}/m")
    assert normalized(loaded.collect()) == normalized(expected)
    assert result["rows_read"] == len(raw) and result["rows_kept"] == len(expected)
    assert spark.table(f"curated_{folder.replace('.', '_')}").count() == len(expected)
    # rejects: every checked non-empty value that does not parse
    exp_rejects = []
    for x in raw:
        for col in list(NUMBER_COLUMNS) + ["ref_id", "date_utc"]:
            t = x.get(col)
            if t is None or t.strip(" ") == "":
                continue
            ok = brute.parse_timestamp(t) if col == "date_utc" else brute.parse_number(t, NUMBER_COLUMNS.get(col, "int"))
            if ok is None:
                exp_rejects.append((x["src_file"], x["match_id"], col, t))
    got = spark.read.parquet(f"{scratch}/rejects").select("src_file", "match_id", "column_name", "raw_value")
    assert normalized(got.collect()) == normalized(exp_rejects)
    dropped_bad_ids = {x["match_id"] for x in raw if x["match_id"] and x["match_id"].strip(" ")
                       and brute.parse_number(x["match_id"], "bigint") is None}
    assert dropped_bad_ids <= {r.match_id for r in got.filter(F.col("column_name") == "match_id").collect()}


def test_refresh_snapshot_zero_fills(spark, data_root, scratch):
    feed = match_feed(spark, f"{data_root}/odd")
    raw = [r.asDict() for r in feed.collect()]
    fields = [(n, "int" if k in ("int", "bigint") else k) for n, k in CORE_MATCH_FIELDS]
    result = jobs.refresh_snapshot(spark, feed, f"{scratch}/snap", "snapshot_odd")
    got = spark.table("snapshot_odd")
    assert [f.name for f in got.schema.fields] == [n for n, _ in fields]
    assert normalized(got.collect()) == normalized([_expected_row(x, fields, zero_fill=True) for x in raw])
    assert result["check"]["total_rows"] == len(raw)
    # a second refresh replaces the snapshot instead of adding to it
    jobs.refresh_snapshot(spark, feed, f"{scratch}/snap", "snapshot_odd")
    assert spark.table("snapshot_odd").count() == len(raw)


def test_refresh_snapshot_warns_on_empty_feed(spark, scratch):
    empty = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in FEED_COLUMNS))
    with warnings.catch_warnings(record=True) as seen:
        warnings.simplefilter("always")
        jobs.refresh_snapshot(spark, empty, f"{scratch}/snap", "snapshot_empty")
    assert any("load check" in str(w.message) for w in seen)


def test_csv_round_trip_keeps_names(spark, scratch):
    # Made-up rows for the test: names with accents, commas and double quotes.
    rows = [
        ("1", "2024-08-16T19:00:00Z", "2024/2025", "10", 'Real "Örebro", FC', "11", "Café Ünited", "2", "1"),
        ("x", "2024-08-16", "2024-25", "12", "Plain", "13", "Other ", " 3 ", "2.7"),
    ]
    cols = ["match_id", "date_utc", "season", "home_team_id", "home_team", "away_team_id", "away_team",
            "fulltime_home", "fulltime_away"]
    src = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    files.export_result(src, f"{scratch}/csv")
    result = jobs.load_matches_from_csv(spark, f"{scratch}/csv", f"{scratch}/out")
    got = jobs.read_curated(spark, f"{scratch}/out").collect()
    assert result["rows_read"] == 2 and len(got) == 1
    assert got[0].home_team == 'Real "Örebro", FC' and got[0].away_team == "Café Ünited"
    assert (got[0].fulltime_home, got[0].fulltime_away) == (2, 1)


def test_export_round_trip(spark, data_root, scratch):
    ranking = reports.team_overall_ranking(match_results(spark, f"{data_root}/odd"))
    files.export_result(ranking, f"{scratch}/export")
    back = files.read_export(spark, f"{scratch}/export", ranking.schema)
    assert normalized(back.collect()) == normalized(ranking.collect())


def test_report_views_select_like_queries(spark, data_root):
    m = match_results(spark, f"{data_root}/odd")
    names = sorted(r.view_name for r in jobs.register_report_views(spark, m).collect())
    assert names == sorted(jobs.REPORT_VIEWS)
    again = sorted(r.view_name for r in jobs.register_report_views(spark, m).collect())
    assert again == names
    for name in ["team_overall_ranking", "match_stats", "home_away_goals"]:
        assert normalized(spark.sql(f"SELECT * FROM {name}").collect()) == normalized(
            getattr(reports, name)(m).collect()
        )


def test_rebuild_clean_goals_against_brute_force(spark, data_root, scratch):
    records = goal_records(spark, f"{data_root}/odd")
    raw = [r.payload for r in records.select("payload").collect()]
    parsed = [g for g in (brute.parse_goal(p) for p in raw) if g is not None]
    jobs.rebuild_clean_goals(records, f"{scratch}/clean")
    jobs.rebuild_clean_goals(records, f"{scratch}/clean")  # replaces, never appends
    got = jobs.read_goal_store(spark, f"{scratch}/clean")
    assert normalized(got.collect()) == normalized(brute.clean(parsed, GOAL_COLUMNS))
    months = (
        spark.read.schema("event_ts timestamp_ntz, year string, month string")
        .parquet(f"{scratch}/clean").collect()
    )
    assert all(r.year == f"{r.event_ts.year:04d}" and r.month == f"{r.event_ts.month:02d}" for r in months)


def test_clean_goals_is_idempotent(spark, data_root):
    archive = spark.read.parquet(f"{data_root}/odd/goal_archive.parquet").select(*GOAL_COLUMNS)
    once = goals.clean_goals(archive)
    assert normalized(goals.clean_goals(once).collect()) == normalized(once.collect())
    assert once.groupBy("event_id").count().filter("count > 1").count() == 0


def test_publish_goal_events(spark, data_root, scratch):
    m = match_results(spark, f"{data_root}/odd")
    result = jobs.publish_goal_events(m, f"{scratch}/events")
    got = spark.read.parquet(f"{scratch}/events")
    expected = m.select(
        F.sum(F.when(F.col("fulltime_home") > 0, F.col("fulltime_home")).otherwise(0)
              + F.when(F.col("fulltime_away") > 0, F.col("fulltime_away")).otherwise(0))
    ).first()[0]
    assert result["events_sent"] == expected == got.count()
    sample = got.limit(50).collect()
    for r in sample:
        value = json.loads(r.value)
        assert set(value) == {"match_id", "date_utc", "team", "opponent", "is_home", "goal_number",
                              "total_goals_team", "match_status", "timestamp"}
        assert r.key == str(value["match_id"]) and value["goal_number"] == r.goal_number


def test_scan_csv_inferred_types(spark, scratch):
    # Made-up rows for the test.
    rows = [("1", "2", "A, B"), ("3", "4", 'C "D"')]
    files.export_result(spark.createDataFrame(rows, "match_id string, goals string, name string"), f"{scratch}/c")
    df = files.scan_csv_inferred(spark, f"{scratch}/c")
    assert dict(df.dtypes)["match_id"] == "int" and dict(df.dtypes)["goals"] == "int"
    assert sorted(r.name for r in df.collect()) == ["A, B", 'C "D"']


def test_large_csv_file_without_line_breaks_is_shared_by_tasks(spark, tmp_path):
    # Made-up rows for the test.
    (tmp_path / "feed.csv").write_text("match_id,home_team\n" + "".join(f'{i},"Team, {i}"\n' for i in range(5000)))
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "16k")
    try:
        whole, shared = (files.scan_csv_text(spark, str(tmp_path), False, line_breaks=b) for b in (True, False))
        assert shared.rdd.getNumPartitions() > 1 == whole.rdd.getNumPartitions()
        assert sorted(shared.collect()) == sorted(whole.collect()) and shared.count() == 5000
    finally:
        spark.conf.set(setting, before)


def test_scan_csv_text_goes_by_header_name(spark, tmp_path):
    # Made-up rows for the test.
    (tmp_path / "first file.csv").write_text('match_id,home_team\n1,"A\nB"\n2,C\n')
    (tmp_path / "second.csv").write_text("home_team,stadium,match_id\nD,S,3\n")
    (tmp_path / "empty.csv").write_text("")
    rows = files.scan_csv_text(spark, str(tmp_path)).select("match_id", "home_team", "stadium").collect()
    assert sorted(map(tuple, rows)) == [("1", "A\nB", None), ("2", "C", None), ("3", "D", "S")]


def test_discover_table_adds_columns_and_partitions(spark, scratch):
    from goalline.sources.catalog import discover_table

    path = f"{scratch}/discovered"
    # Made-up deliveries for the test: the second one brings a new column and season.
    first = spark.createDataFrame([(1, "2023/2024", 2), (2, "2023/2024", 0)], "match_id bigint, season string, fulltime_home int")
    files.write_partitioned(first, path, "season")
    table = discover_table(spark, "discovered_test", path)
    assert set(table.columns) == {"match_id", "fulltime_home", "season"} and table.count() == 2
    second = spark.createDataFrame([(3, "2024/2025", 1, "Park")], "match_id bigint, season string, fulltime_home int, stadium string")
    second.write.mode("append").partitionBy("season").parquet(path)
    table = discover_table(spark, "discovered_test", path)
    assert "stadium" in table.columns and table.count() == 3
    assert {r.season for r in table.select("season").collect()} == {"2023/2024", "2024/2025"}
    assert table.filter("match_id = 3").first().stadium == "Park"


def test_discover_table_widens_columns(spark, scratch):
    from goalline.sources.catalog import discover_table

    path = f"{scratch}/widened"
    # Made-up deliveries for the test: attendance and rating outgrow their types, in old and new seasons.
    for i, types in enumerate(["attendance int, rating float", "attendance int, rating float", "attendance bigint, rating double", "attendance int, rating double"]):
        rows = [(i, 5_000_000_000 if "bigint" in types else 7, 0.5, f"202{i % 3}")]
        spark.createDataFrame(rows, f"match_id bigint, {types}, season string").coalesce(1).write.mode("append").partitionBy("season").parquet(path)
        table = discover_table(spark, "widened_test", path)
        assert table.count() == i + 1
    assert dict(table.dtypes) == {"match_id": "bigint", "attendance": "bigint", "rating": "double", "season": "string"}
    assert [r.attendance for r in table.orderBy("match_id").collect()] == [7, 7, 5_000_000_000, 7]
    assert [r.rating for r in table.collect()] == [0.5] * 4
    spark.createDataFrame([(9, "many")], "match_id bigint, attendance string").write.parquet(f"{path}/season=2029")
    with pytest.raises(ValueError, match="attendance"):
        discover_table(spark, "widened_test", path)
