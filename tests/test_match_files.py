"""CSV files of differing layouts: values under their names, and the types of each column."""

from __future__ import annotations

import os

import pytest

from goalline.sources import match_files


@pytest.fixture()
def folder(scratch) -> str:
    # Made-up files: other column orders, quoted commas, quotes and line breaks, an empty file, a header alone.
    texts = {
        "a.csv": 'match_id,home_team,stadium,date_utc\n1,"A, B","say ""hi""\nthere",2024-08-16\n 2 ,,x,2024-08-16T19:00:00Z\n',
        "sub/b.csv": 'date_utc,extra,match_id\n7,9999999999,3\n2024-02-30,1,"4"\n,-2.5e3,5\n',
        "c.csv": "",
        "d.csv": "match_id,stadium\n",
        "e.csv": "match_id,kick,big\n" + "1,2024-01-01,3\n" * 3000 + "x,5,99999999999999999999\n",
    }
    for name, text in texts.items():
        os.makedirs(os.path.dirname(f"{scratch}/{name}"), exist_ok=True)
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as file:
            file.write(text)
    return scratch


def test_values_follow_their_names(spark, folder):
    found = match_files.scan_match_files(spark, folder, ["src_file", "stadium", "match_id", "home_team", "date_utc", "season"])
    rows = {(os.path.basename(r[0]), *r[1:]) for r in found.where("match_id != '1' or home_team is not null").collect()}
    assert rows == {
        ("a.csv", 'say "hi"\nthere', "1", "A, B", "2024-08-16", None), ("a.csv", "x", " 2 ", None, "2024-08-16T19:00:00Z", None),
        ("b.csv", None, "3", None, "7", None), ("b.csv", None, "4", None, "2024-02-30", None), ("b.csv", None, "5", None, None, None),
        ("e.csv", None, "x", None, None, None),
    }
    assert found.count() == 3006


def test_types_of_each_column(spark, folder):
    found = {(os.path.basename(r[0]), r[1]): tuple(r[2:]) for r in match_files.match_file_schemas(spark, folder).collect()}
    assert found == {
        ("a.csv", "match_id"): ("int", 2), ("a.csv", "home_team"): ("string", 1), ("a.csv", "stadium"): ("string", 2), ("a.csv", "date_utc"): ("timestamp", 2),
        ("b.csv", "date_utc"): ("string", 2), ("b.csv", "extra"): ("double", 3), ("b.csv", "match_id"): ("int", 3),
        ("d.csv", "match_id"): ("string", 0), ("d.csv", "stadium"): ("string", 0),
        ("e.csv", "match_id"): ("string", 3001), ("e.csv", "kick"): ("string", 3001), ("e.csv", "big"): ("double", 3001),
    }


def test_files_too_wide_are_refused(spark, scratch):
    with open(f"{scratch}/wide.csv", "w", encoding="utf-8") as file:
        file.write(",".join(f"c{i}" for i in range(match_files.MAX_COLUMNS + 1)) + "\n")
    with pytest.raises(Exception, match="more than"):
        match_files.scan_match_files(spark, scratch).collect()
