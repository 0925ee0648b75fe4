"""Canonical schemas of the match and goal tables.

A curated match row has 33 columns: the 23 "core" columns of the snapshot table
followed by 10 "extended" columns (penalties, assists, cards, venue, crowd).
Aliases map the extended file layout onto canonical names.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 23 core match columns, in table order.
CORE_MATCH_FIELDS: list[tuple[str, str]] = [
    ("match_id", "bigint"),
    ("competition_code", "string"),
    ("competition_name", "string"),
    ("season", "string"),
    ("matchday", "int"),
    ("stage", "string"),
    ("status", "string"),
    ("date_utc", "timestamp_ntz"),
    ("referee", "string"),
    ("home_team_id", "int"),
    ("home_team", "string"),
    ("away_team_id", "int"),
    ("away_team", "string"),
    ("fulltime_home", "int"),
    ("fulltime_away", "int"),
    ("halftime_home", "int"),
    ("halftime_away", "int"),
    ("goal_difference", "int"),
    ("total_goals", "int"),
    ("match_outcome", "string"),
    ("home_points", "int"),
    ("away_points", "int"),
    ("referee_id", "int"),
]

# The 10 extended match columns, in table order after the core ones.
EXTENDED_MATCH_FIELDS: list[tuple[str, str]] = [
    ("penalty_home", "int"),
    ("penalty_away", "int"),
    ("assists_home", "int"),
    ("assists_away", "int"),
    ("yellow_cards_home", "int"),
    ("yellow_cards_away", "int"),
    ("red_cards_home", "int"),
    ("red_cards_away", "int"),
    ("stadium", "string"),
    ("attendance", "int"),
]

MATCH_FIELDS = CORE_MATCH_FIELDS + EXTENDED_MATCH_FIELDS
MATCH_COLUMNS = [name for name, _ in MATCH_FIELDS]
CORE_MATCH_COLUMNS = [name for name, _ in CORE_MATCH_FIELDS]

# Source column -> canonical column, used only where the canonical one is empty.
MATCH_ALIASES = {
    "ref_id": "referee_id",
    "competition": "competition_name",
    "goals_home": "fulltime_home",
    "goals_away": "fulltime_away",
    "name_home": "home_team",
    "name_away": "away_team",
}

# Canonical goal event, one row per goal.
GOAL_FIELDS: list[tuple[str, str]] = [
    ("event_id", "string"),
    ("match_id", "bigint"),
    ("event_ts", "timestamp_ntz"),
    ("minute", "int"),
    ("league", "string"),
    ("season", "string"),
    ("home_team", "string"),
    ("away_team", "string"),
    ("scorer_team_id", "int"),
    ("scorer_team", "string"),
    ("is_home", "boolean"),
    ("scorer", "string"),
    ("goal_type", "string"),
    ("match_key", "string"),
]
GOAL_COLUMNS = [name for name, _ in GOAL_FIELDS]

# Raw goal stream record as delivered by the stream service.
GOAL_RECORD_FIELDS: list[tuple[str, str]] = [
    ("seq", "bigint"),
    ("shard_id", "string"),
    ("partition_key", "string"),
    ("payload", "string"),
    ("arrival_ts", "timestamp_ntz"),
]
GOAL_RECORD_COLUMNS = [name for name, _ in GOAL_RECORD_FIELDS]

# Score sheet of a played match.
MATCH_SHEET_FIELDS: list[tuple[str, str]] = [
    ("match_id", "bigint"),
    ("date_utc", "timestamp_ntz"),
    ("home_team_id", "int"),
    ("away_team_id", "int"),
    ("goals", "array<struct<minute: int, is_home: boolean, scorer: string, goal_type: string>>"),
]

# Columns of a raw match file, every value text; src_file names the file.
FEED_COLUMNS = [
    "src_file", "match_id", "date_utc", "season", "home_team_id", "home_team",
    "away_team_id", "away_team", "fulltime_home", "fulltime_away", "halftime_home",
    "halftime_away", "referee", "competition_code", "competition_name", "matchday",
    "stage", "status", "goal_difference", "total_goals", "match_outcome",
    "home_points", "away_points", "referee_id", "ref_id", "competition",
    "penalty_home", "penalty_away", "assists_home", "assists_away",
    "yellow_cards_home", "yellow_cards_away", "red_cards_home", "red_cards_away",
    "stadium", "attendance",
]


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "date": T.DateType(),
}


def struct_type(fields: list[tuple[str, str]]) -> T.StructType:
    """Spark schema from (name, SQL type) pairs; every field nullable."""
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in fields])


MATCH_SCHEMA = struct_type(MATCH_FIELDS)
CORE_MATCH_SCHEMA = struct_type(CORE_MATCH_FIELDS)
GOAL_SCHEMA = struct_type(GOAL_FIELDS)
GOAL_RECORD_SCHEMA = struct_type(GOAL_RECORD_FIELDS)
FEED_SCHEMA = struct_type([(c, "string") for c in FEED_COLUMNS])
