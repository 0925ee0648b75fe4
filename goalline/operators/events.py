"""Final scores to goal events, and goal events to keyed JSON stream records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalline.operators.measures import fa, fh


def expand_goals(m: DataFrame) -> DataFrame:
    """One row per goal, numbered from 1 within each side.

    A NULL, zero or negative score gives no rows for that side (sequence(1, 0)
    would otherwise invent goals). Row count = sum of positive scores.
    """
    sides = m.select(
        "match_id", "date_utc", F.col("status").alias("match_status"),
        F.inline(
            F.array(
                F.struct(F.col("home_team").alias("team"), F.col("away_team").alias("opponent"),
                         F.lit(True).alias("is_home"), fh().alias("total_goals_team")),
                F.struct(F.col("away_team").alias("team"), F.col("home_team").alias("opponent"),
                         F.lit(False).alias("is_home"), fa().alias("total_goals_team")),
            )
        ),
    ).filter(F.col("total_goals_team") > 0)
    return sides.select(
        "match_id", "date_utc", "team", "is_home",
        F.explode(F.sequence(F.lit(1), F.col("total_goals_team"))).alias("goal_number"),
        "total_goals_team", "opponent", "match_status",
    )


def _iso_utc(ts: Column) -> Column:
    """TIMESTAMP_NTZ holding UTC as ISO-8601 text with a 'Z'."""
    return F.concat(F.replace(F.substring(ts.cast("string"), 1, 19), F.lit(" "), F.lit("T")), F.lit("Z"))


def encode_events(goals: DataFrame, published_at: Column | None = None) -> DataFrame:
    """Keyed stream records: key = match id text, value = JSON of the goal.

    NULL members are written as null (ignoreNullFields=false). The publish time
    is passed in as a column so callers can make results repeatable.
    """
    stamp = published_at if published_at is not None else F.date_format(
        F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    )
    value = F.to_json(
        F.struct(
            F.col("match_id"),
            _iso_utc(F.col("date_utc")).alias("date_utc"),
            F.col("team"),
            F.col("opponent"),
            F.col("is_home"),
            F.col("goal_number"),
            F.col("total_goals_team"),
            F.col("match_status"),
            stamp.alias("timestamp"),
        ),
        {"ignoreNullFields": "false"},
    )
    return goals.select(
        F.col("match_id").cast("string").alias("key"), "match_id", "is_home", "goal_number", value.alias("value")
    )


def publish_order(m: DataFrame, published_at: Column | None = None) -> DataFrame:
    """Goal events of every match row, by match id, side and goal number over
    consecutive parts.

    Match rows are placed before they are expanded, so all events of a row lie in one
    part; only the repeated rows of a match can spread over several tasks.
    """
    placed = m.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange("match_id", "_row")
    events = encode_events(expand_goals(placed), published_at)
    return events.sortWithinPartitions("match_id", F.col("is_home").desc(), "goal_number")


def event_id() -> Column:
    """Id of a numbered goal: match id, side and number within the side."""
    return F.concat_ws(":", F.col("match_id"), F.when(F.col("is_home"), "H").otherwise("A"), F.col("goal_number"))


def missing_goals(m: DataFrame, known: DataFrame) -> DataFrame:
    """Goals that final scores demand and `known` (event_id, match_key) lacks, as in expand_goals, with
    their `event_id`.

    Left out are matches whose rows contradict each other in kick-off, team names or score, and those
    with a known goal that has no number: nobody can tell which of the expected goals it is.
    """
    facts = F.struct("date_utc", "home_team", "away_team", "fulltime_home", "fulltime_away")
    versions = m.groupBy("match_id").agg(F.min(facts).alias("first"), F.max(facts).alias("last"), F.min("status").alias("status"))
    matches = versions.where(F.col("first").eqNullSafe(F.col("last"))).select("match_id", "first.*", "status")
    matches = matches.where("fulltime_home is not null and fulltime_away is not null")

    day = F.col("date_utc").cast("date").cast("string")
    by_names = F.concat(F.lit("match_"), day, F.lit("_"), "home_team", F.lit("_"), "away_team")
    keys = matches.select("match_id", F.explode(F.array(F.col("match_id").cast("string"), by_names)).alias("match_key"))
    # A match's many goals shrink to the few different beginnings of their ids before they are joined.
    numbered_for = F.regexp_extract("event_id", r"^(-?[0-9]+):[HA]:", 1)
    owners = known.select("match_key", F.coalesce(numbered_for, F.lit("")).alias("owner")).distinct()
    unclear = keys.join(owners, "match_key").where(F.col("owner") != F.col("match_id").cast("string")).select("match_id")

    expected = expand_goals(matches.join(unclear, "match_id", "left_anti")).withColumn("event_id", event_id())
    return expected.join(known.select("event_id").distinct(), "event_id", "left_anti")
