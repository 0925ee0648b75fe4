"""What score sheets add to the match table: chances during a match and missing final scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalline.operators.merging import empty_text_as_null
from goalline.schema import MATCH_COLUMNS

LAST_MINUTE = 90


def in_play_chances(sheets: DataFrame) -> DataFrame:
    """Per minute and goal difference: how many matches stood so, and how they ended. Sheets with an
    incomplete goal are left out; copies of a sheet count once.

    A match only adds a row where it enters or leaves a goal difference. These are summed first; the
    small sum is then carried on to every later minute.
    """
    once = sheets.groupBy("match_id").agg(F.min("goals").alias("goals"))
    complete = once.where(F.forall("goals", lambda g: g["minute"].isNotNull() & g["is_home"].isNotNull()))
    step = lambda g: F.struct(F.greatest(g["minute"], F.lit(0)).alias("minute"), F.when(g["is_home"], 1).otherwise(-1).alias("step"))
    total = lambda steps: F.aggregate(steps, F.lit(0), lambda sum_, s: sum_ + s["step"])
    entry = lambda minute, difference, n: F.struct(minute.alias("minute"), difference.alias("goal_difference"), F.lit(n).alias("n"))
    steps = F.col("steps")
    moves = F.flatten(F.transform(steps, lambda s, k: F.array(
        entry(s["minute"], total(F.slice(steps, F.lit(1), k)), -1), entry(s["minute"], total(F.slice(steps, F.lit(1), k + 1)), 1)
    )))
    changes = (
        complete.select(F.array_sort(F.transform("goals", step)).alias("steps"))
        .select(total(steps).alias("final"), F.inline(F.concat(F.array(entry(F.lit(0), F.lit(0), 1)), moves)))
        .where(F.col("minute") <= LAST_MINUTE)
        .groupBy("minute", "goal_difference", F.signum("final").alias("result"))
        .agg(F.sum("n").alias("n"))
    )
    ended = lambda result: F.sum(F.when(F.col("result") == result, F.col("n")).otherwise(0))
    return (
        changes.withColumn("minute", F.explode(F.sequence("minute", F.lit(LAST_MINUTE))))
        .groupBy("minute", "goal_difference")
        .agg(F.sum("n").alias("matches"), ended(1).alias("home"), ended(0).alias("level"), ended(-1).alias("away"))
        .where("matches > 0")
        .select(
            "minute", "goal_difference", "matches",
            *((F.col(n) / F.col("matches")).alias(name) for n, name in (("home", "home_win"), ("level", "draw"), ("away", "away_win"))),
        )
    )


def complete_scores(m: DataFrame, sheets: DataFrame) -> DataFrame:
    """The match rows with missing final scores counted from their score sheets, and what follows from a
    score filled in where missing. Adds `repaired`. No known value changes.

    A sheet counts if match id and both teams agree and each of its goals has a side.
    """
    key = ["match_id", "home_team_id", "away_team_id"]
    scored = lambda home: F.size(F.filter("goals", lambda g: g["is_home"] == F.lit(home)))
    counted = (
        sheets.groupBy(*key).agg(F.min("goals").alias("goals"))
        .where(F.forall("goals", lambda g: g["is_home"].isNotNull()))
        .select(*key, scored(True).alias("_home"), scored(False).alias("_away"))
    )
    repaired = F.col("_home").isNotNull() & (F.col("fulltime_home").isNull() | F.col("fulltime_away").isNull())
    rows = (
        empty_text_as_null(m.select(*MATCH_COLUMNS)).join(counted, key, "left")
        .withColumn("repaired", repaired)
        .withColumn("fulltime_home", F.coalesce("fulltime_home", "_home"))
        .withColumn("fulltime_away", F.coalesce("fulltime_away", "_away"))
    )
    difference = F.col("fulltime_home") - F.col("fulltime_away")
    by_result = lambda home, draw, away: F.when(difference > 0, home).when(difference < 0, away).otherwise(draw)
    follows = {
        "goal_difference": difference,
        "total_goals": F.col("fulltime_home") + F.col("fulltime_away"),
        "match_outcome": by_result("HOME_WIN", "DRAW", "AWAY_WIN"),
        "home_points": by_result(3, 1, 0),
        "away_points": by_result(0, 1, 3),
    }
    filled = rows.withColumns({name: F.coalesce(name, F.when(F.col("repaired"), value)) for name, value in follows.items()})
    return filled.select(*MATCH_COLUMNS, "repaired")
