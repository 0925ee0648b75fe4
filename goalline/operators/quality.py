"""Data-quality checks on the curated match table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goalline.operators.measures import fa, fh
from goalline.schema import MATCH_COLUMNS


def duplicate_match_ids(m: DataFrame) -> DataFrame:
    """Match ids on two or more rows: copies, and distinct versions over all
    33 columns (two NULLs count as equal).

    Planned as one distinct aggregate: partial aggregation on (match_id, row)
    collapses exact repeats map-side, then a single shuffle on match_id.
    """
    return (
        m.groupBy("match_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct(*MATCH_COLUMNS)).alias("versions"),
        )
        .filter(F.col("copies") >= 2)
    )


# Stored columns checked against the score, in ascending name order.
_CHECKED = ["away_points", "goal_difference", "home_points", "match_outcome", "total_goals"]


def stored_result_mismatches(m: DataFrame) -> DataFrame:
    """Rows whose stored difference, total, outcome or points contradict the score."""
    h, a = fh(), fa()
    expected = {
        "goal_difference": h - a,
        "total_goals": h + a,
        "match_outcome": F.when(h > a, "HOME_WIN").when(h < a, "AWAY_WIN").otherwise("DRAW"),
        "home_points": F.when(h > a, 3).when(h == a, 1).otherwise(0),
        "away_points": F.when(h < a, 3).when(h == a, 1).otherwise(0),
    }
    flags = [F.when(~F.col(c).eqNullSafe(expected[c]), F.lit(c)) for c in _CHECKED]
    return (
        m.filter(h.isNotNull() & a.isNotNull())
        .select("match_id", "fulltime_home", "fulltime_away", F.array_compact(F.array(*flags)).alias("bad_fields"))
        .filter(F.size("bad_fields") > 0)
    )


def team_name_changes(m: DataFrame) -> DataFrame:
    """Team ids seen under two or more names, with use counts and date spans."""
    appearances = m.select(
        F.inline(
            F.array(
                F.struct(F.col("home_team_id").alias("team_id"), F.col("home_team").alias("team_name"), "date_utc"),
                F.struct(F.col("away_team_id").alias("team_id"), F.col("away_team").alias("team_name"), "date_utc"),
            )
        )
    ).filter(F.col("team_id").isNotNull() & F.col("team_name").isNotNull())
    per_name = appearances.groupBy("team_id", "team_name").agg(
        F.count(F.lit(1)).alias("matches"),
        F.min("date_utc").alias("first_match"),
        F.max("date_utc").alias("last_match"),
    )
    names = F.count(F.lit(1)).over(Window.partitionBy("team_id"))
    return per_name.withColumn("_names", names).filter(F.col("_names") >= 2).drop("_names")
