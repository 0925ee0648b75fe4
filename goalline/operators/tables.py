"""League tables: standings with positions, head-to-head records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goalline.operators.measures import fa, fh, count_when, side_records


def competition_standings(m: DataFrame) -> DataFrame:
    """League table with positions for each competition and season.

    Position ranks points, goal difference and goals for (descending), then
    team id; the window runs over aggregated team rows, one partition per
    competition and season.
    """
    played = m.filter(
        F.col("competition_code").isNotNull() & F.col("season").isNotNull()
        & F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull()
        & fh().isNotNull() & fa().isNotNull()
    )
    gf, ga = F.col("goals_for"), F.col("goals_against")
    table = (
        side_records(played, extra=["competition_code", "season"])
        .groupBy("competition_code", "season", "team_id")
        .agg(
            F.count(F.lit(1)).alias("played"),
            count_when(gf > ga).alias("wins"),
            count_when(gf == ga).alias("draws"),
            count_when(gf < ga).alias("losses"),
            F.sum(gf).cast("bigint").alias("goals_for"),
            F.sum(ga).cast("bigint").alias("goals_against"),
        )
        .withColumn("goal_difference", F.col("goals_for") - F.col("goals_against"))
        .withColumn("points", 3 * F.col("wins") + F.col("draws"))
    )
    order = Window.partitionBy("competition_code", "season").orderBy(
        F.col("points").desc(), F.col("goal_difference").desc(), F.col("goals_for").desc(), F.col("team_id").asc()
    )
    return table.select(
        "competition_code", "season", "team_id",
        F.row_number().over(order).cast("int").alias("position"),
        "played", "wins", "draws", "losses", "goals_for", "goals_against", "goal_difference", "points",
    )


def head_to_head(m: DataFrame) -> DataFrame:
    """All-time record of each unordered pair of teams that have met."""
    h, a = F.col("home_team_id"), F.col("away_team_id")
    rows = m.filter(h.isNotNull() & a.isNotNull() & fh().isNotNull() & fa().isNotNull() & (h != a)).select(
        F.least(h, a).alias("team_a"),
        F.greatest(h, a).alias("team_b"),
        F.when(h < a, fh()).otherwise(fa()).alias("ga"),
        F.when(h < a, fa()).otherwise(fh()).alias("gb"),
    )
    return rows.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        count_when(F.col("ga") > F.col("gb")).alias("wins_a"),
        count_when(F.col("ga") < F.col("gb")).alias("wins_b"),
        count_when(F.col("ga") == F.col("gb")).alias("draws"),
        F.sum("ga").cast("bigint").alias("goals_a"),
        F.sum("gb").cast("bigint").alias("goals_b"),
    )


def team_form_table(m: DataFrame, last: int = 5) -> DataFrame:
    """Per team and played match, in kick-off order: the team's results over
    its previous `last` played matches as letters (oldest first, W/D/L), their
    count and the points taken, all known before kick-off.

    Played matches are rows with both team ids, both scores and a kick-off;
    repeated rows count each time. The window runs over one team's calendar,
    which the season length bounds.
    """
    played = m.filter(
        F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull()
        & fh().isNotNull() & fa().isNotNull() & F.col("date_utc").isNotNull()
    )
    sides = side_records(played, extra=["match_id", "date_utc"])
    gf, ga = F.col("goals_for"), F.col("goals_against")
    result = F.when(gf > ga, "W").when(gf == ga, "D").otherwise("L")
    points = F.when(gf > ga, 3).when(gf == ga, 1).otherwise(0)
    before = (
        Window.partitionBy("team_id")
        .orderBy("date_utc", "match_id", "is_home", "goals_for", "goals_against")
        .rowsBetween(-last, -1)
    )
    return sides.select(
        "team_id", "match_id", "date_utc", "is_home",
        F.concat_ws("", F.collect_list(result).over(before)).alias("form"),
        F.count(F.lit(1)).over(before).alias("form_matches"),
        F.coalesce(F.sum(points).over(before), F.lit(0)).cast("bigint").alias("form_points"),
    )
