"""When league titles were decided."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

LEAGUE = ["competition_code", "season"]


def league_matches(m: DataFrame, stage: str) -> DataFrame:
    """Each match of a league season once. Ids whose rows contradict each other in competition, season,
    teams, kick-off or scores are left out."""
    facts = F.struct(*LEAGUE, "home_team_id", "away_team_id", "date_utc", "fulltime_home", "fulltime_away")
    rows = m.where((F.col("stage") == stage) & F.col("competition_code").isNotNull() & F.col("season").isNotNull())
    versions = rows.where("home_team_id != away_team_id").groupBy("match_id").agg(F.min(facts).alias("first"), F.max(facts).alias("last"))
    return versions.where(F.col("first").eqNullSafe(F.col("last"))).select("match_id", "first.*")


def title_decisions(m: DataFrame, stage: str = "REGULAR_SEASON") -> DataFrame:
    """Per league season: the champion, the kick-off from which no other team could get level, and the
    matches open then; all NULL while the title is open or shared.

    Points only grow and what a rival can still reach only falls. So a title once decided stays so:
    the champion follows from the final table, and the title was decided when the last rival fell
    behind. Each rival is set against the champion alone, not every team against every other.
    """
    played = F.expr("date_utc is not null and fulltime_home is not null and fulltime_away is not null")
    matches = league_matches(m, stage).withColumn("played_at", F.when(played, F.col("date_utc")))
    side = lambda team, ours, theirs: F.struct(
        F.col(team).alias("team_id"),
        F.when(F.col("played_at").isNull(), 0).when(F.col(ours) > F.col(theirs), 3).when(F.col(ours) == F.col(theirs), 1).otherwise(0).alias("won"),
    )
    sides = matches.select(
        *LEAGUE, "played_at",
        F.inline(F.array(side("home_team_id", "fulltime_home", "fulltime_away"), side("away_team_id", "fulltime_away", "fulltime_home"))),
    )
    table = sides.groupBy(*LEAGUE, "team_id").agg(F.sum("won").alias("points"), (3 * F.count("*")).alias("at_stake"), F.count_if(F.col("played_at").isNull()).alias("open"))
    leaders = table.groupBy(*LEAGUE).agg(F.max(F.struct("points", "team_id")).alias("top")).select(*LEAGUE, F.col("top.team_id").alias("champion_id"), F.col("top.points").alias("top_points"))
    rivals = table.join(leaders, LEAGUE).where("team_id != champion_id")
    champions = rivals.groupBy(*LEAGUE, "champion_id").agg(F.max(F.col("points") + 3 * F.col("open") - F.col("top_points")).alias("gap")).where("gap < 0").drop("gap")

    results = sides.where("played_at is not null")
    gains = results.join(champions.withColumnRenamed("champion_id", "team_id"), [*LEAGUE, "team_id"]).select(*LEAGUE, "played_at", F.col("won").alias("step"))
    chased = rivals.join(champions, [*LEAGUE, "champion_id"], "left_semi").select(*LEAGUE, "team_id", "at_stake")
    losses = results.select(*LEAGUE, "team_id", "played_at", (3 - F.col("won")).alias("step"))
    steps = gains.join(chased, LEAGUE).unionByName(losses.join(chased, [*LEAGUE, "team_id"]))
    # The default frame of an ordered window takes all matches of one kick-off together.
    lead = F.sum("step").over(Window.partitionBy(*LEAGUE, "team_id").orderBy("played_at")) - F.col("at_stake")
    decided = (
        steps.withColumn("lead", lead).where("lead > 0")
        .groupBy(*LEAGUE, "team_id").agg(F.min("played_at").alias("behind_at"))
        .groupBy(*LEAGUE).agg(F.max("behind_at").alias("decided_at"))
    )
    left = F.col("played_at").isNull() | (F.col("played_at") > F.col("decided_at"))
    return (
        matches.join(decided.join(champions, LEAGUE), LEAGUE, "left")
        .groupBy(*LEAGUE)
        .agg(F.min("champion_id").alias("champion_id"), F.min("decided_at").alias("decided_at"), F.count_if(left).alias("left"))
        .select(*LEAGUE, "champion_id", "decided_at", F.when(F.col("decided_at").isNotNull(), F.col("left")).alias("matches_left"))
    )
