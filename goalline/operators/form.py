"""Scoring runs of players and the home bias of referees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from goalline.functions.text import trim_unicode


def scorer_streaks(sheets: DataFrame) -> DataFrame:
    """Per team and scorer, the longest run of the team's consecutive matches with a goal; of equally
    long runs the earliest. A match's copies count once."""
    once = sheets.groupBy("match_id").agg(F.min(F.struct("date_utc", "home_team_id", "away_team_id", "goals")).alias("sheet"))
    names = lambda home: F.transform(F.filter("goals", lambda g: g["is_home"] == F.lit(home)), lambda g: trim_unicode(g["scorer"]))
    side = lambda team, home: F.struct(
        F.col(team).alias("team_id"), F.array_distinct(F.filter(names(home), lambda n: n != "")).alias("scorers")
    )
    played = (
        once.select("match_id", "sheet.*")
        .where("home_team_id != away_team_id")
        .select("match_id", "date_utc", F.inline(F.array(side("home_team_id", True), side("away_team_id", False))))
        .withColumn("number", F.row_number().over(Window.partitionBy("team_id").orderBy("date_utc", "match_id")))
    )
    scored = played.select("team_id", "date_utc", "number", F.explode("scorers").alias("scorer"))
    # Within a run, a match's number and its place among the scorer's matches grow alike.
    place = F.row_number().over(Window.partitionBy("team_id", "scorer").orderBy("number"))
    runs = scored.withColumn("run", F.col("number") - place).groupBy("team_id", "scorer", "run").agg(
        F.count("*").alias("longest_run"), F.min_by("date_utc", "number").alias("first_match"), F.max_by("date_utc", "number").alias("last_match")
    )
    best = F.max_by(F.struct("longest_run", "first_match", "last_match"), F.struct("longest_run", -F.col("run")))
    return runs.groupBy("team_id", "scorer").agg(best.alias("best")).select("team_id", "scorer", "best.*")


def referee_home_bias(m: DataFrame) -> DataFrame:
    """Per referee, home win rate and cards of either side, each beside the average of the competitions
    refereed, weighted by the referee's matches there.

    The matches are summed once by referee and competition; all figures follow from these sums.
    """
    scored = F.col("fulltime_home").isNotNull() & F.col("fulltime_away").isNotNull()
    home_cards = F.col("yellow_cards_home") + F.col("red_cards_home")
    away_cards = F.col("yellow_cards_away") + F.col("red_cards_away")
    carded = (home_cards + away_cards).isNotNull()
    sums = (
        m.where("competition_code is not null")
        .groupBy("referee_id", "competition_code")
        .agg(
            F.min("referee").alias("referee"),
            F.count_if(scored).alias("scored"),
            F.count_if(scored & (F.col("fulltime_home") > F.col("fulltime_away"))).alias("home_wins"),
            F.count_if(carded).alias("carded"),
            F.sum(F.when(carded, home_cards)).alias("home_cards"),
            F.sum(F.when(carded, away_cards)).alias("away_cards"),
        )
    )
    rates = {"home_wins": "scored", "home_cards": "carded", "away_cards": "carded"}
    average = sums.groupBy("competition_code").agg(
        *(F.try_divide(F.sum(name), F.sum(rows)).alias(f"average_{name}") for name, rows in rates.items())
    )
    rate = lambda name: F.try_divide(F.sum(name), F.sum(rates[name]))
    expected = lambda name: F.try_divide(F.sum(F.col(f"average_{name}") * F.col(rates[name])), F.sum(rates[name]))
    return (
        sums.where("referee_id is not null")
        .join(average, "competition_code")
        .groupBy("referee_id")
        .agg(
            F.min("referee").alias("referee"),
            F.sum("scored").alias("scored_matches"),
            rate("home_wins").alias("home_win_rate"),
            expected("home_wins").alias("expected_home_win_rate"),
            F.sum("carded").alias("card_matches"),
            rate("home_cards").alias("home_cards"),
            expected("home_cards").alias("expected_home_cards"),
            rate("away_cards").alias("away_cards"),
            expected("away_cards").alias("expected_away_cards"),
        )
    )
