"""Forecasting final league tables from the points won and the matches left.

Every match left ends as matches do on average. Expected points follow from that directly. Who comes
first does not, as the results of two teams hang together through their matches, so seasons are
played out at random: Spark spreads blocks of seasons over the cluster, each task draws its own with
numpy, and only title shares come back.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEASONS = 40_000
"""Seasons played out: a title chance is then off by 0.0025 at most in standard deviation."""
BLOCK_SEASONS = 1_000


def season_matches(m: DataFrame, season: str, stage: str) -> DataFrame:
    """Each match of the season once, with both scores or none. Ids whose rows contradict each other
    in competition, teams or scores are left out."""
    facts = F.struct("competition_code", "home_team_id", "away_team_id", "fulltime_home", "fulltime_away")
    rows = m.where((F.col("season") == season) & (F.col("stage") == stage) & F.col("competition_code").isNotNull())
    versions = rows.where("home_team_id != away_team_id").groupBy("match_id").agg(F.min(facts).alias("first"), F.max(facts).alias("last"))
    return versions.where(F.col("first").eqNullSafe(F.col("last"))).select("match_id", "first.*")


def result_shares(m: DataFrame) -> DataFrame:
    """One row with the shares of home wins and draws among all matches with a score."""
    sign = F.signum(F.col("fulltime_home") - F.col("fulltime_away"))
    scored = m.where("fulltime_home is not null and fulltime_away is not null")
    return scored.agg(F.avg((sign > 0).cast("double")).alias("home_share"), F.avg((sign == 0).cast("double")).alias("draw_share"))


def play_seasons(leagues: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Titles won by each team in a block of seasons; teams level at the top share one."""
    for rows in leagues:
        for league in rows.itertuples():
            teams = np.array([t["team_id"] for t in league.teams])
            order = np.argsort(teams)
            place = lambda name: order[np.searchsorted(teams, [g[name] for g in league.fixtures], sorter=order)].astype(int)
            draw = np.random.default_rng([zlib.crc32(league.competition_code.encode()), league.block])
            points = np.repeat(np.array([[t["points"]] for t in league.teams], np.int32), BLOCK_SEASONS, axis=1)
            for home, away in zip(place("home"), place("away")):
                chance = draw.random(BLOCK_SEASONS)
                won, level = chance < league.home_share, chance < league.home_share + league.draw_share
                points[home] += np.where(won, 3, level)
                points[away] += np.where(level, ~won, 3)
            top = points == points.max(axis=0)
            titles = (top / top.sum(axis=0)).sum(axis=1)
            yield pd.DataFrame({"competition_code": league.competition_code, "team_id": teams, "titles": titles})


def season_forecast(m: DataFrame, season: str, stage: str = "REGULAR_SEASON", seasons: int = SEASONS) -> DataFrame:
    """Per competition and team: points so far, matches left, expected final points and title chance.

    A task holds the fixtures of one competition, which a season bounds."""
    matches = season_matches(m, season, stage)
    left = F.col("fulltime_home").isNull() | F.col("fulltime_away").isNull()
    side = lambda team, ours, theirs, home: F.struct(
        F.col(team).alias("team_id"),
        F.when(left, 0).when(F.col(ours) > F.col(theirs), 3).when(F.col(ours) == F.col(theirs), 1).otherwise(0).alias("points"),
        left.alias("left"), F.lit(home).alias("home"),
    )
    sides = F.array(side("home_team_id", "fulltime_home", "fulltime_away", True), side("away_team_id", "fulltime_away", "fulltime_home", False))
    shares = F.broadcast(result_shares(m))  # one row
    table = (
        matches.select("competition_code", F.inline(sides))
        .groupBy("competition_code", "team_id")
        .agg(
            F.sum("points").cast("bigint").alias("points"),
            F.count_if("left").alias("remaining"),
            F.count_if(F.col("left") & F.col("home")).alias("at_home"),
        )
    )
    fixtures = matches.where(left).groupBy("competition_code").agg(
        F.sort_array(F.collect_list(F.struct(F.col("home_team_id").alias("home"), F.col("away_team_id").alias("away")))).alias("fixtures")
    )
    leagues = (
        table.groupBy("competition_code")
        .agg(F.sort_array(F.collect_list(F.struct("team_id", "points"))).alias("teams"))
        .join(fixtures, "competition_code", "left")
        .withColumn("fixtures", F.coalesce("fixtures", F.array().cast("array<struct<home: int, away: int>>")))
        .crossJoin(shares)
        .fillna(0.0, ["home_share", "draw_share"])
    )
    blocks = -(-seasons // BLOCK_SEASONS)
    titles = (
        leagues.withColumn("block", F.explode(F.sequence(F.lit(1), F.lit(blocks))))
        .repartition("competition_code", "block")
        .mapInPandas(play_seasons, "competition_code string, team_id int, titles double")
        .groupBy("competition_code", "team_id")
        .agg((F.sum("titles") / (blocks * BLOCK_SEASONS)).alias("title_probability"))
    )
    win, draw = F.col("home_share"), F.col("draw_share")
    away = F.col("remaining") - F.col("at_home")
    expected = F.col("points") + F.when(F.col("remaining") > 0, F.col("at_home") * (3 * win + draw) + away * (3 * (1 - win - draw) + draw)).otherwise(0.0)
    return (
        table.crossJoin(shares)
        .withColumn("expected_points", expected)
        .join(titles, ["competition_code", "team_id"])
        .select("competition_code", "team_id", "points", "remaining", "expected_points", "title_probability")
    )
