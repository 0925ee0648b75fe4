"""Match reports: overviews, per-competition, per-team, per-season and referee views.

Each function takes the curated match DataFrame (canonical columns) and returns
the report. Two families exist: the "production" reports and simpler "basic"
ones with the same names plus `_basic`; they differ on purpose (rounding,
which mean, which distinct count), so both are kept.

Shared rules:
  * repeated rows count each time; unplayed matches (NULL scores) count in N
    but in none of the win/draw/loss counters;
  * averages skip NULLs, while "sum / N" means count every row;
  * a + b is NULL when either side is NULL, so SUM(a + b) skips such rows;
  * r2 rounds half-up to 2 places; distinct counts are exact.
All grouped reports aggregate in one pass with map-side partial aggregation, so
only partial aggregates cross the shuffle and a hot group never lands whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalline.functions.numbers import r2, ratio_r2
from goalline.operators.measures import (
    fa,
    fh,
    away_wins,
    count_when,
    draws,
    home_wins,
    side_records,
    total_score,
)
from goalline.schema import MATCH_COLUMNS
from goalline.storage import materialize


def _desc(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def sort_spread(df: DataFrame, *order: Column) -> DataFrame:
    """Globally sort by `order`, breaking ties by a per-row id so the range
    partitioner can split a hot key (say, many copies of one match) over
    several tasks instead of one; the id column is dropped afterwards."""
    return df.withColumn("_tie", F.monotonically_increasing_id()).orderBy(*order, "_tie").drop("_tie")


# --------------------------------------------------------------------------
# Overviews
# --------------------------------------------------------------------------


def match_stats(m: DataFrame) -> DataFrame:
    """One row: matches, distinct competitions/seasons/teams, date range, goals."""
    return m.agg(
        F.count(F.lit(1)).alias("total_matches"),
        F.countDistinct("competition_name").alias("total_competitions"),
        F.countDistinct("season").alias("total_seasons"),
        F.countDistinct(F.when(F.col("home_team").isNotNull(), F.col("home_team_id"))).alias("total_teams"),
        F.min("date_utc").alias("first_match_date"),
        F.max("date_utc").alias("last_match_date"),
        r2(F.avg(total_score())).alias("avg_goals_per_match"),
        F.max(total_score()).alias("max_goals_in_match"),
    )


def match_stats_basic(m: DataFrame) -> DataFrame:
    """One row: matches, distinct competition codes, seasons, home team ids, dates."""
    return m.agg(
        F.count(F.lit(1)).alias("total_matches"),
        F.countDistinct("competition_code").alias("total_competitions"),
        F.countDistinct("season").alias("total_seasons"),
        F.countDistinct("home_team_id").alias("total_teams"),
        F.min("date_utc").alias("first_match_date"),
        F.max("date_utc").alias("last_match_date"),
    )


def verify_load(m: DataFrame) -> DataFrame:
    """Load check: rows, distinct match ids, distinct home team ids, date range."""
    return m.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.countDistinct("match_id").alias("unique_matches"),
        F.countDistinct("home_team_id").alias("unique_teams"),
        F.min("date_utc").alias("first_date"),
        F.max("date_utc").alias("last_date"),
    )


def smoke_counts(m: DataFrame) -> DataFrame:
    """Rows and distinct home team names (byte for byte)."""
    return m.agg(
        F.count(F.lit(1)).alias("total_matches"),
        F.countDistinct("home_team").alias("total_teams"),
    )


def goal_totals(m: DataFrame) -> DataFrame:
    """Counters of a goal-producing run: matches, matches with goals, goals."""
    return m.agg(
        F.count(F.lit(1)).alias("matches_processed"),
        F.count_if(total_score() > 0).alias("matches_with_goals"),
        F.coalesce(F.sum(total_score()), F.lit(0)).cast("bigint").alias("total_goals"),
    )


# --------------------------------------------------------------------------
# Competitions and seasons
# --------------------------------------------------------------------------


def competition_stats(m: DataFrame) -> DataFrame:
    """Per competition and season: teams, rounded goal means and results."""
    return (
        m.groupBy("competition_code", "competition_name", "season")
        .agg(
            F.count(F.lit(1)).alias("match_count"),
            F.countDistinct("home_team_id").alias("unique_home_teams"),
            F.countDistinct("away_team_id").alias("unique_away_teams"),
            r2(F.avg(fh())).alias("avg_home_goals"),
            r2(F.avg(fa())).alias("avg_away_goals"),
            r2(F.avg(total_score())).alias("avg_total_goals"),
            home_wins().alias("home_wins"),
            draws().alias("draws"),
            away_wins().alias("away_wins"),
        )
        .orderBy(_desc("competition_code"), _desc("season"), _asc("competition_name"))
    )


def competition_stats_basic(m: DataFrame) -> DataFrame:
    """Per competition and season: teams and unrounded goal means."""
    return (
        m.groupBy("competition_code", "competition_name", "season")
        .agg(
            F.count(F.lit(1)).alias("match_count"),
            F.countDistinct("home_team_id").alias("unique_home_teams"),
            F.countDistinct("away_team_id").alias("unique_away_teams"),
            F.avg(fh()).alias("avg_home_goals"),
            F.avg(fa()).alias("avg_away_goals"),
        )
        .orderBy(_asc("competition_code"), _asc("season"), _asc("competition_name"))
    )


def season_summary(m: DataFrame) -> DataFrame:
    """Per season and competition: goal means, results, goals and home teams."""
    return (
        m.groupBy("season", "competition_name")
        .agg(
            F.count(F.lit(1)).alias("total_matches"),
            r2(F.avg(fh())).alias("avg_home_goals"),
            r2(F.avg(fa())).alias("avg_away_goals"),
            r2(F.avg(total_score())).alias("avg_total_goals"),
            home_wins().alias("home_wins"),
            draws().alias("draws"),
            away_wins().alias("away_wins"),
            F.sum(total_score()).cast("bigint").alias("total_goals_season"),
            F.countDistinct("home_team_id").alias("unique_teams"),
        )
        .orderBy(_desc("season"), _asc("competition_name"))
    )


def season_summary_basic(m: DataFrame) -> DataFrame:
    """Per season over all competitions: goal means and results."""
    return (
        m.groupBy("season")
        .agg(
            F.count(F.lit(1)).alias("total_matches"),
            F.avg(fh()).alias("avg_home_goals"),
            F.avg(fa()).alias("avg_away_goals"),
            r2(F.avg(total_score())).alias("avg_total_goals"),
            home_wins().alias("home_wins"),
            draws().alias("draws"),
            away_wins().alias("away_wins"),
        )
        .orderBy(_desc("season"))
    )


def with_known_season(m: DataFrame) -> DataFrame:
    """Rows with a season (an empty string is a known season)."""
    return m.filter(F.col("season").isNotNull())


def known_season_matches(m: DataFrame) -> DataFrame:
    """All match rows that have a season, columns unchanged."""
    return with_known_season(m).select(*MATCH_COLUMNS)


def goals_by_season(m: DataFrame) -> DataFrame:
    """Per known season: matches, goals, goals per match over every match."""
    return (
        with_known_season(m)
        .groupBy("season")
        .agg(
            F.count(F.lit(1)).alias("total_matches"),
            F.sum(total_score()).cast("bigint").alias("total_goals"),
        )
        .withColumn("avg_goals_per_match", ratio_r2(F.col("total_goals"), F.col("total_matches")))
        .orderBy(_desc("season"))
    )


def referee_statistics(m: DataFrame) -> DataFrame:
    """Per referee: matches, goal mean, cards, home win rate, first/last match."""
    return (
        m.groupBy("referee_id", "referee")
        .agg(
            F.count(F.lit(1)).alias("total_matches"),
            r2(F.avg(total_score())).alias("avg_goals_per_match"),
            F.sum(F.col("yellow_cards_home") + F.col("yellow_cards_away")).cast("bigint").alias("total_yellow_cards"),
            F.sum(F.col("red_cards_home") + F.col("red_cards_away")).cast("bigint").alias("total_red_cards"),
            home_wins().alias("_hw"),
            F.min("date_utc").alias("first_match"),
            F.max("date_utc").alias("last_match"),
        )
        .select(
            "referee_id", "referee", "total_matches", "avg_goals_per_match",
            "total_yellow_cards", "total_red_cards",
            ratio_r2(100 * F.col("_hw"), F.col("total_matches")).alias("home_win_percentage"),
            "first_match", "last_match",
        )
        .orderBy(_desc("total_matches"), _asc("referee_id"), _asc("referee"))
    )


# --------------------------------------------------------------------------
# Teams
# --------------------------------------------------------------------------


def home_team_performance(m: DataFrame) -> DataFrame:
    """Per (home_team_id, home_team): home record, goals, stored points, win rate."""
    return (
        m.groupBy("home_team_id", "home_team")
        .agg(
            F.count(F.lit(1)).alias("home_matches"),
            home_wins().alias("home_wins"),
            draws().alias("home_draws"),
            away_wins().alias("home_losses"),
            F.sum(fh()).cast("bigint").alias("total_goals_home"),
            F.sum(fa()).cast("bigint").alias("total_goals_conceded"),
            r2(F.avg(fh())).alias("avg_goals_home"),
            r2(F.avg(fa())).alias("avg_goals_conceded"),
            F.sum("home_points").cast("bigint").alias("total_home_points"),
            r2(F.avg("home_points")).alias("avg_points_per_match"),
        )
        .withColumn("home_win_percentage", ratio_r2(100 * F.col("home_wins"), F.col("home_matches")))
        .orderBy(_desc("total_home_points"), _desc("home_wins"), _asc("home_team_id"), _asc("home_team"))
    )


def away_team_performance(m: DataFrame) -> DataFrame:
    """Per (away_team_id, away_team): away record, goals, stored points, win rate."""
    return (
        m.groupBy("away_team_id", "away_team")
        .agg(
            F.count(F.lit(1)).alias("away_matches"),
            away_wins().alias("away_wins"),
            draws().alias("away_draws"),
            home_wins().alias("away_losses"),
            F.sum(fa()).cast("bigint").alias("total_goals_away"),
            F.sum(fh()).cast("bigint").alias("total_goals_conceded"),
            r2(F.avg(fa())).alias("avg_goals_away"),
            r2(F.avg(fh())).alias("avg_goals_conceded"),
            F.sum("away_points").cast("bigint").alias("total_away_points"),
            r2(F.avg("away_points")).alias("avg_points_per_match"),
        )
        .withColumn("away_win_percentage", ratio_r2(100 * F.col("away_wins"), F.col("away_matches")))
        .orderBy(_desc("total_away_points"), _desc("away_wins"), _asc("away_team_id"), _asc("away_team"))
    )


def home_team_performance_basic(m: DataFrame) -> DataFrame:
    """Basic home record; the goal mean divides by every match, unplayed included."""
    return (
        m.groupBy("home_team_id", "home_team")
        .agg(
            F.count(F.lit(1)).alias("home_matches"),
            home_wins().alias("home_wins"),
            draws().alias("home_draws"),
            away_wins().alias("home_losses"),
            F.sum(fh()).alias("_goals"),
        )
        .select(
            "home_team_id", "home_team", "home_matches", "home_wins", "home_draws", "home_losses",
            ratio_r2(F.col("_goals"), F.col("home_matches")).alias("avg_home_goals"),
            ratio_r2(100 * F.col("home_wins"), F.col("home_matches")).alias("home_win_percentage"),
        )
        .orderBy(_desc("home_wins"), _asc("home_team_id"), _asc("home_team"))
    )


def away_team_performance_basic(m: DataFrame) -> DataFrame:
    """Basic away record; the goal mean divides by every match, unplayed included."""
    return (
        m.groupBy("away_team_id", "away_team")
        .agg(
            F.count(F.lit(1)).alias("away_matches"),
            away_wins().alias("away_wins"),
            draws().alias("away_draws"),
            home_wins().alias("away_losses"),
            F.sum(fa()).alias("_goals"),
        )
        .select(
            "away_team_id", "away_team", "away_matches", "away_wins", "away_draws", "away_losses",
            ratio_r2(F.col("_goals"), F.col("away_matches")).alias("avg_away_goals"),
            ratio_r2(100 * F.col("away_wins"), F.col("away_matches")).alias("away_win_percentage"),
        )
        .orderBy(_desc("away_wins"), _asc("away_team_id"), _asc("away_team"))
    )


def _ranking_aggregates(m: DataFrame) -> DataFrame:
    """Per (team_id, team_name) over home and away records, in one aggregation.

    The per-side sums needed for goals per match are computed as conditional
    aggregates in the same pass, so the league table needs a single shuffle
    instead of a side-level aggregation followed by a team-level one.
    """
    gf, ga = F.col("goals_for"), F.col("goals_against")
    home = F.col("is_home")
    return side_records(m).groupBy("team_id", "team_name").agg(
        F.count(F.lit(1)).alias("total_matches"),
        count_when(gf > ga).alias("total_wins"),
        count_when(gf == ga).alias("total_draws"),
        count_when(gf < ga).alias("total_losses"),
        F.sum(gf).cast("bigint").alias("total_goals_for"),
        F.sum(ga).cast("bigint").alias("total_goals_against"),
        F.count_if(home).alias("_n_home"),
        F.count_if(~home).alias("_n_away"),
        F.sum(F.when(home, gf)).alias("_for_home"),
        F.sum(F.when(~home, gf)).alias("_for_away"),
    )


def _ranking_columns(agg: DataFrame) -> list[Column]:
    return [
        "team_id", "team_name", "total_matches", "total_wins", "total_draws", "total_losses",
        "total_goals_for", "total_goals_against",
        (F.col("total_goals_for") - F.col("total_goals_against")).alias("goal_difference"),
        (3 * F.col("total_wins") + F.col("total_draws")).alias("total_points"),
        ratio_r2(100 * F.col("total_wins"), F.col("total_matches")).alias("win_percentage"),
    ]


def team_overall_ranking(m: DataFrame) -> DataFrame:
    """League table over all matches with computed points and goals per match.

    avg_goals_per_match = r2(A / M), where A is the mean of the per-side goal
    sums that are not NULL and M the mean of the per-side match counts.
    """
    agg = _ranking_aggregates(m)
    sides_with_goals = (
        F.col("_for_home").isNotNull().cast("int") + F.col("_for_away").isNotNull().cast("int")
    )
    sides_played = (F.col("_n_home") > 0).cast("int") + (F.col("_n_away") > 0).cast("int")
    a = F.try_divide(
        (F.coalesce(F.col("_for_home"), F.lit(0)) + F.coalesce(F.col("_for_away"), F.lit(0))).cast("double"),
        sides_with_goals.cast("double"),
    )
    mm = F.try_divide((F.col("_n_home") + F.col("_n_away")).cast("double"), sides_played.cast("double"))
    return (
        agg.select(*_ranking_columns(agg), F.round(F.try_divide(a, mm), 2).alias("avg_goals_per_match"))
        .orderBy(_desc("total_points"), _desc("goal_difference"), _asc("team_id"), _asc("team_name"))
    )


def team_overall_ranking_basic(m: DataFrame) -> DataFrame:
    """League table over all matches without goals per match."""
    agg = _ranking_aggregates(m)
    return agg.select(*_ranking_columns(agg)).orderBy(
        _desc("total_points"), _desc("goal_difference"), _asc("team_id"), _asc("team_name")
    )


def home_away_comparison(m: DataFrame) -> DataFrame:
    """Exactly two rows, Home and Away, from one global aggregation."""
    g = m.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(fh()).alias("avg_h"),
        F.avg(fa()).alias("avg_a"),
        F.avg("home_points").alias("pts_h"),
        F.avg("away_points").alias("pts_a"),
        home_wins().alias("hw"),
        draws().alias("dr"),
        away_wins().alias("aw"),
    )

    def row(loc: str, scored: str, conceded: str, pts: str, w: str, lost: str) -> Column:
        return F.struct(
            F.lit(loc).alias("location"),
            F.col("n").alias("matches"),
            r2(F.col(scored)).alias("avg_goals_scored"),
            r2(F.col(conceded)).alias("avg_goals_conceded"),
            r2(F.col(pts)).alias("avg_points_per_match"),
            F.col(w).alias("wins"),
            F.col("dr").alias("draws"),
            F.col(lost).alias("losses"),
            ratio_r2(100 * F.col(w), F.col("n")).alias("win_percentage"),
        )

    return g.select(
        F.inline(
            F.array(
                row("Away", "avg_a", "avg_h", "pts_a", "aw", "hw"),
                row("Home", "avg_h", "avg_a", "pts_h", "hw", "aw"),
            )
        )
    )


def home_away_goals(m: DataFrame) -> DataFrame:
    """Per known season and side: mean, sample std dev, most and fewest goals."""
    sides = with_known_season(m).select(
        "season",
        F.inline(
            F.array(
                F.struct(F.lit("Home").alias("team_side"), fh().alias("goals")),
                F.struct(F.lit("Away").alias("team_side"), fa().alias("goals")),
            )
        ),
    )
    return (
        sides.groupBy("season", "team_side")
        .agg(
            r2(F.avg("goals")).alias("avg_goals"),
            r2(F.stddev_samp("goals")).alias("stddev_goals"),
            F.max("goals").alias("max_goals"),
            F.min("goals").alias("min_goals"),
        )
        .orderBy(_desc("season"), _asc("team_side"))
    )


# --------------------------------------------------------------------------
# Match lists
# --------------------------------------------------------------------------


def high_scoring_matches(m: DataFrame, min_goals: int = 4) -> DataFrame:
    """Matches with at least `min_goals` goals, with venue, crowd and outcome."""
    found = m.filter(total_score() >= min_goals).select(
        "match_id", "date_utc", "home_team", "away_team", "fulltime_home", "fulltime_away",
        total_score().alias("total_goals"),
        "competition_name", "season", "stadium", "attendance", "match_outcome",
    )
    return sort_spread(found, _desc("total_goals"), _desc("date_utc"), _asc("match_id"))


def high_scoring_matches_basic(m: DataFrame, min_goals: int = 4) -> DataFrame:
    """Matches with at least `min_goals` goals, nine columns."""
    found = m.filter(total_score() >= min_goals).select(
        "match_id", "date_utc", "home_team", "away_team", "fulltime_home", "fulltime_away",
        total_score().alias("total_goals"), "competition_name", "season",
    )
    return sort_spread(found, _desc("total_goals"), _desc("date_utc"), _asc("match_id"))


MATCH_DETAIL_COLUMNS = [
    "match_id", "date_utc", "season", "matchday", "stage", "competition_code", "competition_name",
    "home_team_id", "home_team", "away_team_id", "away_team", "fulltime_home", "fulltime_away",
    "halftime_home", "halftime_away", "goal_difference", "total_goals", "match_outcome",
    "home_points", "away_points", "referee_id", "referee", "stadium", "attendance",
]


def matches_detail(m: DataFrame, ordered: bool = True) -> DataFrame:
    """Every match with stored details and a result label from the score.

    A NULL score is labelled 'Draw'. The full sort is a range shuffle; pass
    ordered=False when the consumer does not need the order.
    """
    out = m.select(
        *MATCH_DETAIL_COLUMNS,
        F.when(fh() > fa(), "Home Win").when(fa() > fh(), "Away Win").otherwise("Draw").alias("result_type"),
    )
    return sort_spread(out, _desc("date_utc"), _asc("match_id")) if ordered else out


def recent_matches(m: DataFrame, n: int = 100) -> DataFrame:
    """The latest `n` matches that have a season (a distributed top-k)."""
    return (
        with_known_season(m)
        .select(
            "match_id", "home_team_id", "away_team_id", "fulltime_home", "fulltime_away",
            "halftime_home", "halftime_away", F.col("date_utc").alias("date"), "season",
        )
        .orderBy(_desc("date"), _asc("match_id"))
        .limit(n)
    )


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """Any `n` rows; pass `order_by` for a repeatable choice."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def slice_matches(
    m: DataFrame, start: int = 0, limit: int | None = None, order_by: str = "match_id"
) -> DataFrame:
    """Rows at positions start+1 .. start+limit in `order_by` order (limit None
    or 0: all remaining rows).

    Positions are computed without funnelling rows through one task: the rows
    are range-partitioned and sorted within partitions, numbered inside each
    partition, and shifted by the sizes of the earlier partitions (a table of
    one row per partition, safe to broadcast). The numbered rows are written
    once and read back, so both uses see the same partitions.
    """
    # the per-row tie-breaker lets the range partitioner split a hot key
    order = [F.col(order_by).asc_nulls_last(), F.col("_tie")]
    ranged = (
        m.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
    )
    numbered = materialize(
        ranged.withColumn("_part", F.spark_partition_id()).withColumn(
            "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
        ),
        "numbered_matches",
    )
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"),
    )
    pos = F.col("_offset") + F.col("_local") + 1
    cond = pos > start
    if limit:
        cond = cond & (pos <= start + limit)
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .filter(cond)
        .orderBy("_part", "_local")
        .select(*m.columns)
    )


def referee_card_trends(m: DataFrame) -> DataFrame:
    """Per referee and known season: matches, yellow and red cards per match
    (over matches with both sides' cards recorded) and the change in yellow
    cards per match from the referee's previous season.

    The window runs over aggregated (referee, season) rows, a handful per
    referee, after the partial aggregation has collapsed the matches.
    """
    yellow = F.col("yellow_cards_home") + F.col("yellow_cards_away")
    red = F.col("red_cards_home") + F.col("red_cards_away")
    per_season = (
        with_known_season(m)
        .groupBy("referee_id", "referee", "season")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.avg(yellow).alias("yellow_per_match"),
            F.avg(red).alias("red_per_match"),
        )
    )
    previous = Window.partitionBy("referee_id", "referee").orderBy("season")
    return per_season.withColumn(
        "yellow_change", F.col("yellow_per_match") - F.lag("yellow_per_match").over(previous)
    ).orderBy(_asc("referee_id"), _asc("referee"), _desc("season"))


def match_attendance_trends(m: DataFrame) -> DataFrame:
    """Per competition and known season: matches, matches with a recorded
    crowd and their share, mean and largest attendance."""
    return (
        with_known_season(m)
        .groupBy("competition_code", "season")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count("attendance").alias("matches_with_attendance"),
            F.avg("attendance").alias("avg_attendance"),
            F.max("attendance").alias("max_attendance"),
        )
        .withColumn("attendance_share", F.col("matches_with_attendance") / F.col("matches"))
        .orderBy(_asc("competition_code"), _desc("season"))
    )
