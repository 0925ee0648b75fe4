"""Goal events: parse raw records, clean, enrich with matches, and report.

Raw records carry JSON payloads of several shapes (numbered goals from score
expansion, simulator goals with minutes, documented goals with named scorers,
ad hoc objects). `parse_goal_records` maps all of them onto one canonical goal
schema; the reports below read that schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalline.functions.payloads import (
    accept_repeated_members,
    error_type,
    integral,
    is_json_object,
    parse_payload,
    typed_members,
    typed_values,
)
from goalline.functions.text import trim_unicode
from goalline.functions.times import parse_utc_timestamp
from goalline.operators.parallel import fence_column, spread_rows
from goalline.schema import GOAL_COLUMNS, GOAL_FIELDS

# --------------------------------------------------------------------------
# Parsing and classification
# --------------------------------------------------------------------------


def classify_records(records: DataFrame) -> DataFrame:
    """Add `error_type`: 'malformed_json', 'missing_match_id' or NULL (good)."""
    accept_repeated_members(records.sparkSession)
    v = parse_payload(F.col("payload"))
    return spread_rows(records).withColumn("error_type", error_type(F.col("payload"), v))


def parse_goal_records(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Good records as canonical goals, plus seq and arrival_ts (and `keep`).

    Good: one JSON object whose match_id is a number or a non-empty string.
    Members of the wrong JSON type read as NULL; unknown members are ignored.
    The payload is parsed once; member types and values are computed in
    separate projections so that each is evaluated once per record.
    """
    keep = keep if keep is not None else ["seq", "arrival_ts"]
    payload = F.col("payload")
    accept_repeated_members(records.sparkSession)
    parsed = spread_rows(records).select(*keep, payload, parse_payload(payload).alias("_v"))
    v = F.col("_v")
    typed = parsed.select(*keep, payload, v, *typed_members(v))
    kinds = {c[3:]: F.col(c) for c in typed.columns if c.startswith("_t_")}
    values = typed.select(
        *keep, *typed_values(v, kinds), is_json_object(payload, v).alias("_object")
    )
    good = F.col("_object") & (F.col("_num_match_id").isNotNull() | (F.col("_str_match_id") != ""))
    num_id = F.col("_num_match_id")
    with_ints = values.select(
        *keep, *[c for c in values.columns if not c.startswith("_num_") and c not in keep],
        integral(F.col("_num_minute")).alias("minute"),
        integral(F.col("_num_goal_number")).alias("goal_number"),
        integral(F.col("_num_scorer_team_id")).alias("scorer_team_id"),
        integral(num_id, "bigint").alias("match_id"),
        good.alias("_good"),
        F.coalesce(
            F.col("_str_match_id"),
            F.when(num_id == F.floor(num_id), num_id.try_cast("decimal(38,0)").cast("string")),
            F.col("_raw_match_id"),
        ).alias("match_key"),
    )
    numbered = F.col("goal_number").isNotNull()
    is_home, team, opponent = F.col("is_home"), F.col("team"), F.col("opponent")
    key = F.col("match_key")
    event_id = F.coalesce(
        F.col("event_id"),
        F.when(numbered & is_home.isNotNull(),
               F.concat(key, F.when(is_home, F.lit(":H:")).otherwise(F.lit(":A:")), F.col("goal_number").cast("string"))),
        F.when(F.col("minute").isNotNull(), F.concat(key, F.lit(":m"), F.col("minute").cast("string"))),
    )
    goals = with_ints.select(
        *keep,
        F.col("_good"),
        fence_column().alias("_fence"),
        event_id.alias("event_id"),
        "match_id",
        parse_utc_timestamp(F.col("timestamp")).alias("event_ts"),
        "minute",
        F.coalesce(F.col("league"), F.col("competition")).alias("league"),
        "season",
        F.when(numbered, F.when(is_home, team).when(~is_home, opponent)).otherwise(F.col("home_team")).alias("home_team"),
        F.when(numbered, F.when(is_home, opponent).when(~is_home, team)).otherwise(F.col("away_team")).alias("away_team"),
        "scorer_team_id",
        F.when(numbered, team).otherwise(F.col("scorer_team")).alias("scorer_team"),
        "is_home",
        "scorer",
        "goal_type",
        "match_key",
    )
    # the fence keeps this and later filters on goal columns above the parsing
    return goals.filter(F.col("_good") & (F.col("_fence") >= 0)).select(*GOAL_COLUMNS, *keep)


# --------------------------------------------------------------------------
# Cleaning
# --------------------------------------------------------------------------

_TEXT_GOAL_COLUMNS = [n for n, t in GOAL_FIELDS if t == "string"]


def trim_goal_text(goals: DataFrame) -> DataFrame:
    """Trim Unicode white space at both ends of every text column."""
    return goals.withColumns({c: trim_unicode(F.col(c)) for c in _TEXT_GOAL_COLUMNS})


def earliest_per_event(goals: DataFrame) -> DataFrame:
    """One row per event_id: the earliest event_ts, then the smallest remaining
    columns in table order with NULLs last.

    A single min over a struct whose fields are (is-null flag, value) pairs
    gives that total order, so exact duplicates and re-sends collapse in the
    map-side partial aggregation and a hot event id never gathers its rows in
    one task.
    """
    rest = [c for c in GOAL_COLUMNS if c not in ("event_id", "event_ts")]
    parts = [F.col("event_ts")]
    for c in rest:
        parts += [F.col(c).isNull().alias(f"_n_{c}"), F.col(c).alias(c)]
    best = goals.groupBy("event_id").agg(F.min(F.struct(*parts)).alias("_b"))
    return best.select(
        "event_id",
        *[F.col("_b")[c].alias(c) for c in ["event_ts"] + rest],
    ).select(*GOAL_COLUMNS)


def drop_unkeyed(goals: DataFrame) -> DataFrame:
    """Drop goals without a match key (NULL or empty) or without a time."""
    return goals.filter(
        F.col("match_key").isNotNull() & (F.col("match_key") != "") & F.col("event_ts").isNotNull()
    )


def clean_goals(goals: DataFrame) -> DataFrame:
    """Trim text, drop goals without match key or time, one row per event id.

    Idempotent: cleaning a cleaned table changes nothing.
    """
    return earliest_per_event(drop_unkeyed(trim_goal_text(goals.select(*GOAL_COLUMNS))))


# --------------------------------------------------------------------------
# Enrichment with the match table
# --------------------------------------------------------------------------

ENRICH_COLUMNS = [
    ("competition_code", "competition_code"),
    ("competition_name", "competition_name"),
    ("season", "match_season"),
    ("date_utc", "kickoff_utc"),
    ("fulltime_home", "final_home"),
    ("fulltime_away", "final_away"),
]


def _agreed(c: str) -> Column:
    """The value every row of the group shares, else NULL (NULL disagrees)."""
    return F.when(
        (F.count(F.col(c)) == F.count(F.lit(1))) & (F.min(c) == F.max(c)), F.min(c)
    )


def match_lookup(m: DataFrame) -> DataFrame:
    """One row per join key with the fields all qualifying match rows agree on.

    Keys: '#<match_id>' for numeric ids, and '=match_<kick-off date>_<home>_<away>'
    for goals that name their match in text. Both key kinds share one column so
    goals join the match table in a single shuffle join.
    """
    by_id = F.concat(F.lit("#"), F.col("match_id").cast("string"))
    by_text = F.concat(
        F.lit("=match_"), F.date_format("date_utc", "yyyy-MM-dd"), F.lit("_"),
        F.col("home_team"), F.lit("_"), F.col("away_team"),
    )
    keyed = m.select(
        F.inline(
            F.array(
                F.struct(by_id.alias("_key"), *[F.col(c) for c, _ in ENRICH_COLUMNS]),
                F.struct(by_text.alias("_key"), *[F.col(c) for c, _ in ENRICH_COLUMNS]),
            )
        )
    ).filter(F.col("_key").isNotNull())
    return keyed.groupBy("_key").agg(
        F.lit(True).alias("matched"), *[_agreed(c).alias(alias) for c, alias in ENRICH_COLUMNS]
    )


def goal_join_key(goals: DataFrame) -> Column:
    return F.when(
        F.col("match_id").isNotNull(), F.concat(F.lit("#"), F.col("match_id").cast("string"))
    ).otherwise(F.concat(F.lit("="), F.col("match_key")))


def enrich_goals(goals: DataFrame, m: DataFrame) -> DataFrame:
    """Each goal with competition, season, kick-off and final score; unmatched
    goals stay with matched = false.

    The lookup side has one row per key, so the left join never multiplies
    goals; adaptive execution splits a hot goal key across tasks.
    """
    return enrich_goals_with_lookup(goals, match_lookup(m))


def enrich_goals_with_lookup(goals: DataFrame, lookup: DataFrame) -> DataFrame:
    """enrich_goals against a prepared match lookup (see match_lookup)."""
    keyed = goals.withColumn("_key", goal_join_key(goals))
    joined = keyed.join(lookup, "_key", "left")
    return joined.select(
        *GOAL_COLUMNS,
        F.coalesce(F.col("matched"), F.lit(False)).alias("matched"),
        *[alias for _, alias in ENRICH_COLUMNS],
    )


def enriched_goals_by_competition(enriched: DataFrame) -> DataFrame:
    """Goals, matched goals and distinct matches per competition and season."""
    return enriched.groupBy("competition_code", "match_season").agg(
        F.count(F.lit(1)).alias("goals"),
        F.count_if("matched").alias("matched_goals"),
        F.countDistinct("match_key").alias("matches"),
    )


def goal_score_reconciliation(clean: DataFrame, m: DataFrame) -> DataFrame:
    """Per match id: goals by side against the stored final score, with a verdict
    of 'ok', 'mismatch', 'score_unknown' or 'match_missing'."""
    goals = (
        clean.filter(F.col("match_id").isNotNull())
        .groupBy("match_id")
        .agg(
            F.count_if(F.col("is_home")).alias("goal_home"),
            F.count_if(~F.col("is_home")).alias("goal_away"),
            F.count(F.lit(1)).alias("goal_total"),
        )
    )
    both = F.struct("fulltime_home", "fulltime_away")
    agreed = F.when(F.min(both).eqNullSafe(F.max(both)), F.min(both))
    scores = m.filter(F.col("match_id").isNotNull()).groupBy("match_id").agg(agreed.alias("score")).select(
        "match_id", F.col("score.fulltime_home").alias("score_home"), F.col("score.fulltime_away").alias("score_away")
    )
    j = goals.join(scores.withColumn("_found", F.lit(True)), "match_id", "left")
    verdict = (
        F.when(F.col("_found").isNull(), "match_missing")
        .when(F.col("score_home").isNull() | F.col("score_away").isNull(), "score_unknown")
        .when(
            (F.col("goal_home") == F.col("score_home"))
            & (F.col("goal_away") == F.col("score_away"))
            & (F.col("goal_total") == F.col("goal_home") + F.col("goal_away")),
            "ok",
        )
        .otherwise("mismatch")
    )
    return j.select(
        "match_id", "goal_home", "goal_away", "goal_total",
        F.col("score_home").cast("int"), F.col("score_away").cast("int"), verdict.alias("verdict"),
    )


# --------------------------------------------------------------------------
# Goal reports (dashboard views)
# --------------------------------------------------------------------------


def filter_leagues(goals: DataFrame, leagues: list[str]) -> DataFrame:
    """Goals whose league equals one of `leagues` exactly; [] gives no rows."""
    if not leagues:
        return goals.filter(F.lit(False))
    return goals.filter(F.col("league").isin(list(leagues)))


def live_goals(goals: DataFrame, n: int = 100) -> DataFrame:
    """The latest `n` goals by goal time, ties by event id (distributed top-k)."""
    return goals.orderBy(F.col("event_ts").desc_nulls_last(), F.col("event_id").asc_nulls_last()).limit(n)


def goals_by_league(goals: DataFrame) -> DataFrame:
    """Goals, matches with a goal and mean minute per league value as given."""
    return goals.groupBy("league").agg(
        F.count(F.lit(1)).alias("goals"),
        F.countDistinct("match_key").alias("matches_with_goal"),
        F.avg("minute").alias("avg_minute"),
    )


def top_scorers(goals: DataFrame, n: int = 10) -> DataFrame:
    """The `n` players with most goals, ties by name (byte order)."""
    return (
        goals.filter(F.col("scorer").isNotNull())
        .groupBy("scorer")
        .agg(F.count(F.lit(1)).alias("goals"))
        .orderBy(F.col("goals").desc(), F.col("scorer").asc())
        .limit(n)
    )


def goals_by_minute(goals: DataFrame, width: int = 1) -> DataFrame:
    """Goal counts per bucket of `width` minutes; NULL minutes form one bucket."""
    bucket = F.floor((F.col("minute") - 1) / F.lit(width)).cast("int")
    return (
        goals.groupBy(bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("goals"))
        .select(
            "bucket",
            (F.col("bucket") * width + 1).cast("int").alias("minute_from"),
            ((F.col("bucket") + 1) * width).cast("int").alias("minute_to"),
            "goals",
        )
    )


def goal_match_summary(goals: DataFrame) -> DataFrame:
    """Per match key: goals by side, total, first and last minute."""
    return goals.groupBy("match_key").agg(
        F.count_if(F.col("is_home")).alias("home_goals"),
        F.count_if(~F.col("is_home")).alias("away_goals"),
        F.count(F.lit(1)).alias("total_goals"),
        F.min("minute").alias("first_minute"),
        F.max("minute").alias("last_minute"),
    )


def team_goal_comparison(goals: DataFrame) -> DataFrame:
    """Per team name: goals scored and conceded in the events, and difference."""
    home = F.col("is_home")
    scorer = F.when(home, F.col("home_team")).otherwise(F.col("away_team"))
    other = F.when(home, F.col("away_team")).otherwise(F.col("home_team"))
    credits = goals.filter(home.isNotNull()).select(
        F.inline(
            F.array(
                F.struct(scorer.alias("team"), F.lit(1).alias("s"), F.lit(0).alias("c")),
                F.struct(other.alias("team"), F.lit(0).alias("s"), F.lit(1).alias("c")),
            )
        )
    ).filter(F.col("team").isNotNull())
    return credits.groupBy("team").agg(
        F.sum("s").cast("bigint").alias("goals_scored"),
        F.sum("c").cast("bigint").alias("goals_conceded"),
    ).withColumn("goal_difference", F.col("goals_scored") - F.col("goals_conceded"))


def league_trends(goals: DataFrame) -> DataFrame:
    """Goals, matches and goals per match by league and calendar month."""
    return (
        goals.groupBy("league", F.trunc(F.to_date("event_ts"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("goals"), F.countDistinct("match_key").alias("matches"))
        .withColumn("goals_per_match", F.try_divide(F.col("goals").cast("double"), F.col("matches").cast("double")))
    )


def approx_distinct_scorers(goals: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct scorers per league (HyperLogLog++, relative error rsd).

    The sketch is fixed-size per group, so the cost does not grow with the
    number of distinct names.
    """
    return goals.groupBy("league").agg(
        F.approx_count_distinct("scorer", rsd).cast("double").alias("approx_scorers")
    )


def approx_goal_minute_quantiles(goals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate minute quartiles and 90th percentile per league; each value
    is a minute present in the league, with rank error at most n / accuracy."""
    q = F.percentile_approx("minute", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (
        goals.filter(F.col("minute").isNotNull())
        .groupBy("league")
        .agg(q.alias("_q"))
        .select("league", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])])
    )


def goal_timing_by_league(goals: DataFrame, period: int = 15) -> DataFrame:
    """Per league: goals in each `period`-minute slice of the match (1-15,
    16-30, ...; stoppage minutes past 90 form their own slice) and their share
    of the league's goals with a known minute."""
    slice_start = F.when(F.col("minute") > 90, F.lit(91)).otherwise(
        F.floor((F.col("minute") - 1) / F.lit(period)) * period + 1
    ).cast("int")
    slice_end = F.when(F.col("minute") > 90, F.lit(None).cast("int")).otherwise(slice_start + period - 1)
    counts = (
        goals.filter(F.col("minute").isNotNull())
        .groupBy("league", slice_start.alias("minute_from"), slice_end.alias("minute_to"))
        .agg(F.count(F.lit(1)).alias("goals"))
    )
    total = F.sum("goals").over(Window.partitionBy("league"))
    return counts.withColumn("share", F.col("goals") / total)
