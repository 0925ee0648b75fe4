"""Shared match measures: scores, result counters and per-side records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def fh() -> Column:
    return F.col("fulltime_home")


def fa() -> Column:
    return F.col("fulltime_away")


def count_when(condition: Column) -> Column:
    """SUM(CASE WHEN cond THEN 1 ELSE 0 END): NULL conditions count as 0, and
    the sum is NULL over no rows (unlike count_if)."""
    return F.sum(F.when(condition, F.lit(1)).otherwise(F.lit(0)))


def home_wins() -> Column:
    return count_when(fh() > fa())


def draws() -> Column:
    return count_when(fh() == fa())


def away_wins() -> Column:
    return count_when(fh() < fa())


def total_score() -> Column:
    """fulltime_home + fulltime_away, NULL when either is NULL."""
    return fh() + fa()


def side_records(m: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Two rows per match, one per side, from a single scan.

    Columns: team_id, team_name, goals_for, goals_against, points (stored),
    is_home, plus any `extra` match columns. `inline` of a two-element array
    replaces a UNION ALL of two scans of the same table.
    """
    extra = extra or []

    def side(tid: str, tname: str, gf: Column, ga: Column, pts: str, home: bool) -> Column:
        return F.struct(
            F.col(tid).alias("team_id"),
            F.col(tname).alias("team_name"),
            gf.alias("goals_for"),
            ga.alias("goals_against"),
            F.col(pts).alias("points"),
            F.lit(home).alias("is_home"),
            *[F.col(c).alias(c) for c in extra],
        )

    return m.select(
        F.inline(
            F.array(
                side("home_team_id", "home_team", fh(), fa(), "home_points", True),
                side("away_team_id", "away_team", fa(), fh(), "away_points", False),
            )
        )
    )
