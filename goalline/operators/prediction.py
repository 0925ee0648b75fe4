"""Match outcome probabilities (home win, draw, away win) from earlier seasons.

Features use only facts known before kick-off: each team's record over all
seasons before the match's season (games, points, goals for and against per
game, across competitions), so training rows carry no information from their
own season. A multinomial logistic regression (Spark ML) is fitted on the
training seasons. Its probabilities are blended with the training class
frequencies using a weight chosen on the last training season held out, so
a weak signal falls back towards the base rates instead of overfitting.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalline.operators.measures import fa, fh
from goalline.storage import cut_lineage

LABELS = ["p_home", "p_draw", "p_away"]
BLEND_WEIGHTS = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
CERTAINTY = 2.0  # standard errors by which a blend must win on the held-out season
_STATS = ["games", "ppg", "gfpg", "gapg", "known"]


def _label() -> Column:
    return F.when(fh() > fa(), 0).when(fh() == fa(), 1).otherwise(2).cast("double")


def _season_start() -> Column:
    return F.substring("season", 1, 4).try_cast("int")


def team_form(played: DataFrame) -> DataFrame:
    """Per (team, season): record over all earlier seasons (cumulative)."""
    sides = played.select(
        F.col("season"), _season_start().alias("start"),
        F.inline(F.array(
            F.struct(F.col("home_team_id").alias("team_id"), fh().alias("gf"), fa().alias("ga")),
            F.struct(F.col("away_team_id").alias("team_id"), fa().alias("gf"), fh().alias("ga")),
        )),
    ).filter(F.col("team_id").isNotNull() & F.col("start").isNotNull())
    pts = F.when(F.col("gf") > F.col("ga"), 3).when(F.col("gf") == F.col("ga"), 1).otherwise(0)
    per_season = sides.groupBy("team_id", "start").agg(
        F.count(F.lit(1)).alias("n"), F.sum(pts).alias("p"), F.sum("gf").alias("f"), F.sum("ga").alias("a")
    )
    before = Window.partitionBy("team_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    cum = per_season.select(
        "team_id", "start",
        *[F.sum(c).over(before).alias(f"c{c}") for c in ["n", "p", "f", "a"]],
    )
    return cum.select(
        "team_id", "start",
        F.coalesce(F.col("cn"), F.lit(0)).cast("double").alias("games"),
        F.try_divide(F.col("cp"), F.col("cn")).cast("double").alias("ppg"),
        F.try_divide(F.col("cf"), F.col("cn")).cast("double").alias("gfpg"),
        F.try_divide(F.col("ca"), F.col("cn")).cast("double").alias("gapg"),
        (F.coalesce(F.col("cn"), F.lit(0)) > 0).cast("double").alias("known"),
    )


def _with_features(rows: DataFrame, form: DataFrame) -> DataFrame:
    """Join both teams' form for the match's season; teams without history get
    neutral values (league-typical 1.35 points and 1.3 goals per game)."""
    neutral = {"ppg": 1.35, "gfpg": 1.3, "gapg": 1.3}
    out = rows.withColumn("start", _season_start())
    for side, col in [("h", "home_team_id"), ("a", "away_team_id")]:
        f = form.select(
            F.col("team_id").alias(col), "start", *[F.col(c).alias(f"{side}_{c}") for c in _STATS]
        )
        out = out.join(f, [col, "start"], "left")
        out = out.withColumns({
            f"{side}_{c}": F.coalesce(F.col(f"{side}_{c}"), F.lit(neutral.get(c, 0.0))) for c in _STATS
        })
    out = out.withColumn("d_ppg", F.col("h_ppg") - F.col("a_ppg")).withColumn(
        "d_gd", (F.col("h_gfpg") - F.col("h_gapg")) - (F.col("a_gfpg") - F.col("a_gapg"))
    )
    return out


FEATURES = [f"{s}_{c}" for s in ("h", "a") for c in _STATS] + ["d_ppg", "d_gd"]


def _fit(train: DataFrame):
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(train)
    lr = LogisticRegression(family="multinomial", regParam=0.01, elasticNetParam=0.0, maxIter=100)
    return lr.fit(assembled)


def _predict(model, rows: DataFrame) -> DataFrame:
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    p = vector_to_array(F.col("probability"))
    return model.transform(assembled).withColumns({name: p[i] for i, name in enumerate(LABELS)})


def _base_rates(train: DataFrame) -> list[float]:
    row = train.agg(*[F.avg((F.col("label") == i).cast("double")).alias(n) for i, n in enumerate(LABELS)]).first()
    return [row[n] if row[n] is not None else 1 / len(LABELS) for n in LABELS]


def _blend(df: DataFrame, w: float, base: list[float]) -> DataFrame:
    return df.withColumns({n: F.lit(w) * F.col(n) + F.lit(1 - w) * F.lit(base[i]) for i, n in enumerate(LABELS)})


def _blended_loss(w: float, base: list[float]) -> Column:
    """Log loss of a match under the blend with weight `w`."""
    probs = [F.lit(w) * F.col(n) + F.lit(1 - w) * F.lit(base[i]) for i, n in enumerate(LABELS)]
    p = F.when(F.col("label") == 0, probs[0]).when(F.col("label") == 1, probs[1]).otherwise(probs[2])
    return -F.log(F.greatest(p, F.lit(1e-15)))


def outcome_prediction(m: DataFrame, target_season: str) -> DataFrame:
    """One row per match id of `target_season` with both scores known:
    p_home, p_draw, p_away (each in [0, 1], summing to 1)."""
    played = m.filter(fh().isNotNull() & fa().isNotNull()).withColumn("label", _label())
    # one row per team and season, reused by every fit and scoring pass
    form = cut_lineage(team_form(played))
    history = played.filter(F.col("season") < target_season)
    seasons = [r[0] for r in history.select("season").distinct().orderBy(F.col("season").desc()).limit(1).collect()]
    weight = 0.0
    if seasons:
        held_out = seasons[0]
        fit_part = _with_features(history.filter(F.col("season") < held_out), form)
        check = _with_features(history.filter(F.col("season") == held_out), form)
        if fit_part.limit(1).count() and check.limit(1).count():
            scored = _predict(_fit(fit_part), check).select("label", *LABELS).cache()
            base = _base_rates(fit_part)
            # the model must beat the class frequencies by more than chance explains
            gains = [_blended_loss(0.0, base) - _blended_loss(w, base) for w in BLEND_WEIGHTS]
            sure = [F.avg(g) - CERTAINTY * F.stddev_samp(g) / F.sqrt(F.count(g)) for g in gains]
            row = scored.agg(*[s.alias(f"w{i}") for i, s in enumerate(sure)]).first()
            best = max(range(len(BLEND_WEIGHTS)), key=lambda i: row[i] or 0.0)
            weight = BLEND_WEIGHTS[best] if (row[best] or 0.0) > 0 else 0.0
            scored.unpersist()
    train = _with_features(history, form)
    target = played.filter(F.col("season") == target_season)
    first = target.groupBy("match_id").agg(
        F.min(F.struct("home_team_id", "away_team_id", "season")).alias("_r")
    ).select("match_id", "_r.*")
    base = _base_rates(train)
    if not weight:
        total = sum(base)
        return first.select("match_id", *[F.lit(p / total).alias(n) for n, p in zip(LABELS, base)])
    model = _fit(train)
    out = _blend(_predict(model, _with_features(first, form)), weight, base)
    total = F.col("p_home") + F.col("p_draw") + F.col("p_away")
    return out.select("match_id", *[(F.col(n) / total).alias(n) for n in LABELS])
