"""Merging match deliveries into one row per match.

Every column takes its latest known value: deliveries rank by file name, newest first, the table
so far comes last, and rows within one delivery rank by their values. A missing value never erases
a known one. As the merged row stands for all it was made from, applying deliveries one by one or
all at once gives the same table, and applying them again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from goalline.operators.cleaning import cast_columns, drop_missing_keys
from goalline.schema import MATCH_COLUMNS, MATCH_FIELDS

VALUES = [name for name in MATCH_COLUMNS if name != "match_id"]


def empty_text_as_null(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    texts = [name for name, kind in df.dtypes if kind == "string" and name not in keep]
    return df.withColumns({name: F.nullif(F.col(name), F.lit("")) for name in texts})


def merge_matches(current: DataFrame, feed: DataFrame) -> DataFrame:
    """`current` brought up to date with the raw rows of `feed`, whose `src_file` names their delivery.
    Adds `change`: 'added', 'changed' or NULL for a match that stays as it was.

    Copies combine before any match gathers in one task; what remains there is its differing versions.
    """
    files = feed.withColumn("_delivery", F.coalesce("src_file", F.lit("")))
    delivered = drop_missing_keys(cast_columns(empty_text_as_null(files, keep=("_delivery",)), [*MATCH_FIELDS, ("_delivery", "string")]))
    rows = empty_text_as_null(current.select(*MATCH_COLUMNS)).withColumn("_delivery", F.lit(None).cast("string")).unionByName(delivered).distinct()
    order = Window.partitionBy("match_id").orderBy(F.col("_delivery").desc_nulls_last(), *(F.col(c).asc_nulls_last() for c in VALUES))
    ranked = rows.where("match_id is not null").withColumn("_rank", F.row_number().over(order))
    old = F.col("_delivery").isNull()
    best = lambda name, known: F.min_by(name, F.when(known & F.col(name).isNotNull(), F.col("_rank")))
    merged = ranked.groupBy("match_id").agg(
        F.count_if(old).alias("_versions"),
        *(best(name, F.lit(True)).alias(name) for name in VALUES),
        *(best(name, old).alias(f"_old_{name}") for name in VALUES),
    )
    same = F.struct(*VALUES).eqNullSafe(F.struct(*(F.col(f"_old_{name}").alias(name) for name in VALUES)))
    change = F.when(F.col("_versions") == 0, "added").when(~same, "changed")
    return merged.select(*MATCH_COLUMNS, change.alias("change"))
