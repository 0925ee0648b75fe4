"""Find license notices in documents, on Spark's built-in functions alone.

Texts and notices are cut into shingles of `SHINGLE_WORDS` words; a shorter notice is one shingle of
all its words, and texts are also cut into shingles of that width. A text
is read in windows that overlap by half, in one size for each length of a notice. MinHash bands
retrieve the notices a window may hold, and the exact share of a notice's shingles in the
window decides.

Only shingles that occur in some notice enter a window's set. Where notices stand close together, the
window of a notice's own length still holds little else, so a short one is found beside long ones.

Defined cases: words are runs of letters and digits in lower case; a NULL or empty text holds
nothing; a NULL id is reported as NULL; repeated rows give their notices once.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from math import ceil, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goalline.llm.tables import read

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
MISSED = 1e-6

NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "either version 3 of the License, or (at your option) any later version",
    ],
    "GPL-2.0": ["either version 2 of the License, or (at your option) any later version"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "All-Rights-Reserved": ["All rights reserved."],
}
"""Standard wordings by license."""


def with_shingles(df: DataFrame, text_col: str, out: str, widths: Iterable[int]) -> DataFrame:
    """`df` with, for every word of the text, a struct of the hashes of the runs of words that start
    there: field `w3` for a width of 3, NULL where the text ends before."""

    def runs(word: Column, i: Column) -> Column:
        following = [word, *[F.get("_words", i + k) for k in range(1, max(widths))]]
        return F.struct(*[F.when(following[w - 1].isNotNull(), F.xxhash64(*following[:w])).alias(f"w{w}") for w in widths])

    words = F.regexp_extract_all(F.lower(text_col), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return df.withColumn("_words", words).withColumn(out, F.transform("_words", runs)).drop("_words")


def notice_table(spark: SparkSession, notices: dict[str, list[str]]) -> list[tuple[str, int, list[int]]]:
    """License, shingle width and shingles of every notice that has words."""
    rows = [(license_id, text) for license_id, texts in notices.items() for text in texts]
    table = []
    for row in with_shingles(spark.createDataFrame(rows, "license_id string, text string"), "text", "runs", range(1, SHINGLE_WORDS + 1)).collect():
        width = min(len(row["runs"]), SHINGLE_WORDS)
        if width:
            table.append((row["license_id"], width, list(dict.fromkeys(run[f"w{width}"] for run in row["runs"][: len(row["runs"]) - width + 1]))))
    return table


def bands_for(containment: float) -> int:
    """Bands that leave a chance of at most MISSED to overlook a notice. A window holds twice as many
    shingles as the notice at most, so their similarity is at least containment / (3 - containment)."""
    return ceil(log(MISSED) / log(1 - containment / (3 - containment)))


def band_keys(shingles: Column, n_bands: int) -> Column:
    """Distinct keys of the bands: the smallest shingle hash under each permutation."""
    least = lambda band: F.array_min(F.transform(shingles, lambda s: F.xxhash64(F.lit(band), s)))
    return F.array_distinct(F.array(*[F.xxhash64(F.lit(band), least(band)) for band in range(n_bands)]))


def find_notices(
    documents: DataFrame, notices: dict[str, list[str]] = NOTICES, containment: float = CONTAINMENT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document and license found: `containment` of the best notice and `first_word`, the
    place of the notice in the text."""
    spark = documents.sparkSession
    table = notice_table(spark, notices)
    known = spark.createDataFrame([(license_id, shingles) for license_id, _, shingles in table], "license_id string, notice_shingles array<long>")
    widths = sorted({width for _, width, _ in table})
    vocabulary = {w: sorted({s for _, width, shingles in table if width == w for s in shingles}) for w in widths}
    kinds = sorted({(width, len(shingles)) for _, width, shingles in table})
    n_bands = bands_for(containment)

    # An outer explode: for the inner one Spark adds a filter that would work out every shingle again.
    hits = (
        with_shingles(documents.select(id_col, text_col), text_col, "_runs", widths)
        .select(id_col, F.xxhash64(text_col).alias("version"), F.posexplode_outer("_runs").alias("place", "run"))
        .where(reduce(Column.__or__, [F.col(f"run.w{w}").isin(vocabulary[w]) for w in widths]))
    )
    window = lambda w, step, back: F.when(
        F.col(f"run.w{w}").isin(vocabulary[w]),
        F.struct(F.lit(w).alias("width"), F.lit(step).alias("step"), (F.floor(F.col("place") / step) - back).alias("number"), F.col(f"run.w{w}").alias("shingle")),
    )
    windows = (
        hits.withColumn("window", F.explode(F.array_compact(F.array(*[window(*kind, back) for kind in kinds for back in (0, 1)]))))
        .groupBy(id_col, "version", "window.width", "window.step", "window.number")
        .agg(F.collect_set(F.struct("place", "window.shingle")).alias("hits"))
        .withColumn("shingles", F.array_distinct("hits.shingle"))
        .withColumn("band", F.explode(band_keys(F.col("shingles"), n_bands)))
    )
    bands = known.withColumn("band", F.explode(band_keys(F.col("notice_shingles"), n_bands)))
    share = F.size(F.array_intersect("notice_shingles", "shingles")) / F.size("notice_shingles")
    places = F.filter("hits", lambda h: F.array_contains("notice_shingles", h["shingle"]))
    return (
        windows.join(F.broadcast(bands), "band")
        .withColumns({"containment": share, "first_word": F.array_min(F.transform(places, lambda h: h["place"]))})
        .where(F.col("containment") >= containment)
        .groupBy(id_col, "license_id")
        .agg(F.max("containment").alias("containment"), F.min("first_word").alias("first_word"))
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses whose notices stand in each document."""
    return find_notices(read(spark, data_dir, "documents"))
