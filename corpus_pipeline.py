"""Training corpus pipeline: documents in, token ids out.

STAGES lists the steps in order. Each takes (spark, docs, data_dir), works on everything the
step before kept, and returns a DataFrame that is written as Parquet and read again as the next
one's input. All but the last return the columns of `documents`, whatever they are called.

NULL and empty texts pass all stages unless the quality classifier rejects them; repeated rows of a
document stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalline.llm import decontamination, line_dedup, near_dedup, quality, tokenizer
from goalline.llm.tables import read
from goalline.storage import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    weights = quality.fit(docs, quality.training_rows(read(spark, data_dir, "labels")))
    return quality.score(docs, weights, score_col="_score").where("_score >= 0.5").drop("_score")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that many documents share from all but one of them, and count `n_chars` anew."""
    others = [name for name in docs.columns if name != "text"]
    kept = line_dedup.drop_repeated_lines(docs.select("doc_id", "text", F.struct(*others).alias("_others")))
    columns = {name: F.col("_others")[name] for name in others} | {"text": F.col("kept_text")}
    if "n_chars" in others:
        columns["n_chars"] = F.char_length("kept_text").cast("long")
    return kept.select(*(columns[name].alias(name) for name in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    groups = near_dedup.group_near_duplicates(docs)
    gone = groups.where(~F.col("kept")).select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontamination.find_leaks(docs, read(spark, data_dir, "benchmark")).select(F.col("doc_id").alias("_leaking")).distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["_leaking"]), "left_anti")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each text's token ids, and whether they decode to the text again."""
    ranks = tokenizer.ranks_path()
    decoded = tokenizer.decode(tokenizer.encode(docs, ranks), ranks)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.withColumns({"n_tokens": F.size("token_ids").cast("long"), "round_trip": same}).drop("decoded")


STAGES = [
    ("quality", keep_good_quality),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
