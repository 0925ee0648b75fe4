"""Find test items of a benchmark in training documents, edited copies included.

1. The word n-grams of all items fill a small bit sketch. One pass over the documents cuts out
   the passages around n-grams that may belong to an item; everything else stays where it is.
2. An item and a passage meet if they share any n-gram, however frequent it is: in a large group
   of edited copies, the n-grams that the edits left are the frequent ones.
3. Each meeting is scored by Smith-Waterman alignment over words, so replaced, dropped or
   added words only lower the score.

Defined cases: letters A-Z compare in lower case; a match shares at least one n-gram with its item, so
items shorter than an n-gram match nothing; a
NULL text is empty; documents without an id are searched and reported with a NULL id; repeated rows give
their match once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalline.llm import sketch
from goalline.llm.hashing import MISSING_ID, window_hashes, word_hashes
from goalline.llm.tables import doc_key, read, text_bytes, total_bytes
from goalline.storage import materialize

SEED_WORDS = 3
LEAST_SCORE = 0.5
MATCH, MISMATCH, GAP = 1.0, 0.5, 0.5


def alignment(passage: np.ndarray, item: np.ndarray) -> tuple[float, int]:
    """Best local alignment of two word sequences as a share of the item, and where in the
    passage it ends."""
    steps = np.arange(len(passage) + 1) * GAP
    row, best, end = np.zeros(len(passage) + 1), 0.0, 0
    for word in item:
        reached = np.maximum(row - GAP, 0)
        reached[1:] = np.maximum(reached[1:], row[:-1] + np.where(passage == word, MATCH, -MISMATCH))
        row = np.maximum.accumulate(reached + steps) - steps
        top = int(row.argmax())
        if row[top] > best:
            best, end = float(row[top]), top
    return best / (MATCH * len(item)), end


def _words(texts: DataFrame, key: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [word_hashes(text.as_py().lower()) for text in batch.column("text")]
            grams = [np.unique(window_hashes(w, SEED_WORDS)) for w in words]
            arrays = [pa.array([x.view(np.int64) for x in c], pa.list_(pa.int64())) for c in (words, grams)]
            yield pa.RecordBatch.from_arrays([batch.column(key), *arrays], names=[key, "item_words", "grams"])

    return texts.mapInArrow(run, f"{key} long, item_words array<long>, grams array<long>")


def find_leaks(documents: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Matches of benchmark items in documents: doc_id, item_id, score (share of the item that
    aligns, less edits) and end_word, the number of document words up to the match's end."""
    spark = documents.sparkSession
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long").alias("item"), text_bytes().alias("text")).distinct()
    items = materialize(_words(items, "item"), "items")
    longest = items.agg(F.max(F.size("item_words"))).first()[0] or 0

    def grams(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for text in batch.column("text"):
            yield window_hashes(word_hashes(text.as_py().lower()), SEED_WORDS)

    wanted = spark.sparkContext.broadcast(sketch.build(benchmark.select(text_bytes().alias("text")), grams, total_bytes(benchmark) // 4, least=1))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text")):
                words = word_hashes(text.as_py().lower())
                hashes = window_hashes(words, SEED_WORDS)
                places = np.flatnonzero(wanted.value.may_repeat(hashes))
                for near in np.split(places, np.flatnonzero(np.diff(places) > longest) + 1) if len(places) else ():
                    first = max(0, near[0] - longest)
                    passage = words[first : near[-1] + SEED_WORDS + longest]
                    rows.append((doc, int(first), passage.view(np.int64), np.unique(hashes[near]).view(np.int64)))
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=["doc", "first", "words", "grams"])

    texts = documents.select(doc_key().alias("doc"), text_bytes().alias("text"))
    passages = materialize(texts.mapInArrow(cut, "doc long, first long, words array<long>, grams array<long>"), "passages")
    met = passages.select("doc", "first", F.explode("grams").alias("gram"))
    pairs = met.join(items.select("item", F.explode("grams").alias("gram")), "gram").select("doc", "first", "item").distinct()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, first, item, words, own in zip(*(batch.column(c) for c in ("doc", "first", "item", "words", "item_words"))):
                words, own = words.values.to_numpy(), own.values.to_numpy()
                if np.isin(own, words).mean() >= least_score:
                    score, end = alignment(words, own)
                    if score >= least_score:
                        rows.append((doc.as_py(), item.as_py(), score, first.as_py() + end))
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=["doc", "item", "score", "end_word"])

    scored = (
        pairs.join(passages.select("doc", "first", "words"), ["doc", "first"])
        .join(items.select("item", "item_words"), "item")
        .mapInArrow(align, "doc long, item long, score double, end_word long")
    )
    return (
        scored.groupBy("doc", "item")
        .agg(F.max(F.struct("score", (-F.col("end_word")).alias("early"))).alias("best"))
        .select(
            F.when(F.col("doc") != MISSING_ID, F.col("doc")).alias("doc_id"),
            F.col("item").alias("item_id"),
            F.col("best.score").alias("score"),
            (-F.col("best.early")).alias("end_word"),
        )
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its alignment score."""
    return find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
