"""Remove passages that an earlier document already holds, judged by word windows.

A window is `WINDOW` consecutive words of one document. A word goes when it is
covered by a window whose word sequence also starts in a document with a
smaller id. Two passes decide which windows those are:

1. A count-min sketch over every document's distinct windows. Its estimates are
   never too low, so each window it calls single really is.
2. The windows estimated as repeated, and only those, are grouped exactly to
   find the smallest document id of each.

Both groupings combine before the shuffle, so a passage shared by a third of the
corpus costs one row per document and window and never gathers in one task.

Defined cases: a NULL text has no words; a NULL document id sorts before all
others; rows that share an id count as one document and keep what they share;
texts shorter than a window lose nothing; words are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalline.llm import sketch
from goalline.llm.hashing import window_hashes, word_hashes
from goalline.llm.tables import doc_key, read, text_bytes, total_bytes

WINDOW = 13


def covered(starts: np.ndarray, size: int) -> np.ndarray:
    """For flags of `len(starts)` window starts: which of the words they cover."""
    edges = np.zeros(len(starts) + size, np.int32)
    edges[: len(starts)] += starts
    edges[size:] -= starts
    return np.cumsum(edges)[:-1] > 0


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per input row: id, `n_words`, `n_removed` and `kept_text`, the words that stay
    joined by single spaces."""
    spark = documents.sparkSession
    docs = documents.select(F.col(id_col).alias("doc_id"), doc_key(id_col).alias("doc"), text_bytes(text_col).alias("text"))
    texts = docs.select("doc", "text")

    def distinct_windows(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for text in batch.column(1):
            yield np.unique(window_hashes(word_hashes(text.as_py()), window))

    filled = sketch.build(texts, distinct_windows, total_bytes(documents, text_col) // 6)
    repeated = spark.sparkContext.broadcast(filled)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column(0).to_numpy(), []
            for hashes in distinct_windows(batch):
                found.append(hashes[repeated.value.may_repeat(hashes)])
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids, [len(x) for x in found])), pa.array(np.concatenate(found).view(np.int64))], names=["doc", "window"]
                )

    windows = texts.mapInArrow(suspects, "doc long, window long")
    first = windows.groupBy("window").agg(F.min("doc").alias("first"))
    later = (
        windows.join(first, "window").where("doc > first").groupBy("doc").agg(F.collect_set("window").alias("windows"))
    )

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, gone in zip(batch.column("text"), batch.column("windows")):
                words = text.as_py().split()
                keep = words
                if gone.is_valid:
                    hashes = window_hashes(word_hashes(text.as_py()), window)
                    if len(hashes):
                        out = covered(np.isin(hashes, gone.values.to_numpy().view(np.uint64)), window)
                        keep = [words[i] for i in np.flatnonzero(~out)]
                rows.append((len(words), len(words) - len(keep), b" ".join(keep)))
            n, removed, kept = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (
        docs.join(later, "doc", "left")
        .select("doc_id", "text", "windows")
        .mapInArrow(strip, f"doc_id {id_type}, n_words long, n_removed long, kept binary")
        .select(F.col("doc_id").alias(id_col), "n_words", "n_removed", F.col("kept").cast("string").alias("kept_text"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document and how many an earlier document already holds."""
    kept = remove_repeated_passages(read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
