"""Quality classifier: logistic regression over hashed word n-grams.

The model is fitted with follow-the-regularised-leader updates on a bounded sample of
the labelled rows, in a few shards whose weights are averaged, so neither the
driver nor a task sees more than the sample. Every whole text is then scored as a
sparse dot product of its n-gram vector (unit length) with the weights.

Tokens are runs of letters and digits, and runs of other visible characters, so the
separators and symbols of junk text are words of their own. Shouted words keep their case.

Defined cases: a NULL or empty text has no n-grams and gets the score of the intercept;
labels given several times for one document count once, contradictory ones not at all; a
NULL document id is scored and never trained on; without usable labels the score is 0.5.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goalline.llm.tables import read, text_bytes

BITS = 18
MAX_TRAINING_ROWS = 16_000
"""Labelled documents the model is fitted on; the rows with the smallest id hash are taken."""
SHARDS = 4
EPOCHS = 2
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1
"""Step size, its smoothing, and the two penalties of the updates."""

TOKENS = re.compile(r"[^\W_]+|[^\w\s]+|_+")
MAX_WORDS = 400_000
MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
DITTO = np.uint64(0x2545F4914F6CDD1D)
"""Bigram of a word and itself, whatever the word, so that stuttering texts look alike."""


class Words(dict):
    """Hash by word; emptied when full, which never changes a hash."""

    def __missing__(self, word: str) -> int:
        if len(self) >= MAX_WORDS:
            self.clear()
        data = word.encode("utf-8", "surrogateescape")
        value = self[word] = (zlib.crc32(data) << 32) | zlib.crc32(data[::-1] + b"#")
        return value


def features(text: bytes, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashed uni- and bigrams of a text with their counts, scaled to unit length.
    Feature 0 is the intercept."""
    found = TOKENS.findall(text.decode("utf-8", "surrogateescape"))
    one = np.fromiter(map(words.__getitem__, found), np.uint64, len(found))
    two = np.where(one[1:] == one[:-1], DITTO, one[:-1] * MIXERS[1] + one[1:] * MIXERS[2])
    grams = np.concatenate((one * MIXERS[0], two * MIXERS[0])) >> np.uint64(64 - BITS)
    index, counts = np.unique(grams | np.uint64(1), return_counts=True)
    values = counts / np.sqrt(np.dot(counts, counts) or 1)
    return np.append(index, np.uint64(0)).astype(np.int64), np.append(values, 1.0)


@dataclass
class Learner:
    """Follow the regularised leader: weights are derived from the summed gradients."""

    sums: np.ndarray
    squares: np.ndarray

    def weights(self, index: np.ndarray) -> np.ndarray:
        sums = self.sums[index]
        rate = (BETA + np.sqrt(self.squares[index])) / ALPHA + L2
        return np.where(np.abs(sums) > L1, (np.sign(sums) * L1 - sums) / rate, 0.0)

    def update(self, index: np.ndarray, values: np.ndarray, label: float) -> None:
        weights = self.weights(index)
        gradient = (probability(weights @ values) - label) * values
        squared = gradient * gradient
        before = self.squares[index]
        self.sums[index] += gradient - (np.sqrt(before + squared) - np.sqrt(before)) / ALPHA * weights
        self.squares[index] = before + squared


def probability(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -40, 40))))


def fit(documents: DataFrame, labels: DataFrame, label_col: str = "quality", max_rows: int = MAX_TRAINING_ROWS) -> np.ndarray:
    """Weights of the averaged model. `labels` holds doc_id and a 0/1 label."""
    sample = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label_col).alias("label"), F.max(label_col).alias("other"))
        .where("label = other")
        .select("doc_id", "label", F.xxhash64("doc_id").alias("turn"))
        .orderBy("turn", "doc_id")
        .limit(max_rows)
    )

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words()
        rows = [(*features(text, words), label) for batch in batches for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist())]
        if rows:
            model = Learner(np.zeros(1 << BITS), np.zeros(1 << BITS))
            for _ in range(EPOCHS):
                for index, values, label in rows:
                    model.update(index, values, label)
            weights = model.weights(np.arange(1 << BITS))
            used = np.flatnonzero(weights)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(used, -1)), pa.array(np.append(weights[used], 1.0))], names=["feature", "weight"]
            )

    parts = (
        documents.select("doc_id", text_bytes().alias("text"))
        .join(F.broadcast(sample), "doc_id")
        .repartition(SHARDS, "doc_id")
        .sortWithinPartitions("turn", "doc_id")
        .select("text", "label")
        .mapInArrow(train, "feature long, weight double")
    )
    summed = parts.groupBy("feature").agg(F.sum("weight").alias("weight")).toPandas().set_index("feature")["weight"]
    weights = np.zeros(1 << BITS)
    models = summed.pop(-1) if -1 in summed.index else 1.0
    weights[summed.index.to_numpy(np.int64)] = summed.to_numpy() / models
    return weights


def score(documents: DataFrame, weights: np.ndarray, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """`documents` with the probability that each text is of good quality."""
    model = documents.sparkSession.sparkContext.broadcast(weights)

    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = Words()
        for texts in batches:
            found = (features(text, words) for text in texts)
            yield pd.Series([probability(model.value[index] @ values) for index, values in found], dtype="float64")

    return documents.withColumn(score_col, F.pandas_udf(scored, "double")(text_bytes(text_col)))


def training_rows(labels: DataFrame) -> DataFrame:
    return labels.where(~held_out())


def held_out(id_col: str = "doc_id") -> Column:
    """A third of all ids never serves for training, so accuracy can be measured on it."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from labels of two thirds of the ids."""
    documents = read(spark, data_dir, "documents")
    weights = fit(documents, training_rows(read(spark, data_dir, "labels")))
    return score(documents.select("doc_id", "text"), weights).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
