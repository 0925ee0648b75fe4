"""Near-duplicate documents by min-max hashing, confirmed on whole shingle sets.

Two documents are linked when their sets of word shingles overlap by at least
`SIMILARITY` (intersection over union). One document of each linked group is kept.

* Signatures keep both the smallest and the largest shingle hash under every permutation:
  two unbiased estimates for one hash evaluation. A band joins the minima and maxima
  of `BAND_HASHES` permutations; with 30 bands of four values a pair at the threshold
  shares no band with probability 1.2e-7.
* Documents with equal shingle sets are one class; only its smallest id goes on.
* Classes in one bucket are compared with one of them, then, while the bucket still holds
  different components, with the next 16, 256, ... members, those of small components first.
  That finds every link between components without listing all pairs of a group of copies.
* A bitmap of each set holds the parity of its shingles in `PARITY_BITS` cells. Two sets differ
  in at least as many shingles as their bitmaps differ in bits, so pairs whose bitmaps are too
  far apart are left out before their sets are compared; no link is lost.

Defined cases: texts with fewer words than a shingle have one shingle of all their words;
texts without words are linked with nothing; a NULL id sorts before all others; rows that share an
id are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from goalline.llm.components import connected_components
from goalline.llm.hashing import BASE, MISSING_ID, mix, window_hashes, word_hashes
from goalline.llm.tables import doc_key, read, text_bytes
from goalline.storage import materialize

SHINGLE_WORDS = 5
SIMILARITY = 80
"""Percent of the union of two shingle sets that they must share."""
BANDS, BAND_HASHES = 30, 2
PARITY_BITS = 512

FACTORS = mix(np.arange(1, BANDS * BAND_HASHES + 1, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text, letters A-Z in lower case."""
    hashes = word_hashes(text.lower())
    return np.unique(window_hashes(hashes, max(1, min(words, len(hashes)))))


def bands(found: np.ndarray) -> np.ndarray:
    """One hash for each band of minima and maxima."""
    ends = np.empty((len(FACTORS), 2), np.uint64)
    for k, factor in enumerate(FACTORS):
        turned = found * factor
        ends[k] = turned.min(), turned.max()
    ends = mix(ends).reshape(BANDS, -1)
    joined = np.arange(BANDS, dtype=np.uint64)
    for column in ends.T:
        joined = mix(joined * np.uint64(BASE) + column)
    return joined


def parity(mixed: np.ndarray) -> np.ndarray:
    """Whether an odd number of hashes falls into each of `PARITY_BITS` cells, as 64-bit words."""
    counts = np.bincount((mixed % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _signatures(texts: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                found = shingles(text.as_py(), words)
                if len(found):
                    mixed = mix(found)
                    sums = int(found.sum().view(np.int64)), int(mixed.sum().view(np.int64))
                    rows.append((len(found), *sums, parity(mixed), bands(found).view(np.int64)))
                else:
                    rows.append((0, 0, 0, None, None))
            words_of = pa.list_(pa.int64())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), words_of, words_of))]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc"), *columns], names=["doc", "n", "sum1", "sum2", "parity", "bands"])

    return texts.mapInArrow(run, "doc long, n long, sum1 long, sum2 long, parity array<long>, bands array<long>")


def _shingle_sets(texts: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text.as_py(), words).view(np.int64) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(sets, pa.list_(pa.int64()))], names=["doc", "shingles"])

    return texts.mapInArrow(run, "doc long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Pairs (a, b) whose whole shingle sets are similar enough."""
    left = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(left, "a").join(right, "b").where(100 * shared >= similarity * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")
    )


def _linked(members: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Node and component of all that is linked. `members` holds bucket, doc, n, parity and component."""
    components, hubs = None, 1
    order = Window.partitionBy("bucket").orderBy("peers", "doc")
    while True:
        peers = members.groupBy("bucket", "component").agg(F.count("*").alias("peers"))
        first = members.join(peers, ["bucket", "component"]).withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= hubs)
        first = materialize(first.select("bucket", F.col("doc").alias("hub"), F.col("n").alias("n_hub"), F.col("parity").alias("parity_hub"), F.col("component").alias("of_hub")), "near-hubs")
        apart = sum(F.bit_count(F.col("parity")[k].bitwiseXOR(F.col("parity_hub")[k])) for k in range(PARITY_BITS // 64))
        near = (
            (F.col("component") != F.col("of_hub"))
            & (100 * F.least("n", "n_hub") >= similarity * F.greatest("n", "n_hub"))
            & ((100 + similarity) * apart <= (100 - similarity) * (F.col("n") + F.col("n_hub")))
        )
        pairs = members.join(first, "bucket").where(near).select(F.least("doc", "hub").alias("a"), F.greatest("doc", "hub").alias("b")).distinct()
        found = materialize(_confirmed(pairs, sets, similarity), "near-links")
        if components is None or not found.isEmpty():
            known = found if components is None else found.union(components.select("node", "component"))
            components = connected_components(known)
        rest = (
            members.drop("component")
            .join(first.select("bucket", F.col("hub").alias("doc")), ["bucket", "doc"], "left_anti")
            .join(components.withColumnRenamed("node", "doc"), "doc", "left")
            .select("bucket", "doc", "n", "parity", F.coalesce("component", "doc").alias("component"))
        )
        open_ = rest.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        members = materialize(rest.join(open_, "bucket", "left_semi"), "near-members")
        if members.isEmpty():
            return components
        hubs *= 16


def group_near_duplicates(
    documents: DataFrame, words: int = SHINGLE_WORDS, similarity: int = SIMILARITY, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per input row: id, `n_shingles`, `component_id` (smallest id of its group) and `kept`."""
    texts = documents.select(doc_key(id_col).alias("doc"), text_bytes(text_col).alias("text"))
    signed = materialize(_signatures(texts, words), "signatures")
    classes = signed.where("n > 0").groupBy("n", "sum1", "sum2").agg(F.min("doc").alias("class"), F.min_by("parity", "doc").alias("parity"), F.min_by("bands", "doc").alias("bands"))
    buckets = classes.select(F.col("class").alias("doc"), "n", "parity", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("docs")).where("docs > 1")
    members = materialize(buckets.join(shared, "bucket", "left_semi").select("bucket", "doc", "n", "parity", F.col("doc").alias("component")), "near-members")
    sets = materialize(_shingle_sets(texts.join(members.select("doc").distinct(), "doc", "left_semi"), words), "shingles")
    components = _linked(members, sets, similarity)
    groups = (
        signed.where("n > 0")
        .join(classes.select("n", "sum1", "sum2", "class"), ["n", "sum1", "sum2"])
        .join(components.withColumnRenamed("node", "class"), "class", "left")
        .select("doc", "n", F.coalesce("component", "class").alias("component"))
        .union(signed.where("n = 0").select("doc", "n", "doc"))
    )
    real = lambda c: F.when(F.col(c) != MISSING_ID, F.col(c))
    return groups.select(
        real("doc").alias(id_col), F.col("n").alias("n_shingles"), real("component").alias("component_id"), (F.col("doc") == F.col("component")).alias("kept")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document by shared four-word shingles, and the one document kept of each."""
    return group_near_duplicates(read(spark, data_dir, "documents"), words=4)
