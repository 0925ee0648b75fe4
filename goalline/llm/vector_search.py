"""Exact top-k search by inner product over all vectors.

Vectors are quantised to integers and packed into blocks; each block holds postings, the
rows and weights of every dimension. A query visits the dimensions it uses one after another
and adds their weighted postings to a dense array of scores. The best of each block are
selected there and merged by query. Both sides are blocks of bounded size, so neither the
stored query set nor the table has to fit anywhere.

Defined cases: a vector that is NULL or holds NULL or non-finite components takes no part, nor
does one without an id; of rows that share an id the smallest vector counts; missing trailing
components are zero; equal scores rank by id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from goalline.llm.tables import read
from goalline.storage import materialize

SCALE = 1024
BLOCK_ROWS = 8192
QUERY_ROWS = 512


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return (
        vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
        .groupBy(F.col(id_col).cast("long").alias("id"))
        .agg(F.min(vector_col).alias("vector"))
    )


def _pack(vectors: DataFrame, rows: int) -> DataFrame:
    """Blocks of up to `rows` vectors: ids, and a matrix of quantised components."""

    def block(ids: list, lists: list) -> pa.RecordBatch:
        matrix = np.zeros((len(lists), max(1, *map(len, lists))), np.int64)
        for row, values in zip(matrix, lists):
            row[: len(values)] = np.floor(SCALE * values.astype(np.float64))
        return pa.RecordBatch.from_arrays(
            [pa.array([np.array(ids, np.int64).tobytes()], pa.binary()), pa.array([matrix.tobytes()], pa.binary())], names=["ids", "matrix"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lists = [], []
        for batch in batches:
            for key, vector in zip(batch.column("id").to_pylist(), batch.column("vector")):
                ids.append(key)
                lists.append(vector.values.to_numpy(zero_copy_only=False))
                if len(ids) == rows:
                    yield block(ids, lists)
                    ids, lists = [], []
        if ids:
            yield block(ids, lists)

    return vectors.mapInArrow(run, "ids binary, matrix binary")


def postings(matrix: np.ndarray) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """For each dimension the rows with a weight, and the weights."""
    found = []
    for column in matrix.T:
        rows = np.flatnonzero(column)
        found.append((slice(None) if len(rows) == len(column) else rows, np.ascontiguousarray(column[rows])))
    return found


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, equal ones by id."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The `k` vectors with the highest inner product for each query, other than itself:
    query_id, rank, vec_id, score."""
    rows = _pack(usable(vectors, id_col, vector_col), BLOCK_ROWS)
    asked = usable(queries, id_col, vector_col)
    table = materialize(rows, "vectors").withColumnsRenamed({"ids": "row_ids", "matrix": "row_matrix"})
    asked = materialize(_pack(asked.repartition(max(1, asked.count() // QUERY_ROWS), "id"), QUERY_ROWS), "queries")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, terms = None, []
        for batch in batches:
            for row_ids, row_matrix, ids, matrix in zip(*(c.to_pylist() for c in batch.columns)):
                if (row_ids, row_matrix) != held:
                    held = row_ids, row_matrix
                    keys = np.frombuffer(row_ids, np.int64)
                    terms = postings(np.frombuffer(row_matrix, np.int64).reshape(len(keys), -1))
                asked_ids = np.frombuffer(ids, np.int64)
                out = []
                for query, weights in zip(asked_ids, np.frombuffer(matrix, np.int64).reshape(len(asked_ids), -1)):
                    scores = np.zeros(len(keys), np.int64)
                    for (places, values), weight in zip(terms, weights):
                        if weight:
                            scores[places] += weight * values
                    others = np.flatnonzero(keys != query)
                    chosen = others[best(scores[others], keys[others], k)]
                    out.append((np.full(len(chosen), query), keys[chosen], scores[chosen]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["query_id", "vec_id", "score"])

    found = table.crossJoin(asked).mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best matches, among all vectors, of every vector whose id is divisible by 100."""
    vectors = read(spark, data_dir, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))
