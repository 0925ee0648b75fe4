"""Aligning the tokens of two vocabularies over the same texts.

Both encodings of a text cut the same bytes, so two tokens belong together where their byte ranges
overlap, and offsets where tokens of both end cut a text into groups. The ends of all tokens of a
block of texts are merged along a merge path: binary searches on evenly spaced diagonals divide the
merge into pieces of equal work that need nothing from each other. Each piece emits the overlaps of
its tokens; an end that two neighbouring pieces share is recognised by its place on the path, which
stitches their tokens into one group.

How many documents link a pair of tokens is counted over the whole corpus. Each block of documents
keeps its pairs once and looks up only those, so no task holds the table of all pairs. Blocks are
finished one at a time, so a task's memory doesn't depend on how many it gets.

Defined cases: a text that is NULL or empty, or that either vocabulary does not return byte for
byte, has no tokens; repeated rows count as documents of their own; extra columns are left out.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalline.llm.pair_index import Encoder, Vocabulary, decimals, valid_text, vocabulary_path
from goalline.llm.pieces import ranges, text_blocks
from goalline.llm.tables import read, text_bytes
from goalline.storage import materialize

PIECES_FILE = "piece_bpe_32k.model"
BLOCK_BYTES = 1 << 20
"""Text that a task aligns at once, unless a single text is longer."""
PIECE_WORK = 1 << 18
"""Token ends that one piece of the merge path covers."""
FIGURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


@cache
def piece_model(path: str):
    """The piece vocabulary, with the size of every token and the bytes of all in a row."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    byte = lambda i: bytes([int(model.id_to_piece(i)[1:-1], 16)])
    tokens = [byte(i) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]
    return model, np.array([len(t) for t in tokens]), np.frombuffer(b"".join(tokens), np.uint8)


def cross(a: np.ndarray, b: np.ndarray, diagonal: int) -> int:
    """How many of the first `diagonal` ends of the merge come from `a`; equal ends take `a` first."""
    low, high = max(0, diagonal - len(b)), min(diagonal, len(a))
    while low < high:
        middle = (low + high) // 2
        if a[middle] <= b[diagonal - middle - 1]:
            low = middle + 1
        else:
            high = middle
    return low


def overlaps(a: np.ndarray, b: np.ndarray, work: int = PIECE_WORK) -> Iterator[tuple[np.ndarray, ...]]:
    """Links between the tokens that end at `a` and those that end at `b`, two cuts of the same bytes:
    for each piece, the linked places in `a` and `b`, and the places in both that end a group."""
    i = j = 0
    for diagonal in [*range(work, len(a) + len(b), work), len(a) + len(b)]:
        i2 = cross(a, b, diagonal)
        j2 = diagonal - i2
        ours, theirs = np.arange(i, i2), np.arange(j, j2)
        partner = j + np.searchsorted(b[j:j2], a[i:i2])
        shared = b[partner] == a[i:i2]
        other = i + np.searchsorted(a[i:i2], b[j:j2])
        fresh = a[np.minimum(other, len(a) - 1)] != b[j:j2]
        if i and j < j2 and a[i - 1] == b[j]:
            fresh[0] = False
        yield np.concatenate((ours, other[fresh])), np.concatenate((partner, theirs[fresh])), ours[shared], partner[shared]
        i, j = i2, j2


class Aligned:
    """Both encodings of a block of texts, and where they meet."""

    def __init__(self, texts: list[bytes | None], encoder: Encoder, pieces_path: str):
        model, sizes, data = piece_model(pieces_path)
        spaced = [b" " + text if text else b"" for text in texts]
        self.a, self.n_a = encoder.encode(spaced)
        found = model.encode([text[1:].decode() for text in spaced], num_threads=1)
        self.n_b = np.array([len(ids) for ids in found], np.int64)
        self.b = np.fromiter(chain.from_iterable(found), np.int32, self.n_b.sum())
        joined = memoryview(data[ranges((np.cumsum(sizes) - sizes)[self.b], sizes[self.b])])
        edges = np.append(0, np.cumsum(sizes[self.b]))[np.append(0, np.cumsum(self.n_b))].tolist()
        same = np.array([joined[start:end] == text for start, end, text in zip(edges, edges[1:], spaced)], bool)
        if not same.all():
            self.a, self.b = self.a[np.repeat(same, self.n_a)], self.b[np.repeat(same, self.n_b)]
            self.n_a, self.n_b = self.n_a * same, self.n_b * same
        ends_a, ends_b = np.cumsum(encoder.sizes[self.a]), np.cumsum(sizes[self.b])
        parts = list(zip(*overlaps(ends_a, ends_b))) if len(self.a) else [[np.zeros(0, np.int64)]] * 4
        self.link_a, self.link_b, self.last_a, self.last_b = (np.concatenate(p) for p in parts)
        edges = np.append(0, np.cumsum(self.n_a))
        self.n_groups = np.diff(np.searchsorted(self.last_a, edges))
        self.link_doc = np.searchsorted(edges, self.link_a, "right") - 1
        self.n_links = np.bincount(self.link_doc, minlength=len(texts))

    def group_texts(self) -> Iterator[bytes]:
        """The groups of each text, as `a1,a2|b1;a3|b2,b3`."""
        sizes_a, sizes_b = np.diff(self.last_a, prepend=-1), np.diff(self.last_b, prepend=-1)
        at = np.cumsum(sizes_a + sizes_b) - sizes_a - sizes_b
        ids = np.empty(len(self.a) + len(self.b), np.int32)
        marks = np.full(len(ids), ord(","), np.uint8)
        ids[ranges(at, sizes_a)] = self.a
        ids[ranges(at + sizes_a, sizes_b)] = self.b
        marks[at + sizes_a - 1] = ord("|")
        marks[at + sizes_a + sizes_b - 1] = ord(";")
        edges = np.cumsum(np.append(0, self.n_a + self.n_b)).tolist()
        for start, end in zip(edges, edges[1:]):
            yield decimals(ids[start:end], marks[start:end])[:-1].tobytes()


def _encoder(spark: SparkSession, vocabulary: str):
    shared = spark.sparkContext.broadcast(Vocabulary(vocabulary))
    return lambda: Encoder(shared.value, specials=False)


def _texts(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return documents.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))


def _bytes(block: pa.Table) -> list[bytes]:
    return [valid_text(text) for text in block.column("text").to_pylist()]


def token_groups(
    documents: DataFrame, vocabulary: str, pieces_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: its id and `groups`, the smallest runs of tokens of both vocabularies that cover
    the same bytes, in order, each with the ids `a` and `b`."""
    encoder = _encoder(documents.sparkSession, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            found = Aligned(_bytes(block), encoder(), pieces_path)
            sides = [pa.ListArray.from_arrays(np.append(0, last + 1).astype(np.int32), ids) for last, ids in ((found.last_a, found.a), (found.last_b, found.b))]
            groups = pa.StructArray.from_arrays(sides, names=["a", "b"])
            edges = np.append(0, np.cumsum(found.n_groups)).astype(np.int32)
            yield from pa.table([block.column("id"), pa.ListArray.from_arrays(edges, groups)], names=["id", "groups"]).to_batches()

    texts = _texts(documents, id_col, text_col)
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, groups array<struct<a: array<int>, b: array<int>>>").withColumnRenamed("id", id_col)


def _linked(documents: DataFrame, vocabulary: str, pieces_path: str, id_col: str, text_col: str) -> DataFrame:
    """One row per document: its block, its figures, and the places of its pairs in the block's sorted
    pairs with their links. A block's first row has the pairs linked anywhere in the block, each
    with its number of documents."""
    encoder = _encoder(documents.sparkSession, vocabulary)

    def lists(counts: np.ndarray, values: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for n, block in enumerate(text_blocks(batches, "text", BLOCK_BYTES)):
            found = Aligned(_bytes(block), encoder(), pieces_path)
            pairs, place = np.unique(found.a[found.link_a].astype(np.int64) << 32 | found.b[found.link_b], return_inverse=True)
            held, links = np.unique(found.link_doc * len(pairs) + place, return_counts=True)
            doc, place = np.divmod(held, max(len(pairs), 1))
            rows = block.num_rows
            per_doc, first = np.bincount(doc, minlength=rows), len(pairs) * (np.arange(rows) == 0)
            columns = {
                "block": np.full(rows, part << 32 | n), "id": block.column("id"),
                "n_a": found.n_a, "n_b": found.n_b, "n_groups": found.n_groups, "n_links": found.n_links,
                "groups_sha256": [hashlib.sha256(text).hexdigest() if text else "" for text in found.group_texts()],
                "places": lists(per_doc, place.astype(np.int32)), "links": lists(per_doc, links.astype(np.int32)),
                "pairs": lists(first, pairs), "pair_docs": lists(first, np.bincount(place, minlength=len(pairs))),
            }
            yield from pa.table(columns).to_batches()

    texts = _texts(documents, id_col, text_col)
    return texts.mapInArrow(
        run,
        f"block long, id {texts.schema['id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, "
        "groups_sha256 string, places array<int>, links array<int>, pairs array<long>, pair_docs array<long>",
    )


def _add_counts(documents: pa.Table, known: pa.Table) -> pa.Table:
    """The figures of one block's documents, given the corpus-wide counts of its pairs."""
    known = known.sort_by("pairs")
    places, links = (documents.column(name).combine_chunks() for name in ("places", "links"))
    place, links = places.flatten().to_numpy(), links.flatten().to_numpy().astype(np.int64)
    edges = np.append(0, np.cumsum(places.value_lengths().to_numpy()))
    sums = {}
    for name, source in (("n_best", "best"), ("count_sum", "docs")):
        worth = known.column(source).to_numpy().astype(np.int64)
        sums[name] = np.diff(np.append(0, np.cumsum(worth[place] * links))[edges])
    return pa.table({name: sums[name] if name in sums else documents.column(name) for name in ["id", *FIGURES, "groups_sha256"]})


def compare_tokens(
    documents: DataFrame, vocabulary: str, pieces_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: its id, tokens of either vocabulary, groups and links; `count_sum`, over its links,
    of how many documents of the corpus link the same pair; `n_best`, the links to a token of `b` that
    no other exceeds in documents for their token of `a`; and a digest of the groups."""
    linked = materialize(_linked(documents, vocabulary, pieces_path, id_col, text_col), "token-links")
    pairs = linked.select("block", F.inline(F.arrays_zip("pairs", "pair_docs")))
    counts = pairs.groupBy("pairs").agg(F.sum("pair_docs").alias("docs"))
    best = counts.groupBy(F.shiftright("pairs", 32).alias("a")).agg(F.max("docs").alias("most"))
    known = counts.join(best, F.shiftright("pairs", 32) == F.col("a")).select("pairs", "docs", (F.col("docs") == F.col("most")).alias("best"))
    answers = pairs.join(known, "pairs").select(F.col("block").alias("asked_by"), "pairs", "docs", "best")
    kind = documents.schema[id_col].dataType.simpleString()
    figures = ", ".join(f"{name} long" for name in FIGURES)
    return (
        linked.drop("pairs", "pair_docs")
        .groupBy("block")
        .cogroup(answers.groupBy("asked_by"))
        .applyInArrow(_add_counts, f"id {kind}, {figures}, groups_sha256 string")
        .withColumnRenamed("id", id_col)
    )


def pieces_path(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECES_FILE)


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies meet in every document."""
    return compare_tokens(read(spark, data_dir, "documents").select("doc_id", "text"), vocabulary_path(), pieces_path())
