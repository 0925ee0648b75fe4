"""Byte-level BPE: texts to token ids and back, as Spark column transformations.

Encoding runs a finite-state transducer over each piece of the split pattern. Its states are
tokens, and an arc leads from one token to another if merging their joint bytes leaves the
boundary between them alone; exactly one path reads a whole piece, and that is its encoding. Arcs
are worked out from the merges when first needed and then kept. The reader takes the longest
token an arc allows, looks ahead, and steps back a token where it finds no way on.

Decoding feeds token bytes through an incremental UTF-8 decoder, so a character split
over two tokens or two blocks of ids comes out whole.

Defined cases: a NULL or empty text has no tokens; bytes that are not UTF-8 survive the
round trip; extra columns pass through.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from goalline.llm.pieces import encode_texts, with_columns
from goalline.llm.tables import read, text_bytes

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""Split pattern that belongs to the rank files; pieces are encoded one by one."""

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
MAX_ARCS = 250_000
MAX_PIECES = 150_000
"""Arcs and encoded pieces that a task keeps."""
BLOCK_BYTES = 1 << 18
"""Text or ids that a task works on at once; encoded pieces are kept from block to block."""
DECODE_IDS = 4096
NEVER = 1 << 40


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Transducer:
    """Token ids of one piece. Caches are emptied when full, which never changes a result."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        lengths: dict[bytes, set[int]] = {}
        for token in ranks:
            lengths.setdefault(token[:4], {1, 2, 3}).add(len(token))
        self.lengths = {start: sorted(found, reverse=True) for start, found in lengths.items()}
        self.edges: dict[int, tuple | None] = {}
        self.arcs: dict[int, bool] = {}

    def _edge_pieces(self, token: int) -> tuple | None:
        """The parts that stand at the token's right and left end while it is merged, each
        with the rank that formed it; None if its bytes merge to something else."""
        if token not in self.edges:
            data = self.tokens[token]
            parts = [data[i : i + 1] for i in range(len(data))]
            right, left = [(-1, parts[-1])], [(-1, parts[0])]
            while len(parts) > 1:
                rank, i = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == NEVER:
                    break
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
                if i == len(parts) - 1:
                    right.append((rank, parts[-1]))
                if i == 0:
                    left.append((rank, parts[0]))
            self.edges[token] = (right, left) if len(parts) == 1 else None
        return self.edges[token]

    def _boundary_holds(self, after: int, token: int) -> bool:
        edges = self._edge_pieces(token)
        if edges is None or after < 0:
            return edges is not None
        right, left = self._edge_pieces(after)[0], edges[1]
        i = j = 0
        while True:
            next_right = right[i + 1][0] if i + 1 < len(right) else NEVER
            next_left = left[j + 1][0] if j + 1 < len(left) else NEVER
            across = self.ranks.get(right[i][1] + left[j][1], NEVER)
            if across < next_right and across <= next_left and across < NEVER:
                return False
            if next_right == next_left == NEVER:
                return True
            if next_right <= next_left:
                i += 1
            else:
                j += 1

    def encode(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        ranks, arcs, dead = self.ranks, self.arcs, set()
        out, at, after, end = [], 0, -1, len(piece)
        while at < end:
            for length in self.lengths.get(piece[at : at + 4], (3, 2, 1)):
                stop = at + length
                token = ranks.get(piece[at:stop]) if stop <= end else None
                if token is None or (stop, token) in dead:
                    continue
                arc = (after + 1) << 32 | token
                allowed = arcs.get(arc)
                if allowed is None:
                    if len(arcs) >= MAX_ARCS:
                        arcs.clear()
                    allowed = arcs[arc] = self._boundary_holds(after, token)
                if allowed:
                    out.append(token)
                    at, after = stop, token
                    break
            else:
                dead.add((at, after))
                at -= len(self.tokens[out.pop()])
                after = out[-1] if out else -1
        return out


class Pieces(dict):
    """Token ids by piece, worked out when first asked for."""

    def __init__(self, transducer: Transducer):
        self.transducer = transducer

    def __missing__(self, piece: bytes) -> list[int]:
        if len(self) >= MAX_PIECES:
            self.clear()
        ids = self[piece] = self.transducer.encode(piece)
        return ids


def decode_stream(blocks: Iterator[bytes]) -> Iterator[str]:
    """Text of consecutive byte blocks; a character cut by a block's end waits for the next."""
    decoder = codecs.getincrementaldecoder("utf-8")("surrogateescape")
    for block in blocks:
        yield decoder.decode(block)
    yield decoder.decode(b"", final=True)


class Tokenizer:
    """Encodes and decodes blocks of texts; one serves a whole task."""

    def __init__(self, ranks: dict[bytes, int]):
        self.pieces = Pieces(Transducer(ranks))
        self.tokens = self.pieces.transducer.tokens

    def _encode_pieces(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        text, ends = data.tobytes(), np.cumsum(sizes)
        found = [self.pieces[text[a:b]] for a, b in zip((ends - sizes).tolist(), ends.tolist())]
        return np.fromiter(chain.from_iterable(found), np.int32), np.array([len(ids) for ids in found])

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        ids, counts = encode_texts(texts, self._encode_pieces)
        return np.split(ids, np.cumsum(counts)[:-1])

    def decode(self, ids: list[int]) -> bytes:
        blocks = (b"".join(map(self.tokens.__getitem__, ids[i : i + DECODE_IDS])) for i in range(0, len(ids), DECODE_IDS))
        return "".join(decode_stream(blocks)).encode("utf-8", "surrogateescape")


def _with_columns(df: DataFrame, ranks_path: str, source: str, new: dict[str, T.DataType], work: Callable) -> DataFrame:
    """`df` with the columns `new`, which `work(tokenizer, values)` makes. The rank file is read once, here."""
    ranks = df.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    return with_columns(df, source, new, lambda: partial(work, Tokenizer(ranks.value)), BLOCK_BYTES)


def encode(df: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """`df` with the token ids of each text."""
    work = lambda tokenizer, texts: {ids_col: tokenizer.encode(texts)}
    return _with_columns(df.withColumn("_bytes", text_bytes(text_col)), ranks_path, "_bytes", {ids_col: T.ArrayType(T.IntegerType())}, work)


def decode(df: DataFrame, ranks_path: str, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """`df` with the bytes that each array of token ids stands for."""
    work = lambda tokenizer, arrays: {bytes_col: [tokenizer.decode(ids or []) for ids in arrays]}
    return _with_columns(df, ranks_path, ids_col, {bytes_col: T.BinaryType()}, work)


def round_trip(df: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """`df` with `n_tokens`, `ids_sha256` (of the ids as little-endian unsigned 32-bit integers) and
    `decoded_sha256` of the bytes they decode to, in one pass that ships no ids."""
    sha256 = lambda data: hashlib.sha256(data).hexdigest()

    def work(tokenizer: Tokenizer, texts: list[bytes]) -> dict[str, list]:
        rows = tokenizer.encode(texts)
        return {
            "n_tokens": [len(ids) for ids in rows],
            "ids_sha256": [sha256(ids.astype("<u4").tobytes()) for ids in rows],
            "decoded_sha256": [sha256(tokenizer.decode(ids.tolist())) for ids in rows],
        }

    new = {"n_tokens": T.LongType(), "ids_sha256": T.StringType(), "decoded_sha256": T.StringType()}
    return _with_columns(df.withColumn("_bytes", text_bytes(text_col)), ranks_path, "_bytes", new, work)


def ranks_path(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    documents = read(spark, data_dir, "documents").select("doc_id", text_bytes().alias("text"))
    return round_trip(documents, ranks_path()).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
