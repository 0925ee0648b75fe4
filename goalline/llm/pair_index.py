"""BPE encoding and decoding of whole blocks of texts by an index of pair occurrences.

The index maps every mergeable pair of neighbouring tokens to all its positions in a block. Merges
are applied in ascending rank, each to all its positions at once; a merge changes only the pairs
on its two sides, which move to the lists of their new ranks. As a pair can only form after
both its parts, new ranks always lie ahead, and one sweep over the active ranks encodes all texts.

Vocabularies are files of the public `tokenizers` format with byte-level BPE. The strings of their
special tokens, where found in a text, become those tokens; `specials=False` reads them as text.

Defined cases: a NULL or empty text has no tokens; bytes that are not UTF-8 become U+FFFD first;
texts of any length are cut into sections where that changes nothing; repeated rows are encoded
alike; extra columns pass through, except those named like the new ones, which are replaced.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Callable
from functools import cache, partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from goalline.llm.pieces import encode_texts, ranges, with_columns
from goalline.llm.tables import read, text_bytes

VOCABULARY_FILE = "byte_bpe_50k.json"
NEVER = np.iinfo(np.int32).max


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files: the byte itself where it
    prints in Latin-1, and the letters from U+0100 on for the others in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens, merges and special tokens of one file, as arrays that tasks share."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters, ids = byte_letters(), content["model"]["vocab"]
        self.specials = {t["content"]: t["id"] for t in content["added_tokens"]}
        tokens = {i: bytes(letters[c] for c in token) for token, i in ids.items() if token not in self.specials}
        tokens |= {i: text.encode() for text, i in self.specials.items()}
        self.tokens = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.of_byte = np.zeros(256, np.int32)
        for letter, byte in letters.items():
            self.of_byte[byte] = ids[letter]
        merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        self.left = np.array([ids[a] for a, _ in merges], np.int32)
        self.right = np.array([ids[b] for _, b in merges], np.int32)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int32)
        formed = np.full(len(self.tokens), -1)
        formed[self.merged] = np.arange(len(merges))
        if len(np.unique(self.merged)) < len(merges) or (np.maximum(formed[self.left], formed[self.right]) >= np.arange(len(merges))).any():
            raise ValueError(f"{path}: a merge comes before its parts or forms a token twice")
        keys = self.left.astype(np.int64) << 32 | self.right
        self.order = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair, NEVER where there is none."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], NEVER)


class PairIndex:
    """All mergeable pairs of a row of tokens, by rank."""

    def __init__(self, vocabulary: Vocabulary, tokens: np.ndarray, starts: np.ndarray):
        n = len(tokens)
        self.vocabulary, self.tokens = vocabulary, np.append(tokens, np.int32(-1))
        self.next = np.arange(1, n + 2, dtype=np.int32)
        self.previous = np.arange(-1, n, dtype=np.int32)
        self.next[starts[1:] - 1] = n
        self.next[n - 1 :] = n
        self.previous[starts] = n
        self.places: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []
        self.add(np.arange(n, dtype=np.int32))

    def add(self, places: np.ndarray) -> None:
        """List the pairs that begin at `places` under their ranks."""
        ranks = self.vocabulary.ranks(self.tokens[places], self.tokens[self.next[places]])
        found = ranks != NEVER
        places, ranks = places[found], ranks[found]
        if not len(places):
            return
        order = np.argsort(ranks, kind="stable")
        places, ranks = places[order], ranks[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        bounds = [0, *cuts.tolist(), len(ranks)]
        for rank, a, b in zip(ranks[bounds[:-1]].tolist(), bounds, bounds[1:]):
            if rank not in self.places:
                self.places[rank] = []
                heapq.heappush(self.active, rank)
            self.places[rank].append(places[a:b])

    def merge(self, rank: int) -> None:
        left, right, merged = self.vocabulary.left[rank], self.vocabulary.right[rank], self.vocabulary.merged[rank]
        lists = self.places.pop(rank)
        at = lists[0] if len(lists) == 1 else np.concatenate(lists)
        at = at[(self.tokens[at] == left) & (self.tokens[self.next[at]] == right)]
        if left == right and len(at) > 1:
            at = np.sort(at)
            linked = np.append(False, self.next[at[:-1]] == at[1:])
            place = np.arange(len(at))
            at = at[(place - np.maximum.accumulate(np.where(linked, 0, place))) % 2 == 0]
        if not len(at):
            return
        gone = self.next[at]
        after = self.next[gone]
        self.tokens[at], self.tokens[gone] = merged, -1
        self.next[at], self.previous[after] = after, at
        before = self.previous[at]
        self.add(np.concatenate((at, before[(self.tokens[before] != merged) & (self.tokens[before] >= 0)])))

    def run(self) -> np.ndarray:
        """Apply every merge; the tokens left, with -1 at places merged away."""
        while self.active:
            self.merge(heapq.heappop(self.active))
        return self.tokens[:-1]


class Encoder:
    """Encodes and decodes blocks of texts with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary, specials: bool = True):
        self.vocabulary = vocabulary
        names = sorted(vocabulary.specials, key=len, reverse=True) if specials else []
        self.special = re.compile(b"(" + b"|".join(re.escape(s.encode()) for s in names) + b")") if names else None
        self.sizes = np.array([len(t) for t in vocabulary.tokens])
        self.ends = np.cumsum(self.sizes)
        self.bytes = np.frombuffer(b"".join(vocabulary.tokens), np.uint8)

    def _encode_pieces(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        firsts = np.cumsum(sizes) - sizes
        tokens = PairIndex(self.vocabulary, self.vocabulary.of_byte[data], firsts).run()
        stays = tokens >= 0
        return tokens[stays], np.add.reduceat(stays, firsts, dtype=np.int64)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and how many belong to each text."""
        if not (self.special and self.special.search(b"\n".join(texts))):
            return encode_texts(texts, self._encode_pieces)
        parts, owner, special = [], [], []
        for i, text in enumerate(texts):
            for k, part in enumerate(self.special.split(text)):
                parts.append(b"" if k % 2 else part)
                owner.append(i)
                special.append(self.vocabulary.specials[part.decode()] if k % 2 else -1)
        ids, counts = encode_texts(parts, self._encode_pieces)
        special = np.array(special)
        ids = np.insert(ids, np.cumsum(counts)[special >= 0], special[special >= 0])
        return ids, np.bincount(owner, counts + (special >= 0), len(texts)).astype(np.int64)

    def decode(self, ids: np.ndarray) -> str:
        sizes = self.sizes[ids]
        return self.bytes[ranges(self.ends[ids] - sizes, sizes)].tobytes().decode("utf-8", "replace")


@cache
def digits(width: int) -> tuple[np.ndarray, np.ndarray]:
    """Every number of up to `width` digits in ASCII with room for a mark, and which cells it needs."""
    numbers, powers = np.arange(10**width)[:, None], 10 ** np.arange(width - 1, -1, -1)
    cells = np.hstack((numbers // powers % 10 + ord("0"), np.zeros_like(numbers))).astype(np.uint8)
    return cells, np.hstack((numbers >= powers, np.ones_like(numbers, bool))) | (np.arange(width + 1) == width - 1)


def decimals(ids: np.ndarray, marks: np.ndarray | int) -> np.ndarray:
    """The ids as decimal text, each followed by its mark, as one array of bytes."""
    cells, shown = digits(len(str(int(ids.max(initial=0)))))
    text = cells[ids]
    text[:, -1] = marks
    return text[shown[ids]]


def valid_text(value: bytes | None) -> bytes:
    return (value or b"").decode("utf-8", "replace").encode()


def _with_columns(
    df: DataFrame, vocabulary_path: str, source: str, new: dict[str, T.DataType], work: Callable, specials: bool = True
) -> DataFrame:
    """`df` with the columns `new`, which `work(encoder, values)` makes."""
    shared = df.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary_path))
    return with_columns(df, source, new, lambda: partial(work, Encoder(shared.value, specials)))


def encode(df: DataFrame, vocabulary_path: str, text_col: str = "text", ids_col: str = "token_ids", specials: bool = True) -> DataFrame:
    """`df` with the token ids of each text."""

    def work(encoder: Encoder, texts: list) -> dict[str, list]:
        ids, counts = encoder.encode([valid_text(t) for t in texts])
        return {ids_col: np.split(ids, np.cumsum(counts)[:-1])}

    new = {ids_col: T.ArrayType(T.IntegerType())}
    return _with_columns(df.withColumn("_bytes", text_bytes(text_col)), vocabulary_path, "_bytes", new, work, specials)


def decode(df: DataFrame, vocabulary_path: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """`df` with the text that each array of token ids stands for; a NULL array gives an empty text."""
    work = lambda encoder, arrays: {text_col: [encoder.decode(np.array(ids or [], np.int64)) for ids in arrays]}
    return _with_columns(df, vocabulary_path, ids_col, {text_col: T.StringType()}, work)


def digests(df: DataFrame, vocabulary_path: str, text_col: str = "text") -> DataFrame:
    """`df` with `n_tokens`, `ids_sha256` (of the decimal ids joined by commas) and `decoded_sha256`
    of the text that the ids decode to, in one pass that ships no ids."""
    sha256 = lambda data: hashlib.sha256(data).hexdigest()

    def work(encoder: Encoder, texts: list) -> dict[str, list]:
        ids, counts = encoder.encode([valid_text(t) for t in texts])
        rows = np.split(ids, np.cumsum(counts)[:-1])
        return {
            "n_tokens": counts,
            "ids_sha256": [sha256(decimals(row, ord(","))[:-1].tobytes()) for row in rows],
            "decoded_sha256": [sha256(encoder.decode(row).encode()) for row in rows],
        }

    new = {"n_tokens": T.LongType(), "ids_sha256": T.StringType(), "decoded_sha256": T.StringType()}
    return _with_columns(df.withColumn("_bytes", text_bytes(text_col)), vocabulary_path, "_bytes", new, work)


def vocabulary_path(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    return digests(documents, vocabulary_path()).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
