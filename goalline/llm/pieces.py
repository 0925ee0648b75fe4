"""Cutting many texts into the pieces that byte-level BPE encodes one by one, in numpy.

The split pattern of the vocabularies reads 's|'t|'re|'ve|'m|'ll|'d, then runs of letters, of numbers
or of other signs with an optional space before them, then white space. Its matches follow from
the class of each character and its neighbours, so whole blocks of texts are cut at once. Most
pieces repeat many times in a block; `distinct` leaves each one to be encoded once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from goalline.llm.hashing import BYTE_VALUES, prefix_sums, span_hashes

BLOCK_BYTES = 4 << 20
"""Text that a task works on at once, unless a single text is longer."""
SECTION_BYTES = 2 << 20
OTHER, SPACE, LETTER, NUMBER = range(4)
SAFE_CUT = re.compile(rb"(?<=[a-z]) (?=[a-z])")


@cache
def character_classes() -> np.ndarray:
    every = "".join(map(chr, range(0x110000)))
    table = np.full(len(every), OTHER, np.uint8)
    for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for run in regex.finditer(pattern, every):
            table[run.start() : run.end()] = kind
    return table


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers starts[i] .. starts[i] + counts[i] - 1 of every i, one after another."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())


def sections(text: bytes) -> Iterator[bytes]:
    """A long text in parts of bounded size, cut where a piece begins whatever stands before."""
    start = 0
    while len(text) - start > SECTION_BYTES and (cut := SAFE_CUT.search(text, start + SECTION_BYTES)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def piece_starts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions in the joined texts where pieces begin, and the number of pieces of each text.
    Bytes that are not UTF-8 count as signs of their own."""
    strings = [text.decode("utf-8", "surrogateescape") for text in texts]
    codes = np.frombuffer("".join(strings).encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(codes):
        return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    first = np.concatenate(([0], np.cumsum([len(s) for s in strings])))
    edge = np.zeros(len(codes) + 3, bool)
    edge[first] = True
    kinds = character_classes()[codes]
    change = edge[: len(codes)].copy()
    change[1:] |= kinds[1:] != kinds[:-1]
    start = np.zeros(len(codes) + 3, bool)
    start[: len(codes)] = change
    after_space = np.flatnonzero(change & (kinds != SPACE) & ~edge[: len(codes)])
    after_space = after_space[kinds[after_space - 1] == SPACE]
    start[after_space - 1] = True
    start[after_space] = codes[after_space - 1] != 0x20

    quote = np.flatnonzero((codes == ord("'")) & start[: len(codes)])
    padded = np.concatenate((codes, np.zeros(2, np.uint32)))
    one, two = padded[quote + 1], padded[quote + 2]
    single = np.isin(one, [*map(ord, "stmd")]) & ~edge[quote + 1]
    double = (np.isin(one, [*map(ord, "rv")]) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l")))
    double &= ~edge[quote + 1] & ~edge[quote + 2]
    start[quote[single | double] + 1] = False
    start[quote[single] + 2] = True
    start[quote[double] + 3] = True

    size = 1 + (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)
    size[(codes >= 0xDC80) & (codes < 0xDD00)] = 1
    places = np.flatnonzero(start[: len(codes)])
    counts = np.diff(np.searchsorted(places, first))
    return (np.cumsum(size) - size)[places], counts


def distinct(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One index for each different piece, and each piece's place among them. Pieces are matched by
    hash and then compared byte by byte; one whose hash misleads stands for itself."""
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ends = np.append(starts[1:], len(data))
    _, chosen, place = np.unique(span_hashes(prefix_sums(BYTE_VALUES[data]), starts, ends), return_index=True, return_inverse=True)
    sizes, model = ends - starts, chosen[place]
    wrong = sizes != sizes[model]
    shift = np.where(wrong, 0, starts[model] - starts)
    differs = data[np.repeat(shift, sizes) + np.arange(len(data))] != data
    wrong |= np.logical_or.reduceat(differs, starts)
    alone = np.flatnonzero(wrong)
    place[alone] = len(chosen) + np.arange(len(alone))
    return np.concatenate((chosen, alone)), place


def encode_texts(texts: list[bytes], encode: Callable[[np.ndarray, np.ndarray], tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and how many belong to each text. `encode` is given every
    different piece once, as joined bytes and sizes, and returns their joined ids and counts."""
    cut = [list(sections(text)) for text in texts]
    parts = [part for text in cut for part in text]
    data = np.frombuffer(b"".join(parts), np.uint8)
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
    starts, pieces = piece_starts(parts)
    chosen, place = distinct(data, starts)
    sizes = np.diff(np.append(starts, len(data)))[chosen]
    tokens, counts = encode(data[ranges(starts[chosen], sizes)], sizes)
    firsts, lengths = np.cumsum(counts) - counts, counts[place]
    last = np.cumsum(pieces)[np.cumsum([len(text) for text in cut]) - 1]
    return tokens[ranges(firsts[place], lengths)], np.diff(np.append(0, np.cumsum(lengths))[np.append(0, last)])


def text_blocks(batches: Iterator[pa.RecordBatch], column: str, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Table]:
    """The rows of `batches` in tables of about `block_bytes` of text, whatever the batches hold."""
    held, size = [], 0
    for batch in batches:
        rows = max(1, batch.num_rows * block_bytes // max(batch.column(column).nbytes, block_bytes))
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            held.append(part)
            size += part.column(column).nbytes
            if size >= block_bytes:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def with_columns(df: DataFrame, source: str, new: dict[str, T.DataType], start: Callable[[], Callable], block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """`df` with the columns `new`. Every task calls `start` once for the function that makes them from
    the values of `source` in a block of rows."""
    kept = [f for f in df.schema.fields if f.name not in new and f.name != "_bytes"]
    schema = T.StructType(kept + [T.StructField(name, kind) for name, kind in new.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for block in text_blocks(batches, source, block_bytes):
            made = work(block.column(source).to_pylist())
            columns = [pa.array(made[f.name], to_arrow_type(f.dataType)) if f.name in new else block.column(f.name) for f in schema.fields]
            yield from pa.table(columns, names=schema.names).to_batches()

    return df.mapInArrow(run, schema)
