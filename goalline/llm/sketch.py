"""A count-min sketch of 64-bit hashes that tells which ones may occur repeatedly.

Every partition counts its own hashes; the partial sketches are cut into slices,
merged slice by slice on the cluster and reduced to one bit a cell: "reached the
wanted count". An estimate is never below the true count, so a hash that does
occur that often always passes; a small share of the others passes too.

The bits are the only thing that travels to the driver and back to the tasks.
Their size follows the number of hashes up to `MAX_BITS` (128 MB); a larger
corpus fills the sketch more and so lets more single hashes pass, which costs
work in the exact step that follows and never changes its result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MAX_BITS = 1 << 30
SLICE_BITS = 1 << 22
ROWS = 2
FLUSH = 1 << 22


def cells(hashes: np.ndarray, row: int, width: int) -> np.ndarray:
    """Cell of each hash in one row of the sketch; rows use different bits of the hash."""
    turned = hashes if row == 0 else (hashes << np.uint64(32)) | (hashes >> np.uint64(32))
    return (turned & np.uint64(width - 1)) + np.uint64(row * width)


class Sketch:
    """Merged sketch: one bit for each cell that reached the wanted count."""

    def __init__(self, bits: np.ndarray, width: int):
        self.bits, self.width = bits, width

    def __getstate__(self) -> tuple[bytes, int, int]:
        return pa.compress(self.bits, codec="zstd", asbytes=True), len(self.bits), self.width

    def __setstate__(self, state: tuple[bytes, int, int]) -> None:
        packed, size, self.width = state
        self.bits = np.frombuffer(pa.decompress(packed, decompressed_size=size, codec="zstd"), np.uint8)

    def may_repeat(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for row in range(ROWS):
            at = cells(hashes, row, self.width)
            found &= (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return found


def width_for(n_hashes: int) -> int:
    """Cells in one row: at least four for each hash, within the memory bound."""
    wanted = max(SLICE_BITS, 4 * n_hashes)
    return min(1 << (int(wanted) - 1).bit_length(), MAX_BITS // ROWS)


def _pack(at: np.ndarray) -> bytes:
    """Sorted cells as gaps, their bytes put by significance, compressed."""
    gaps = np.diff(at, prepend=np.uint32(0)).astype("<u4")
    return pa.compress(gaps.view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes, n: int) -> np.ndarray:
    raw = pa.decompress(data, decompressed_size=4 * n, codec="zstd", asbytes=True)
    gaps = np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(4, n).T).view("<u4").ravel()
    return np.cumsum(gaps, dtype=np.int64)


_PARTIAL = "slice int, n int, cells binary, n_again int, again binary"


def _partial(hashes: np.ndarray, width: int) -> Iterator[pa.RecordBatch]:
    for row in range(ROWS):
        at = np.sort(cells(hashes, row, width))
        new = np.ones(len(at), bool)
        new[1:] = at[1:] != at[:-1]
        once = at[new]
        again = np.unique(at[~new])
        slices = np.arange(row * width // SLICE_BITS, (row + 1) * width // SLICE_BITS + 1, dtype=np.uint64) * np.uint64(SLICE_BITS)
        cut, cut_again = np.searchsorted(once, slices), np.searchsorted(again, slices)
        rows = []
        for k in range(len(slices) - 1):
            if cut[k] < cut[k + 1]:
                a = (once[cut[k] : cut[k + 1]] - slices[k]).astype(np.uint32)
                b = (again[cut_again[k] : cut_again[k + 1]] - slices[k]).astype(np.uint32)
                rows.append((int(slices[k]) // SLICE_BITS, len(a), _pack(a), len(b), _pack(b) if len(b) else b""))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.binary(), pa.int32(), pa.binary()))],
                names=["slice", "n", "cells", "n_again", "again"],
            )


def build(df: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], n_hashes: int, least: int = 2) -> Sketch:
    """Sketch of the hashes that `hashes_of` yields for the batches of `df`.

    `least` is 1 (occurs at all) or 2 (occurs repeatedly). One array never
    counts towards itself unless it holds a hash twice.
    """
    width = width_for(n_hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for hashes in hashes_of(batch):
                held.append(hashes)
                size += len(hashes)
                if size >= FLUSH:
                    yield from _partial(np.concatenate(held), width)
                    held, size = [], 0
        if size:
            yield from _partial(np.concatenate(held), width)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, counts = None, np.zeros(SLICE_BITS, np.uint8)

        def done():
            bits = np.packbits(counts >= least, bitorder="little").tobytes()
            return pa.RecordBatch.from_arrays([pa.array([now], pa.int32()), pa.array([pa.compress(bits, codec="zstd", asbytes=True)], pa.binary())], names=["slice", "bits"])

        for batch in batches:
            for k, n, data, n_again, again in zip(*(c.to_pylist() for c in batch.columns)):
                if k != now:
                    if now is not None:
                        yield done()
                    now = k
                    counts[:] = 0
                for size, packed in ((n, data), (n_again, again)):
                    if size:
                        at = _unpack(packed, size)
                        counts[at] = np.minimum(counts[at], 1) + 1
        if now is not None:
            yield done()

    slices = width * ROWS // SLICE_BITS
    parts = (
        df.mapInArrow(count, _PARTIAL)
        .repartition(min(slices, 256), "slice")
        .sortWithinPartitions("slice")
        .mapInArrow(merge, "slice int, bits binary")
    )
    bits = np.zeros(width * ROWS // 8, np.uint8)
    size = SLICE_BITS // 8
    for row in parts.toLocalIterator():
        bits[row["slice"] * size : (row["slice"] + 1) * size] = np.frombuffer(pa.decompress(row["bits"], decompressed_size=size, codec="zstd", asbytes=True), np.uint8)
    return Sketch(bits, width)
