"""Vectorised hashes of byte spans and word windows for the Python side of Spark tasks.

A span's hash is a polynomial in its values modulo 2^64. Prefix sums give the
hash of any span from two look-ups, so hashing every window of a text costs a
few numpy passes whatever the window length.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C13
MISSING_ID = -(2**63)
"""Stands for a NULL document id inside the jobs: it sorts before every other id."""

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, at least n of each."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * len(_powers), 1 << 16)
        for name, base in (("_powers", BASE), ("_inverses", pow(BASE, -1, 1 << 64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            globals()[name] = np.multiply.accumulate(factors)
    return _powers, _inverses


def prefix_sums(values: np.ndarray) -> np.ndarray:
    powers, _ = _tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    _, inverses = _tables(len(sums))
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of `size` consecutive values."""
    n = len(values) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = prefix_sums(values)
    _, inverses = _tables(len(sums))
    return mix((sums[size:] - sums[:-size]) * inverses[:n])


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes other than ASCII white space."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~IS_SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[0::2], edges[1::2]


def word_hashes(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, np.uint8)
    starts, ends = word_spans(data)
    return span_hashes(prefix_sums(BYTE_VALUES[data]), starts, ends)


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every run of `size` consecutive values, by doubling."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - (size - width)], values[size - width :]) if width < size else values
