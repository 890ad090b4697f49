"""Vectorised hashes over the bytes of many texts at once.

Texts arrive as Arrow string columns, whose bytes lie one after another in a
single buffer.  All hashes are polynomials modulo 2**64 over random byte
codes, so the hash of any span follows from two prefix sums.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_RNG = np.random.default_rng(20240229)
# Random 64-bit codes of the 256 byte values, for two independent hashes.
CODES = _RNG.integers(0, 2**63, size=(2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
_powers: dict[str, np.ndarray] = {}

WORD_GAPS = np.zeros(256, bool)
WORD_GAPS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the n+1 offsets of its texts; null texts are empty."""
    if not pa.types.is_large_binary(column.type):
        column = column.cast(pa.large_string())
    column = column.fill_null(b"" if pa.types.is_large_binary(column.type) else "")
    _, offsets, data = column.buffers()
    off = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), off - off[0]
    return np.frombuffer(data, np.uint8)[off[0]:off[-1]], off - off[0]


def chunks(offsets: np.ndarray, most: int = 1 << 20):
    """Ranges (first, last+1) of whole texts with about ``most`` bytes each; a longer text is alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of polynomial hashes."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def _power(name: str, base: np.uint64, n: int) -> np.ndarray:
    have = _powers.get(name)
    if have is None or len(have) < n:
        size = max(n, 1 << 21)
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        have = _powers[name] = np.cumprod(steps)
    return have[:n]


class SpanHasher:
    """Hashes of any spans [start, end) of one byte array; equal bytes give equal hashes."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = CODES[1]):
        n = len(data)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(codes[data] * _power("up", BASE, n), out=self.sums[1:])
        self.down = _power("down", _INVERSE, n + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * self.down[start]
        return mix(h + (end - start).astype(np.uint64))


def rolling(data: np.ndarray, log2_width: int) -> np.ndarray:
    """Hash of the 2**log2_width bytes starting at each position."""
    h, power = CODES[0][data], int(BASE)
    for step in (1 << k for k in range(log2_width)):
        if len(h) <= step:
            return np.zeros(0, np.uint64)
        h = h[:-step] * np.uint64(power) + h[step:]
        power = power * power % 2**64
    return mix(h)


def word_spans(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = WORD_GAPS):
    """Starts and ends of all words, and the number of words before each text (n+1 values)."""
    letter = np.zeros(len(data) + 2, np.int8)
    letter[1:-1] = ~gaps[data]
    edge = np.diff(letter)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    # Words that touch across the border of two texts are cut there.
    cut = offsets[1:-1]
    cut = np.unique(cut[(cut > 0) & (cut < len(data))])
    cut = cut[~gaps[data[cut]] & ~gaps[data[cut - 1]]] if len(cut) else cut
    if len(cut):
        starts, ends = np.sort(np.r_[starts, cut]), np.sort(np.r_[ends, cut])
    return starts, ends, np.searchsorted(starts, offsets)
