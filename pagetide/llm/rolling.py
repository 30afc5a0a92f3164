"""Numpy helpers for rolling hashes over long symbol sequences.

A sequence is an array of 64-bit symbols (mapped bytes or hashed words).  Any
slice's hash comes from two prefix sums, so windows of any length cost a few
vector operations each.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C13
INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


BYTE_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        out = np.full(n + 1, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return of(BASE), of(INVERSE)


class Sums:
    """Prefix sums of a sequence; ``slices(lo, hi)`` hashes the slices [lo, hi)."""

    def __init__(self, symbols: np.ndarray):
        size = 1 << max(16, int(len(symbols)).bit_length())
        up, self._down = _powers(size)
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * up[:len(symbols)], out=self._sums[1:])

    def slices(self, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        return mix((self._sums[hi] - self._sums[lo]) * self._down[lo] + (hi - lo).astype(np.uint64))

    def grams(self, k: int) -> np.ndarray:
        """Hash of the k symbols that start at each position."""
        n = len(self._sums) - k
        return mix((self._sums[k:] - self._sums[:n]) * self._down[:n])


def text_hashes(texts: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each text, some at a time to keep arrays small."""
    lengths = np.array([len(t) for t in texts], np.int64)
    group = np.cumsum(lengths) >> 16
    out = np.empty(len(texts), np.uint64)
    for rows in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(group)) + 1):
        if len(rows):
            ends = np.cumsum(lengths[rows])
            sums = Sums(BYTE_SYMBOLS[np.frombuffer(b"".join([texts[i] for i in rows.tolist()]), np.uint8)])
            out[rows] = sums.slices(ends - lengths[rows], ends)
    return out


def words(text: bytes) -> tuple[list[bytes], np.ndarray]:
    """Words between ASCII white space, and a 64-bit hash of each."""
    found = text.split()
    if not found:
        return found, np.zeros(0, np.uint64)
    joined = np.frombuffer(b" ".join(found) + b" ", np.uint8)
    ends = np.flatnonzero(joined == 32)
    starts = np.concatenate(([0], ends[:-1] + 1))
    out = np.empty(len(found), np.uint64)
    step = 1 << 14  # words at a time, so that long texts stay in the cache
    for at in range(0, len(found), step):
        lo, hi = starts[at:at + step], ends[at:at + step]
        sums = Sums(BYTE_SYMBOLS[joined[lo[0]:hi[-1]]])
        out[at:at + step] = sums.slices(lo - lo[0], hi - lo[0])
    return found, out


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values, by doubling."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def pack(*arrays: np.ndarray) -> bytes:
    """Equally long arrays as bytes, plane by plane, which shuffle compression likes."""
    return b"".join(np.ascontiguousarray(a).view(np.uint8).reshape(len(a), -1).T.tobytes() for a in arrays)


def unpack(data: bytes, *kinds: type) -> list[np.ndarray]:
    sizes = [np.dtype(k).itemsize for k in kinds]
    n, at, out = len(data) // sum(sizes), 0, []
    for kind, size in zip(kinds, sizes):
        plane = np.frombuffer(data, np.uint8, n * size, at).reshape(size, n)
        out.append(np.ascontiguousarray(plane.T).view(kind).reshape(n))
        at += n * size
    return out
