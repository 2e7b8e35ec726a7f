"""Word positions and word hashes of whole texts, computed with numpy.

Texts are read as UTF-8 bytes. A :class:`Words` holds every word of a list of
texts as one flat array, so n-gram hashes of a whole batch take a few array
operations instead of a Python loop. Hashes are 64-bit and equal in every
process.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_PIECE = 1 << 18

WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_codes(separators: bytes, lower: bool) -> np.ndarray:
    """A code per byte value, 0 for separators; ``lower`` gives A-Z the codes of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if lower:
        codes[0x41:0x5B] = codes[0x61:0x7B]
    codes[list(separators)] = 0
    return codes


SPACED = byte_codes(WHITESPACE, lower=False)
SPACED_LOWER = byte_codes(WHITESPACE, lower=True)
# Upper-case letters are separators only before lower-casing.
ALPHANUMERIC_LOWER = byte_codes(bytes(set(NOT_ALPHANUMERIC) - set(range(0x41, 0x5B))), lower=True)


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POW = _powers(_PIECE + 1, _BASE)
_INV = _powers(_PIECE + 1, pow(_BASE, -1, 1 << 64))


@dataclass
class Words:
    """All words of a list of texts: text ``i`` has words ``first[i]:first[i + 1]``."""

    data: bytes  # the texts, each followed by a line feed
    offset: np.ndarray  # where each text starts in data
    first: np.ndarray
    start: np.ndarray  # of each word in data
    end: np.ndarray
    hash: np.ndarray

    def count(self) -> np.ndarray:
        return np.diff(self.first)


def read_words(texts: Sequence[str | None], codes: np.ndarray) -> Words:
    """The words of ``texts``; a missing text has none."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = b"\n".join([*raw, b""])
    offset = np.zeros(len(raw) + 1, dtype=np.int64)
    np.cumsum([len(r) + 1 for r in raw], out=offset[1:])
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    buf = np.frombuffer(data, dtype=np.uint8)
    inside[1:-1] = (codes != 0)[buf]
    step = np.diff(inside)
    start, end = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    hashes = np.empty(len(start), dtype=np.uint64)
    lo = 0
    while lo < len(start):
        hi = max(lo + 1, int(np.searchsorted(end, start[lo] + _PIECE, side="right")))
        a, b = int(start[lo]), int(end[hi - 1])
        # A single word can be longer than a piece.
        powers, inverse = (_POW, _INV) if b - a <= _PIECE else (
            _powers(b - a + 1, _BASE), _powers(b - a + 1, pow(_BASE, -1, 1 << 64)))
        sums = np.zeros(b - a + 1, dtype=np.uint64)
        np.cumsum(codes[buf[a:b]] * powers[: b - a], out=sums[1:])
        s = start[lo:hi] - a
        hashes[lo:hi] = (sums[end[lo:hi] - a] - sums[s]) * inverse[s]
        lo = hi
    return Words(data, offset, np.searchsorted(start, offset), start, end, mix(hashes))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` consecutive values, by doubling."""
    if len(hashes) < size:
        return np.zeros(0, dtype=np.uint64)
    n = len(hashes) - size + 1
    out, done = np.zeros(n, dtype=np.uint64), 0
    power, length, scale = hashes, 1, 0xD6E8FEB86659FD93
    while True:
        if size & length:
            out = out * np.uint64(scale) + power[done : done + n]
            done += length
        if done == size:
            return mix(out)
        power = power[:-length] * np.uint64(scale) + power[length:]
        length, scale = 2 * length, scale * scale % (1 << 64)


def slices(texts: Sequence[str | None], limit: int = 1 << 19) -> Iterator[slice]:
    """Consecutive slices of at most ``limit`` characters, or one longer text."""
    lo = size = 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if i > lo and size + n > limit:
            yield slice(lo, i)
            lo, size = i, 0
        size += n
    if lo < len(texts):
        yield slice(lo, len(texts))


def signed(hashes: np.ndarray) -> np.ndarray:
    """The same 64 bits as the signed values Spark stores."""
    return hashes.view(np.int64)
