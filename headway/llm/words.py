"""Words of many texts at once: their places, hashes and shingles as numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Odd multiplier of the rolling hash, 3 modulo 8 so that its powers stay far from 1, and its inverse modulo 2**64.
_BASE = np.uint64(0x9E3779B97F4A7C1B)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE = np.random.default_rng(20240607).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
_LOW_BITS = 12


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit result."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(base: np.uint64, at: np.ndarray) -> np.ndarray:
    """``base`` to the powers ``at`` modulo 2**64, from two short tables."""
    def table(step, n):
        return np.cumprod(np.r_[np.uint64(1), np.full(n, step, np.uint64)], dtype=np.uint64)

    low = table(base, 1 << _LOW_BITS)
    high = table(low[-1], int(at[-1]) >> _LOW_BITS if len(at) else 0)
    return high[at >> _LOW_BITS] * low[at & (1 << _LOW_BITS) - 1]


@dataclass
class Words:
    """Words of several texts, in order: bytes start[i]:end[i] of ``data``, in text ``row[i]``."""

    data: bytes
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # for each text, the number of its first word; one more entry at the end

    @classmethod
    def of(cls, texts: list[bytes]) -> Words:
        """Words between ASCII white space, A to Z in lower case. Equal words have equal hashes everywhere."""
        data = b"\n".join(texts).lower() + b"\n"
        b = np.frombuffer(data, np.uint8)
        space = _SPACE[b]
        turn = np.flatnonzero(space[1:] != space[:-1]) + 1
        if not space[0]:
            turn = np.r_[0, turn]
        start, end = turn[::2], turn[1::2]
        sums = np.empty(len(b) + 1, np.uint64)
        sums[0] = 0
        np.cumsum(_BYTE[b] * _powers(_BASE, np.arange(len(b))), out=sums[1:])
        hashes = mix((sums[end] - sums[start]) * _powers(_INVERSE, start))
        ends = np.cumsum([len(t) + 1 for t in texts])
        row = np.searchsorted(ends, start, side="right")
        return cls(data, start, end, row, hashes, np.searchsorted(row, np.arange(len(texts) + 1)))

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word's number of each run of ``n`` words within one text."""
        count = len(self.hashes) - n + 1
        if count <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        h = np.zeros(count, np.uint64)
        for i in range(n):
            h = h * _BASE + self.hashes[i:i + count]
        at = np.flatnonzero(self.row[:count] == self.row[n - 1:])
        return mix(h[at]), at

    def text(self, first: int, n: int) -> str:
        """The ``n`` words from number ``first`` on, joined by single spaces."""
        return b" ".join(self.data[a:b] for a, b in zip(self.start[first:first + n], self.end[first:first + n])
                         ).decode("utf-8", "replace")
