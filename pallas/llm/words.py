"""Words of a text as NumPy arrays, without a Python object for each word.

A word is a run of bytes other than space and U+0009-U+000D.  Words and
sequences of words are identified by 64-bit polynomial hashes: sums of
``value * BASE**position`` modulo 2**64, so that the hash of any stretch is a
difference of two running sums, shifted back by the inverse power.
"""

from __future__ import annotations

import numpy as np

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.RandomState(7).randint(1, 2**63 - 1, 256, dtype=np.int64).astype(np.uint64)
_powers = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)``, kept and extended as longer texts come."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16) * 2, base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


_INVERSE = pow(BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread differences over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Sequence:
    """Hashes of stretches of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        self.sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(values * _power(BASE, self.size), out=self.sums[1:])

    def stretches(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        back = _power(_INVERSE, self.size + 1)
        return mix((self.sums[ends] - self.sums[starts]) * back[starts])

    def windows(self, width: int) -> np.ndarray:
        """Hash of every ``width`` consecutive values (none if there are fewer)."""
        if self.size < width:
            return np.zeros(0, np.uint64)
        back = _power(_INVERSE, self.size - width + 1)
        return mix((self.sums[width:] - self.sums[:-width]) * back)


def bounds(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes, and the start and end of each word in them."""
    buf = np.frombuffer(raw, np.uint8)
    word = np.zeros(len(buf) + 2, bool)
    np.logical_not(IS_SPACE[buf], out=word[1:-1])
    edges = np.flatnonzero(word[1:] != word[:-1])
    return buf, edges[::2], edges[1::2]


def byte_values(raw: bytes) -> np.ndarray:
    """One 64-bit value for each byte, as input of :class:`Sequence`."""
    return _BYTE_VALUES[np.frombuffer(raw, np.uint8)]


def hashes(buf: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each word."""
    return Sequence(_BYTE_VALUES[buf]).stretches(starts, ends)


def repeated_coverage(word_hashes: np.ndarray, width: int) -> int:
    """Words that lie in a window of ``width`` words found twice or more."""
    grams = Sequence(word_hashes).windows(width)
    ordered = np.sort(grams)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    covered = np.zeros(len(word_hashes) + 1, np.int64)
    at = np.flatnonzero(np.isin(grams, twice))
    np.add.at(covered, at, 1)
    np.add.at(covered, at + width, -1)
    return int((np.cumsum(covered) > 0).sum())
