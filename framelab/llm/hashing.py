"""Hashes of all words of a text at once, with NumPy.

A prefix sum of ``code(byte) * BASE^position`` (modulo 2^64) gives the hash of any span of bytes by
one subtraction and one multiplication, so a text costs a few array passes, however many words it has.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """base^0 ... base^(n-1) modulo 2^64; the longest table so far is kept."""
    if len(_powers[base]) < n:
        table = np.full(max(n, 2 * len(_powers[base])), base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each hash (the finalizer of MurmurHash3)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def byte_codes(data: bytes) -> np.ndarray:
    """A random odd number for each byte, the input of ``windows`` over bytes."""
    return _CODES[np.frombuffer(data, np.uint8)]


class Words:
    """The words of UTF-8 data between ASCII white space: ``starts``, ``ends`` and span hashes."""

    def __init__(self, data: bytes):
        codes = np.frombuffer(data, np.uint8)
        edges = np.flatnonzero(np.diff(_IS_SPACE[codes], prepend=True, append=True))
        self.starts, self.ends = edges[::2], edges[1::2]
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(_CODES[codes] * powers(_BASE, len(codes)), out=self._sums[1:])
        self._shift = powers(_INVERSE, len(codes) + 1)[self.starts]

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """A hash per word, or of its first ``longest`` bytes."""
        ends = self.ends if longest is None else np.minimum(self.ends, self.starts + longest)
        return mix((self._sums[ends] - self._sums[self.starts]) * self._shift)


def windows(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for every run of ``length`` consecutive word hashes."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(_BASE, len(words)), out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * powers(_INVERSE, len(words))[:len(words) - length + 1])
