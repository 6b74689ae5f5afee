"""Hashes of words, word windows and byte windows of many texts at once, as array operations.

All positions of a batch of texts are hashed together. A byte string's hash is a polynomial in an odd
base modulo 2**64 over random numbers for the bytes, so any window comes from two prefix sums; a final
mix spreads it over all bits. Equal strings have equal hashes in every batch, task and run.
"""

from __future__ import annotations

import numpy as np

U = np.uint64
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BYTE_NUMBERS = np.random.default_rng(20240229).integers(1, 2**63, 256).astype(U)
BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit numbers."""
    x = (x ^ (x >> U(33))) * U(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> U(33))) * U(0xC4CEB9FE1A85EC53)
    return x ^ (x >> U(33))


KEPT_POWERS = 1 << 21
_KNOWN_POWERS = np.ones((2, 0), U)


def _powers(size: int) -> np.ndarray:
    """Powers of the base and of its inverse, up to ``size``. The longest rows up to ``KEPT_POWERS`` are kept for the next call."""
    global _KNOWN_POWERS
    if size <= _KNOWN_POWERS.shape[1]:
        return _KNOWN_POWERS[:, :size]
    rows = np.ones((2, size), U)
    for row, base in zip(rows, (BASE, pow(BASE, -1, 2**64))):
        n = 1
        while n < size:  # doubles the known part
            row[n : 2 * n] = row[: min(n, size - n)] * U(pow(base, n, 2**64))
            n *= 2
    if size <= KEPT_POWERS:
        _KNOWN_POWERS = rows
    return rows


class Windows:
    """Hashes of any byte windows of ``data``."""

    def __init__(self, data: np.ndarray):
        self.up, self.down = _powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, U)
        np.cumsum(BYTE_NUMBERS[data] * self.up[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(U))

    def of_length(self, length: int) -> np.ndarray:
        """The window of this length at every start."""
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:-length]) * self.down[:n]) if n > 0 else np.zeros(0, U)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word between white space, with A-Z in lower case, and where each text's words start."""
    inside = ~IS_SPACE[data]
    new = np.ones(len(data) + 1, bool)  # the byte before belongs to no word of this text
    new[1:-1] = ~inside[:-1]
    new[offsets] = True
    starts = np.flatnonzero(inside & new[:-1])
    last = np.ones(len(data) + 1, bool)
    last[: len(data)] = ~inside
    last[offsets] = True
    ends = np.flatnonzero(inside & last[1:]) + 1
    return Windows(LOWER[data]).of(starts, ends), np.searchsorted(starts, offsets)


def chain(*hashes: np.ndarray) -> np.ndarray:
    """One hash for a sequence of hashes."""
    found = hashes[0]
    for following in hashes[1:]:
        found = mix(found * U(BASE) + following)
    return found


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct hashes of all runs of ``size`` words of a text, sorted; a shorter text is one run."""
    if len(words) <= size:
        return chain(*words[:, None]) if len(words) else words
    found = np.sort(chain(*(words[i : len(words) - size + 1 + i] for i in range(size))))
    return found[np.concatenate([[True], found[1:] != found[:-1]])]
