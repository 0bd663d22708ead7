"""Hashes of the words and word runs of a text, computed on whole byte arrays.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. Hashes are 64-bit and
depend on nothing but the text, so they agree between tasks and runs.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(1, 257, dtype=np.uint64)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of ``BASE`` and of its inverse modulo 2**64, as long as the longest text so far."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int):
        if len(self.up) < n:
            size = 1 << n.bit_length()
            base = np.full(size, BASE, dtype=np.uint64)
            inverse = np.full(size, pow(BASE, -1, 1 << 64), dtype=np.uint64)
            base[0] = inverse[0] = 1
            self.up, self.down = np.multiply.accumulate(base), np.multiply.accumulate(inverse)
        return self.up, self.down


_powers = _Powers()


def word_hashes(text: str | None) -> np.ndarray:
    """One hash for each word of a text, in order."""
    data = np.frombuffer(b" %b " % (text or "").encode(), dtype=np.uint8)
    space = SPACE[data]
    # where white space ends and starts, in turn: the bytes before each word and its last ones
    edges = np.flatnonzero(space[1:] != space[:-1])
    if not len(edges):
        return np.empty(0, dtype=np.uint64)
    up, down = _powers.upto(len(data) + 1)
    sums = LOWER[data]
    sums *= up[:len(data)]
    sums = np.cumsum(sums, out=sums)[edges]
    return mix((sums[1::2] - sums[::2]) * down[edges[::2] + 1])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text is one run of all its words."""
    size = min(size, len(words))
    runs = np.zeros(max(1, len(words) - size + 1), dtype=np.uint64)
    for k in range(size):
        runs = runs * np.uint64(BASE) + words[k:k + len(runs)]
    return mix(runs)
