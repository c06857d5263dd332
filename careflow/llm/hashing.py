"""Hashes of byte strings, vectorised: any part of a text hashes in constant time."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class PartHashes:
    """64-bit hashes of the parts ``[start, end)`` of one text."""

    def __init__(self, data: np.ndarray):
        # Rounded up, so that the powers are computed for a few lengths only.
        length = max(1 << 16, 1 << len(data).bit_length())
        self.inverse = _powers(int(INVERSE), length)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_values()[data] * _powers(int(BASE), length)[: len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def of_length(self, n: int) -> np.ndarray:
        """The hashes of all parts of ``n`` bytes."""
        return mix((self.sums[n:] - self.sums[:-n]) * self.inverse[: len(self.sums) - n])
