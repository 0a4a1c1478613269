"""Hashes of many pieces of one byte array at once.

The hash of a piece is a polynomial in its bytes, so it follows from two running
sums over the whole array.  It depends on the bytes alone, not on their place.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all of them; no two become equal."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


class Pieces:
    """Hashes pieces ``data[start:end]``."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(10, int(len(data)).bit_length())
        self.up, down = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * down[:len(data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.up[starts] + (ends - starts).astype(np.uint64))

    def every(self, length: int) -> np.ndarray:
        """Hashes of all pieces of one length, by start."""
        count = max(0, len(self.sums) - length)
        return mixed((self.sums[length:length + count] - self.sums[:count]) * self.up[:count])
