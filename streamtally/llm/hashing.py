"""Hashes of any range of a byte string from one pass over it."""

from __future__ import annotations

import numpy as np

# An odd number, so it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _raised(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = n + n // 8
        for i, base in enumerate((BASE, INVERSE)):
            row = np.full(size, base, np.uint64)
            row[0] = 1
            _powers[i] = np.multiply.accumulate(row)
    return _powers


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """For uint8 ``data``: sums of byte times power before each position, modulo 2**64."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * _raised(len(data))[0][:len(data)], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A well-mixed hash of each range; equal bytes have equal hashes wherever they stand."""
    x = (sums[ends] - sums[starts]) * _raised(len(sums))[1][starts]
    return mixed(x)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each number's bits over the whole of it, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))
