"""Hashes of many keys or many stretches of a text at once, in numpy."""

from __future__ import annotations

import numpy as np

HASH_BASE = 0x9E3779B97F4A7C15


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each key (the finaliser of SplitMix64)."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    out = []
    for base in (HASH_BASE, pow(HASH_BASE, -1, 1 << 64)):
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        out.append(np.cumprod(factors))
    return out[0], out[1]


def span_hashes(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch [start, end) of a text; equal bytes have equal hashes wherever they stand."""
    power, inverse = _powers(len(text) + 1)
    sums = np.append(np.uint64(0), np.cumsum(np.frombuffer(text, np.uint8) * power[: len(text)]))
    return mix((sums[ends] - sums[starts]) * inverse[starts], 0)
