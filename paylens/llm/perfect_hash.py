"""A minimal perfect hash over 64-bit keys, with fingerprints that reject keys it was not built from.

Keys are hashed into a bit array; keys that land alone set their bit and are done,
the others go on to the next, smaller array. A key's number is the count of bits
set before its own, so n keys get the numbers 0 to n-1 in about three bits each,
and a lookup probes a few words whatever n is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from paylens.llm.hashing import mix

#: Bits of each array for every key that enters it.
BITS_PER_KEY = 1.5

FINGERPRINT_SEED = 0xF1


@dataclass
class PerfectHash:
    sizes: list[int]  #: Bits of each array, all multiples of 64.
    words: np.ndarray  #: The arrays one after the other, as 64-bit words.
    before: np.ndarray  #: Bits set before each word.
    fingerprints: np.ndarray  #: 32 bits of another hash, by the key's number.

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Index distinct keys."""
        sizes, arrays, left = [], [], keys.astype(np.int64)
        while len(left):
            size = -(-int(len(left) * BITS_PER_KEY) // 64) * 64
            at = (mix(left, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            arrays.append(np.packbits(alone, bitorder="little").view("<u8"))
            left = left[~alone[at]]
        words = np.concatenate(arrays) if arrays else np.empty(0, "<u8")
        ones = np.bitwise_count(words).astype(np.uint32)
        found = cls(sizes, words, (np.cumsum(ones) - ones).astype("<u4"), np.empty(0, "<u4"))
        prints = np.empty(len(keys), "<u4")
        prints[found.numbers(keys)] = cls._fingerprint(keys)
        found.fingerprints = prints
        return found

    @staticmethod
    def _fingerprint(keys: np.ndarray) -> np.ndarray:
        return (mix(keys, FINGERPRINT_SEED) >> np.uint64(32)).astype("<u4")

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number, or -1 for a key that reaches no set bit."""
        out, start = np.full(len(keys), -1, np.int64), 0
        for level, size in enumerate(self.sizes):
            todo = np.flatnonzero(out < 0)
            at = (mix(keys[todo], level) % np.uint64(size)).astype(np.int64) + start
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = word & ((np.uint64(1) << bit) - np.uint64(1))
            rank = self.before[at >> 6] + np.bitwise_count(below)
            out[todo[hit]] = rank[hit]
            start += size
        return out

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number, or -1 if its fingerprint is not the one stored (wrong once in 2**32)."""
        keys = keys.astype(np.int64)
        out = self.numbers(keys)
        known = np.flatnonzero(out >= 0)
        wrong = self.fingerprints[out[known]] != self._fingerprint(keys[known])
        out[known[wrong]] = -1
        return out
