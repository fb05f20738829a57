"""An FM-index over a sequence of numbers: counts and finds patterns by backward search."""

from __future__ import annotations

import numpy as np

#: Every how manieth position of the sequence has its place in suffix order stored.
SAMPLE = 16


def suffix_order(sequence: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by sorting prefixes of doubling length."""
    rank = np.unique(sequence, return_inverse=True)[1].astype(np.int64)
    size, length = len(sequence), 1
    while True:
        following = np.zeros(size, np.int64)
        following[:-length] = rank[length:] + 1
        pair = rank * (size + 1) + following
        order = np.argsort(pair, kind="stable")
        rank = np.empty(size, np.int64)
        rank[order] = np.cumsum(np.append(0, np.diff(pair[order]) != 0))
        if rank[order[-1]] == size - 1 or (length := 2 * length) >= size:
            return order


class WaveletTree:
    """Ranks in a sequence of numbers, one level of bits for each bit of the largest."""

    def __init__(self, sequence: np.ndarray, top: int):
        self.levels: list[tuple[int, np.ndarray, int]] = []
        for bit in reversed(range(max(1, top.bit_length()))):
            ones = (sequence >> bit & 1).astype(bool)
            self.levels.append((bit, np.append(0, np.cumsum(ones)), len(ones) - int(ones.sum())))
            sequence = np.concatenate([sequence[~ones], sequence[ones]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each end."""
        start, end = np.zeros_like(ends), ends
        for bit, ones, zeros in self.levels:
            up = (symbols >> bit & 1).astype(bool)
            start = np.where(up, zeros + ones[start], start - ones[start])
            end = np.where(up, zeros + ones[end], end - ones[end])
        return end - start


class FMIndex:
    """Index of a sequence of positive integers."""

    def __init__(self, sequence: np.ndarray):
        closed = np.append(sequence, 0).astype(np.int64)
        order = suffix_order(closed)
        self.last = closed[order - 1]
        self.smaller = np.append(0, np.cumsum(np.bincount(closed)))
        self.tree = WaveletTree(self.last, int(closed.max()))
        self.sampled = np.where(order % SAMPLE == 0, order, -1)

    def _step(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        return self.smaller[symbols] + self.tree.rank(symbols, places)

    def search(self, patterns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of all patterns: (number of the pattern, position in the sequence)."""
        lengths = np.array([len(p) for p in patterns], np.int64)
        backward = np.zeros((len(patterns), lengths.max(initial=0)), np.int64)
        for i, pattern in enumerate(patterns):
            backward[i, : len(pattern)] = pattern[::-1]
        known = ((backward > 0) & (backward < len(self.smaller) - 1)).sum(axis=1) == lengths
        first, end = np.zeros(len(patterns), np.int64), np.where(known, len(self.last), 0)
        for step in range(backward.shape[1]):
            active = np.flatnonzero((lengths > step) & (first < end))
            symbols = backward[active, step]
            first[active], end[active] = self._step(symbols, first[active]), self._step(symbols, end[active])
        counts = np.maximum(end - first, 0)
        which = np.repeat(np.arange(len(patterns)), counts)
        rows = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts - first, counts)
        return which, self._positions(rows)

    def _positions(self, rows: np.ndarray) -> np.ndarray:
        """Positions of rows in suffix order: step back in the sequence until a sampled one is reached."""
        found, steps, rows = self.sampled[rows], 0, rows.copy()
        positions = np.empty(len(rows), np.int64)
        open_rows = np.arange(len(rows))
        while len(open_rows):
            done = found >= 0
            positions[open_rows[done]] = found[done] + steps
            open_rows, rows = open_rows[~done], rows[~done]
            rows = self._step(self.last[rows], rows)
            found, steps = self.sampled[rows], steps + 1
        return positions
