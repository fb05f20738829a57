"""Re-Pair: replace repeated pairs of neighbouring symbols by new symbols until no pair repeats.

Many pairs are replaced in one pass over all texts: each where it repeats more often than
the pairs that overlap it. What is left of a text is then joined two by two, so that every
text becomes one binary tree in which equal passages share their symbols.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

PAIR_HASH = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


@dataclass
class Grammar:
    """Symbols made of two others, and every place in the texts that derives from them.

    Symbol i covers the words from starts[i] to ends[i] at its first place, where its right
    half begins at middles[i]. `places` holds where it stands, in places[firsts[i] : firsts[i + 1]].
    """

    starts: np.ndarray
    middles: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    places: np.ndarray


def _pair_counts(symbols: np.ndarray, closes: np.ndarray) -> np.ndarray:
    """For each symbol, how often it and the next one stand together, and below that a hash of the two.

    A symbol that closes its text has no next one and gets 0. Pairs that share a hash are counted
    together, which changes only their turn.
    """
    bits = max(8, int(len(symbols)).bit_length() + 1)
    wide = symbols.astype(np.uint64)
    mixed = wide[:-1] * PAIR_HASH[0] + wide[1:] * PAIR_HASH[1]
    mixed = ((mixed ^ (mixed >> np.uint64(32))) * PAIR_HASH[0] >> np.uint64(64 - bits)).astype(np.int64)
    open_ = ~closes[:-1]
    counts = np.bincount(mixed[open_], minlength=1 << bits)[mixed]
    return np.append(np.where(open_, counts << bits | mixed, 0), 0), bits


def _foremost(rank: np.ndarray, least: int) -> np.ndarray:
    """Positions of at least rank `least` above both neighbours; of neighbours with equal rank every second one."""
    begins = np.flatnonzero(np.append(True, rank[1:] != rank[:-1]))
    of_run = rank[begins]
    around = np.concatenate([[-1], of_run, [-1]])
    top = (of_run > around[:-2]) & (of_run > around[2:]) & (of_run >= least)
    lengths = np.diff(np.append(begins, len(rank)))[top]
    chosen = begins[top]
    if (lengths > 1).any():
        halves = (lengths + 1) // 2
        within = np.arange(halves.sum()) - np.repeat(np.cumsum(halves) - halves, halves)
        chosen = np.repeat(chosen, halves) + 2 * within
    return chosen


def build(words: np.ndarray, text_starts: np.ndarray, shortest: int) -> Grammar:
    """The grammar of texts that follow each other in `words`, as word numbers, each starting at its place
    in `text_starts`. Only symbols that cover `shortest` words or more are returned."""
    symbols, at = words.astype(np.int64), np.arange(len(words) + 1)
    closes = np.zeros(len(words), bool)
    closes[np.append(text_starts[1:], len(words)) - 1] = True
    made, repeats = int(symbols.max(initial=0)) + 1, True
    numbers, starts, middles, ends = [], [], [], []
    while not closes.all():
        if repeats:
            rank, bits = _pair_counts(symbols, closes)
            left = _foremost(rank, 2 << bits)
            repeats = len(left) > 0
            if not repeats:
                continue
            _, new = np.unique(symbols[left] * made + symbols[left + 1], return_inverse=True)
        else:
            begins = np.append(0, np.flatnonzero(closes)[:-1] + 1)
            within = np.arange(len(symbols)) - np.repeat(begins, np.diff(np.append(begins, len(symbols))))
            left = np.flatnonzero((within % 2 == 0) & ~closes)
            new = np.arange(len(left))
        long = at[left + 2] - at[left] >= shortest
        for found, values in ((numbers, new + made), (starts, at[left]), (middles, at[left + 1]), (ends, at[left + 2])):
            found.append(values[long])
        symbols[left] = new + made
        closes[left] = closes[left + 1]
        made += int(new.max()) + 1
        stays = np.ones(len(at), bool)
        stays[left + 1] = False
        symbols, closes, at = symbols[stays[:-1]], closes[stays[:-1]], at[stays]

    number, start = np.concatenate([*numbers, [0][:0]]), np.concatenate([*starts, [0][:0]])
    order = np.argsort(number, kind="stable")
    firsts = np.flatnonzero(np.append(True, np.diff(number[order]) > 0)[: len(order)])
    one = order[firsts]
    return Grammar(
        start[one].astype(np.int64),
        np.concatenate([*middles, [0][:0]])[one].astype(np.int64),
        np.concatenate([*ends, [0][:0]])[one].astype(np.int64),
        np.append(firsts, len(order)),
        start[order].astype(np.int64),
    )
