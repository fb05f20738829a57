"""Find stretches of a text that repeat the same words over and over, through a grammar of the texts.

A run crosses the middle of the smallest grammar symbol that covers it. So runs are sought around
the middle of each symbol once, and carried over to all places that derive from the symbol; those
that a neighbouring word extends there belong to a larger symbol and are dropped.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm import repair_grammar

#: A run has at least so many words, and at least so many periods.
SHORTEST = 6
TIMES = 4

#: Bytes of text whose grammar is built at once, and periods tried at a time; a longer text is one piece.
GROUP_BYTES = 3_000_000
PERIODS_AT_ONCE = 1_000_000

PRIME = 2**31 - 1


class Periods:
    """Compares stretches of words with what stands a period later, by hashes modulo a prime."""

    def __init__(self, words: np.ndarray, base: int):
        self.words = words
        self.powers = np.ones(1, np.int64)
        while len(self.powers) <= len(words):
            self.powers = np.concatenate([self.powers, self.powers * (int(self.powers[-1]) * base % PRIME) % PRIME])
        terms = (words + 1) % PRIME * self.powers[: len(words)] % PRIME
        self.sums = np.append(0, np.cumsum(terms)) % PRIME

    def same(self, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Whether the words from start to end are those one period later. Equal words are always found equal."""
        here = (self.sums[end] - self.sums[start]) % PRIME
        return here * self.powers[period] % PRIME == (self.sums[end + period] - self.sums[start + period]) % PRIME

    def reach(self, at: np.ndarray, period: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """How many words, `most` at most, after `at` (step 1) or before it (step -1) recur one period later."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            half = (low + high + 1) // 2
            fits = self.same(at, at + half, period) if step > 0 else self.same(at - half, at, period)
            low, high = np.where(fits, half, low), np.where(fits, high, half - 1)
        return low

    def exact(self, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> bool:
        """Whether all these runs keep their period, word by word."""
        rows = zip(start.tolist(), end.tolist(), period.tolist(), strict=True)
        return all(np.array_equal(self.words[s : e - p], self.words[s + p : e]) for s, e, p in rows)


class HashesCollided(Exception):
    """Different words had one hash; another base tells them apart."""


def _around_middles(grammar: repair_grammar.Grammar, some: slice, hashed: Periods) -> Iterator[tuple[np.ndarray, ...]]:
    """(symbol, start, end, period) of runs across the middles of symbols, within their first places."""
    starts, middles, ends = grammar.starts[some], grammar.middles[some], grammar.ends[some]
    longest = (ends - starts) // TIMES
    symbol = np.repeat(np.arange(len(starts)), longest)
    period = np.arange(len(symbol)) - np.repeat(np.cumsum(longest) - longest, longest) + 1
    middle, words = middles[symbol], hashed.words
    # At least one side of the middle holds two whole periods.
    for after in (True, False):
        beside = middle if after else middle - 1
        away = np.minimum(middle + period, len(words) - 1) if after else np.maximum(beside - period, 0)
        near = np.flatnonzero(words[beside] == words[away])
        of, q = symbol[near], period[near]
        at = middles[of] if after else middles[of] - 2 * q
        near = (at + 2 * q <= ends[of]) & (at >= starts[of])
        of, q, at = of[near], q[near], at[near]
        near = hashed.same(at, at + q, q)
        of, q, at = of[near], q[near], at[near]
        while len(of):
            # The shortest period of each symbol; multiples of it give the same run.
            first = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
            group = np.cumsum(np.append(True, of[1:] != of[:-1])) - 1
            s, p, begin = of[first], q[first], at[first]
            run_start = begin - hashed.reach(begin, p, begin - starts[s], -1)
            run_end = begin + p + hashed.reach(begin, p, ends[s] - p - begin, 1)
            if not hashed.exact(run_start, run_end, p):
                raise HashesCollided
            side = run_end - middles[s] if after else middles[s] - run_start
            left = side[group] < q + p[group]
            left[first] = False
            of, q, at = of[left], q[left], at[left]
            long = run_end - run_start >= np.maximum(SHORTEST, TIMES * p)
            yield s[long] + some.start, run_start[long], run_end[long], p[long]


def find_runs(words: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) of all maximal runs, in order, of texts that follow each other in `words`.

    `words` are word numbers; each text has at least one and starts at its place in `text_starts`.
    """
    grammar = repair_grammar.build(words, text_starts, SHORTEST)
    work = np.cumsum((grammar.ends - grammar.starts) // TIMES)
    cuts = np.unique(np.searchsorted(work, np.arange(PERIODS_AT_ONCE, work[-1] if len(work) else 0, PERIODS_AT_ONCE)))
    pieces = [slice(a, b) for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(work)], strict=True)]
    bases = np.random.default_rng(1)
    while True:
        hashed = Periods(words, int(bases.integers(1 << 20, PRIME)))
        try:
            found = [run for piece in pieces for run in _around_middles(grammar, piece, hashed)]
            break
        except HashesCollided:
            continue
    if not found:
        return np.zeros((0, 3), np.int64)
    symbol, start, end, period = map(np.concatenate, zip(*found, strict=True))

    # To every place that derives from the symbol.
    times = grammar.firsts[symbol + 1] - grammar.firsts[symbol]
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    shift = grammar.places[np.repeat(grammar.firsts[symbol], times) + nth] - np.repeat(grammar.starts[symbol], times)
    start, end, period = np.repeat(start, times) + shift, np.repeat(end, times) + shift, np.repeat(period, times)

    text = np.searchsorted(text_starts, start, "right") - 1
    text_ends = np.append(text_starts[1:], len(words))
    goes_on = (end < text_ends[text]) & (words[np.minimum(end, len(words) - 1)] == words[end - period])
    began = (start > text_starts[text]) & (words[np.maximum(start - 1, 0)] == words[start - 1 + period])
    runs = np.stack([start, end, period], axis=1)[~goes_on & ~began]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A run found from several symbols, or also with a multiple of its period, stays once.
    return runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]]


def _collapsed(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Runs of each text as rows (start, length, period), how many each text has, and the words it keeps."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    split = [(text or b"").split() for text in texts]
    lengths = np.array([len(words) for words in split])
    flat = np.fromiter((numbers[word] for words in split for word in words), np.int64, lengths.sum())
    starts = np.cumsum(lengths) - lengths
    runs = find_runs(flat, starts[lengths > 0])
    text = np.searchsorted(starts, runs[:, 0], "right") - 1
    counts = np.bincount(text, minlength=len(texts))

    drops = np.bincount(runs[:, 0] + runs[:, 2], minlength=len(flat) + 1) - np.bincount(runs[:, 1], minlength=len(flat) + 1)
    keeps = np.cumsum(drops) == 0
    kept = []
    for i, words in enumerate(split):
        if counts[i]:
            words = [word for word, stays in zip(words, keeps[starts[i] : starts[i] + len(words)].tolist(), strict=True) if stays]
        kept.append(b" ".join(words))
    return np.stack([runs[:, 0] - starts[text], runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1), counts, kept


def _groups(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about GROUP_BYTES of text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
    cuts = np.unique(np.searchsorted(sizes, np.arange(GROUP_BYTES, sizes[-1], GROUP_BYTES))) if len(sizes) else []
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        if end > start:
            yield batch.slice(start, end - start)


def _batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group in _groups(batch):
            runs, counts, kept = _collapsed(group["text"].to_pylist())
            structs = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], ["start", "length", "period"])
            offsets = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [group["doc_id"], pa.ListArray.from_arrays(offsets, structs), pa.array(kept, pa.binary())], ["doc_id", "runs", "kept"]
            )


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, runs, kept_text) of every row: its runs (start, length, period) in words, and its text without repeats.

    Words are parted by ASCII white space and numbered from 0. A run is a stretch of at least 6
    words and 4 periods that no neighbouring word extends, with its smallest period, in order of
    start, then period. kept_text joins with single spaces the words outside runs and the first
    period of each run. A missing text has no words; rows with equal or missing ids are all kept.
    Memory grows with the longest text, which is one piece of work.
    """
    texts = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").cast("binary").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    found = texts.mapInArrow(_batches, f"doc_id {id_type}, runs array<struct<start: long, length: long, period: long>>, kept binary")
    return found.select("doc_id", "runs", F.col("kept").cast("string").alias("kept_text"))


def run_digests(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: how many runs it has, its longest run (of equals the first, then the shortest period) and
    digests of all its runs and of its text without repeats. A row without runs has no longest one."""
    found = periodic_runs(docs, key, text)
    sized = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("brief")))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    longest = F.col("longest")
    return found.withColumn("longest", F.array_max(sized)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-longest["before"]).alias("start"),
        longest["length"].alias("length"),
        (-longest["brief"]).alias("period"),
        F.floor(1000 * longest["length"] / -longest["brief"]).cast("long").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
        F.sha2("kept_text", 256).alias("collapsed_sha256"),
    )
