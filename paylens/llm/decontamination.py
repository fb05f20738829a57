"""Find benchmark passages in training documents through an FM-index of each shard of documents.

A shard keeps only the stretches of text in which every word pair also stands in
some benchmark phrase, since no phrase can occur elsewhere; all phrases are then
searched backward at once, and the words of all occurrences are merged into spans.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.fm_index import FMIndex
from paylens.llm.storage import stored

#: Words are made of ASCII letters and digits and all characters beyond ASCII; A-Z count as a-z.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

#: Words of documents indexed together, and benchmark items sent to the tasks at a time.
SHARD_WORDS = 1_000_000
ITEMS_PER_PASS = 20_000

FOUND = "n_words long, spans array<struct<start:int,stop:int>>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


class Phrases:
    """The windows of benchmark items, as numbers of words."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        owners: dict[tuple[bytes, ...], set[str]] = {}
        for item, text in items:
            words = words_of(text)
            for i in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(tuple(words[i : i + window]), set()).update([] if item is None else [item])
        self.number = {w: i for i, w in enumerate(sorted({w for phrase in owners for w in phrase}), 2)}
        self.patterns = [np.array([self.number[w] for w in phrase]) for phrase in owners]
        self.items = list(owners.values())
        pairs = [p[:-1] * len(self.number) * 2 + p[1:] for p in self.patterns]
        self.pairs = np.unique(np.concatenate(pairs)) if pairs else np.empty(0, np.int64)
        self.single = np.zeros(len(self.number) + 2, bool)
        self.single[[p[0] for p in self.patterns if len(p) == 1]] = True

    def possible(self, words: np.ndarray) -> np.ndarray:
        """Which words may belong to an occurrence: part of a pair that phrases have, or a phrase by themselves."""
        pair = words[:-1] * len(self.number) * 2 + words[1:]
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        joined = (self.pairs[at] == pair) & (words[:-1] > 0) & (words[1:] > 0) if len(self.pairs) else pair < 0
        return np.append(joined, False) | np.append(False, joined) | self.single[words]

    def find(self, documents: list[np.ndarray]) -> Iterator[tuple[list[tuple[int, int]], set[str]]]:
        """For each document of a shard: the merged spans of its words that lie in phrases, and the items hit."""
        # A 0 after each document keeps phrases from running on into the next one.
        words = np.concatenate([part for d in documents for part in (d, [0])]).astype(np.int64)
        starts = np.cumsum([0, *[len(d) + 1 for d in documents]])
        kept = np.flatnonzero(self.possible(words))
        which, at = np.empty(0, np.int64), np.empty(0, np.int64)
        if len(kept):
            gaps = np.flatnonzero(np.diff(kept) > 1) + 1
            origin = np.insert(kept, gaps, -1)
            index = FMIndex(np.where(origin < 0, 1, words[origin]))
            which, at = index.search(self.patterns)
            at = origin[at]
        change = np.bincount(at, minlength=len(words) + 1)
        change -= np.bincount(at + self.lengths[which], minlength=len(words) + 1)
        edges = np.diff(np.concatenate([[0], np.cumsum(change) > 0]).astype(np.int8))
        begins, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        hits = np.unique(np.stack([np.searchsorted(starts, at, "right") - 1, which]), axis=1)
        first_hit, first_span = (np.searchsorted(x, y) for x, y in ((hits[0], np.arange(len(starts))), (begins, starts)))
        for i, start in enumerate(starts[:-1].tolist()):
            spans = slice(first_span[i], first_span[i + 1])
            found = [self.items[p] for p in hits[1, first_hit[i] : first_hit[i + 1]].tolist()]
            yield list(zip((begins[spans] - start).tolist(), (ends[spans] - start).tolist())), set().union(*found)

    @property
    def lengths(self) -> np.ndarray:
        return np.array([len(p) for p in self.patterns], np.int64)


def _search(phrases, last: bool):
    """Add what one set of phrases finds to the rows of (doc_id, text, n_words, spans, items)."""

    def searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Phrases = phrases.value

        def found(rows: list[tuple], numbers: list[np.ndarray]) -> pa.RecordBatch:
            columns: list[list] = [[], [], [], [], []]
            for (key, text, spans, items), words, (new_spans, new_items) in zip(rows, numbers, known.find(numbers)):
                merged: list[list[int]] = []
                for start, stop in sorted([(s["start"], s["stop"]) for s in spans or []] + new_spans):
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(stop, merged[-1][1])
                    else:
                        merged.append([start, stop])
                row = key, text, len(words), [{"start": a, "stop": b} for a, b in merged], sorted({*(items or []), *new_items})
                for column, value in zip(columns, row):
                    column.append(value)
            span = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
            types = [pa.int64(), pa.string(), pa.int64(), pa.list_(span), pa.list_(pa.string())]
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            names = ["doc_id", "text", "n_words", "spans", "items"]
            keep = [i for i in range(5) if not (last and i == 1)]
            return pa.record_batch([arrays[i] for i in keep], names=[names[i] for i in keep])

        rows, numbers, size = [], [], 0
        for batch in batches:
            for row in zip(*(batch.column(i) for i in range(4))):
                key, text, spans, items = (v.as_py() for v in row)
                words = words_of(text)
                numbers.append(np.fromiter((known.number.get(w, 0) for w in words), np.int64, len(words)))
                rows.append((key, None if last else text, spans, items))
                size += len(words)
                if size >= SHARD_WORDS:
                    yield found(rows, numbers)
                    rows, numbers, size = [], [], 0
        if rows:
            yield found(rows, numbers)

    return searched


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """One row per row of `docs`: (doc_id, n_words, spans, items).

    spans are the merged [start, stop) word positions that lie in an occurrence of
    `window` consecutive words of a benchmark item, or of a shorter item as a whole;
    items are the ids, as strings, of the items that occur. Missing texts have no
    words; an item without id is searched for but not named. The benchmark reaches the
    tasks in sets of bounded size, each searched for in all documents.
    """
    spark = docs.sparkSession
    rows = benchmark.select(F.col(item_key).cast("string"), F.col(item_text).cast("string")).toLocalIterator()
    passes = []
    while items := [tuple(r) for r in islice(rows, ITEMS_PER_PASS)]:
        passes.append(spark.sparkContext.broadcast(Phrases(items, window)))
    found = docs.select(
        F.col(key).cast("long").alias("doc_id"),
        F.col(text).cast("string").alias("text"),
        F.lit(None).cast("array<struct<start:int,stop:int>>").alias("spans"),
        F.lit(None).cast("array<string>").alias("items"),
    )
    for i, phrases in enumerate(passes or [spark.sparkContext.broadcast(Phrases([], window))], 1):
        last = i >= len(passes)
        columns = f"doc_id long, {'' if last else 'text string, '}{FOUND}"
        given = found.select("doc_id", "text", "spans", "items")
        found = given.mapInArrow(_search(phrases, last), columns)
    return found


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, **columns: str) -> DataFrame:
    """(doc_id, n_words, n_hit, n_items, items_sha256, contaminated) per document, from `benchmark_hits`."""
    hits = benchmark_hits(docs, benchmark, window, **columns)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return hits.select("doc_id", "n_words", n_hit.alias("n_hit"), "items").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text") -> DataFrame:
    """`docs` without the texts that hold a benchmark passage; all columns stay as they are."""
    found = benchmark_hits(docs.select(F.xxhash64(text).alias("content"), text), benchmark, window, "content", text)
    hit = stored(found.where(F.size("spans") > 0).select(F.col("doc_id").alias("content")).distinct(), "contaminated-texts")
    return docs.join(hit, F.xxhash64(docs[text]) == hit["content"], "left_anti")
