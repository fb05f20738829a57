"""Remove passages that occurred earlier in the corpus, comparing every window of consecutive words.

A window's minimiser is the smallest hash among its short word groups, so equal
windows have equal minimisers, and consecutive windows mostly share one. Such a run
of windows travels as one packed string to the bucket of its minimiser, where its
windows are compared word by word. A run whose minimiser occurs nowhere else can't
hold a repeated window, so its text never travels.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.hashing import span_hashes

#: Words of the groups whose hashes compete to be a window's minimiser.
GROUP_WORDS = 6

#: Windows under a minimiser with more runs than this are dealt out one by one, by their own hash.
CROWDED = 20_000

#: Bytes of text worked on together.
SHARD_BYTES = 4 << 20

SETTLED = "minimiser long, salt long, document long, content long, start int, windows int, packed binary"
REMOVED = "document long, content long, start int, windows int"


def word_bounds(joined: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text joined by single spaces start and end."""
    if not joined:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20)
    return np.append(0, spaces + 1), np.append(spaces, len(joined))


def joined_words(text: str | None) -> bytes:
    return b" ".join((text or "").encode("utf-8", "surrogatepass").split())


def window_runs(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive windows of `size` words with one minimiser: (text number, start word, windows, minimiser).

    A minimiser that stands twice in a text begins two runs, so equal windows are never in the same run.
    """
    joined = b" ".join(texts)
    group = min(GROUP_WORDS, size)
    starts, ends = word_bounds(joined)
    counts = np.array([t.count(b" ") + 1 for t in texts], np.int64)  # an empty text takes one place too
    if len(starts) < size:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    hashes = span_hashes(joined, starts[: len(starts) - group + 1], ends[group - 1 :])
    best = np.arange(len(hashes))  # the leftmost smallest hash among the groups from here on
    span, wanted = 1, size - group + 1
    while span < wanted:
        step = min(span, wanted - span)
        here, later = best[:-step], best[step:]
        best = np.where(hashes[later] < hashes[here], later, here)
        span += step
    text = np.repeat(np.arange(len(texts)), counts)
    begins = np.cumsum(counts) - counts
    whole = np.flatnonzero(text[: len(best)] == text[size - 1 :])
    if not len(whole):
        return tuple(np.empty(0, np.int64) for _ in range(4))
    new = np.append(True, (np.diff(whole) > 1) | (np.diff(text[whole]) > 0) | (np.diff(best[whole]) > 0))
    at = np.flatnonzero(new)
    run = whole[at]
    return text[run], run - begins[text[run]], np.diff(np.append(at, len(whole))), hashes[best[run]].view(np.int64)


def joined_shards(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """The texts with their words joined by single spaces, some at a time: (number of the first, texts)."""
    first, shard, size = 0, [], 0
    for i, text in enumerate(texts, 1):
        shard.append(joined_words(text.as_py()))
        size += len(shard[-1])
        if size >= SHARD_BYTES or i == len(texts):
            yield first, shard
            first, shard, size = i, [], 0


@dataclass
class Runs:
    """Runs of windows whose words all stand in one text of words joined by single spaces."""

    joined: bytes
    first_word: np.ndarray  #: Number of each run's first word in `joined`.
    windows: np.ndarray
    document: np.ndarray
    start: np.ndarray  #: Number of each run's first word in its document.

    def stretches(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Cut the runs where windows that also start earlier among these runs meet windows that don't.

        Returns (run, first window in it, windows, whether they start earlier too) per stretch.
        Equal windows are found by hash and then compared word by word; should two
        different windows ever share a hash, they count as not repeated here.
        """
        starts, ends = word_bounds(self.joined)
        run = np.repeat(np.arange(len(self.windows)), self.windows)
        inside = np.arange(len(run)) - np.repeat(np.cumsum(self.windows) - self.windows, self.windows)
        word, place = self.first_word[run] + inside, self.start[run] + inside
        hashes = span_hashes(self.joined, starts[word], ends[word + size - 1])
        order = np.lexsort((place, self.document[run], hashes))
        new = np.append(True, np.diff(hashes[order]) != 0)[: len(order)]
        first = np.empty_like(order)
        first[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        later = (self.document[run] != self.document[run[first]]) | (place != place[first])
        # Stretches that repeat one earlier stretch word for word are compared as a whole.
        shift = np.where(later, word[first] - word, 0)
        cuts = (np.diff(run) != 0) | (np.diff(later) != 0) | (np.diff(shift) != 0)
        begin = np.flatnonzero(np.append(True, cuts)[: len(run)])
        count = np.diff(np.append(begin, len(run)))
        there = word[first[begin]]
        spans = zip(*(x.tolist() for x in (
            starts[word[begin]], ends[word[begin] + count + size - 2], starts[there], ends[there + np.where(later[begin], count, 1) + size - 2]
        )))
        same = np.array([self.joined[a:b] == self.joined[c:d] for a, b, c, d in spans], bool)
        return run[begin], inside[begin], count, later[begin] & same


def _record_batch(rows: list[tuple], columns: str) -> pa.RecordBatch:
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string()}
    fields = [column.split(" ") for column in columns.split(", ")]
    values = zip(*rows) if rows else [[]] * len(fields)
    return pa.record_batch([pa.array(v, types[t]) for v, (_, t) in zip(values, fields)], names=[n for n, _ in fields])


def without_repeats(docs: DataFrame, size: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of `docs`: (doc_id, n_words, n_removed, kept_text).

    Words are parted by ASCII white space. A word goes if it lies in a window of `size`
    words (two or more) that also starts earlier: in a document with a smaller id, or
    further up in the same one. All windows are judged on the texts as given. kept_text
    holds the other words, joined by single spaces. Missing texts have no words; a missing
    id counts as the smallest; of rows that share an id, none is earlier than the other.
    """
    rows = docs.select(
        F.col(key).cast("long").alias("doc_id"),
        F.coalesce(F.col(key).cast("long"), F.lit(-(2**63))).alias("document"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
    ).withColumn("content", F.xxhash64("text"))
    row = ["document", "content"]

    def find_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in joined_shards(batch.column(2)):
                number, start, windows, minimiser = window_runs(texts, size)
                ids = [batch.column(i).slice(at, len(texts)).take(pa.array(number)) for i in (0, 1)]
                values = [pa.array(start, pa.int32()), pa.array(windows, pa.int32()), pa.array(minimiser, pa.int64())]
                yield pa.record_batch([*ids, *values], names=[*row, "start", "windows", "minimiser"])

    def settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Settle repeats within each shard of documents, so that copies are merged before they travel.

        Windows that are settled come back without text; the others as packed runs for their
        bucket, or one by one where the bucket is crowded.
        """
        for batch in batches:
            documents, contents = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for at, texts in joined_shards(batch.column(2)):
                shared = batch.column(3).slice(at, len(texts))
                text = np.repeat(np.arange(len(texts)), pc.list_value_length(shared).to_numpy(zero_copy_only=False))
                start, windows, minimiser, crowded = (c.to_numpy(zero_copy_only=False) for c in shared.flatten().flatten())
                words = np.array([t.count(b" ") + 1 for t in texts], np.int64)
                first_word = (np.cumsum(words) - words)[text] + start
                document, content = documents[at + text], contents[at + text]
                runs = Runs(b" ".join(texts), first_word, windows, document, start)
                begins, ends = word_bounds(runs.joined)
                out = []
                columns = (*runs.stretches(size),)
                for run, inside, count, later in zip(*(c.tolist() for c in columns)):
                    row = int(document[run]), int(content[run]), int(start[run]) + inside
                    if later:
                        out.append((int(minimiser[run]), row[1] + row[2] & 0xFFFF, *row, count, None))
                        continue
                    word = int(first_word[run]) + inside
                    for i, n in ((i, 1) for i in range(count)) if crowded[run] else ((0, count),):
                        packed = runs.joined[begins[word + i] : ends[word + i + n + size - 2]]
                        salt = xxhash.xxh64_intdigest(packed) >> 1 if crowded[run] else 0
                        out.append((int(minimiser[run]), salt, row[0], row[1], row[2] + i, n, packed))
                yield _record_batch(out, SETTLED)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find the repeats in each bucket; several whole buckets are compared together."""

        def removed(rows: list[tuple]) -> pa.RecordBatch:
            out = [row[2:6] for row in rows if row[6] is None]
            packed = [row for row in rows if row[6] is not None]
            if packed:
                words = np.array([row[6].count(b" ") + 1 for row in packed])
                document, start, windows = (np.array([row[i] for row in packed], np.int64) for i in (2, 4, 5))
                runs = Runs(b" ".join(row[6] for row in packed), np.cumsum(words) - words, windows, document, start)
                for run, inside, count, later in zip(*(c.tolist() for c in runs.stretches(size))):
                    if later:
                        out.append((*packed[run][2:4], packed[run][4] + inside, count))
            return _record_batch(out, REMOVED)

        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held >= SHARD_BYTES and row[:2] != rows[-1][:2]:
                    yield removed(rows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row[6] or b"")
        yield removed(rows)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text_value, spans in zip(*batch.columns):
                words = joined_words(text_value.as_py()).split()
                kept = np.ones(len(words), bool)
                for span in spans.as_py() or []:
                    kept[span["start"] : span["start"] + span["windows"] + size - 1] = False
                left = [words[i] for i in np.flatnonzero(kept)] if not kept.all() else words
                out.append((doc_id.as_py(), len(words), len(words) - len(left), b" ".join(left).decode("utf-8", "surrogatepass")))
            yield _record_batch(out, "doc_id long, n_words long, n_removed long, kept_text string")

    same = Window.partitionBy("minimiser")
    found = rows.select(*row, "text").mapInArrow(find_runs, "document long, content long, start int, windows int, minimiser long")
    shared = found.withColumn("runs", F.count(F.lit(1)).over(same)).where("runs > 1")
    run = F.struct("start", "windows", "minimiser", (F.col("runs") > CROWDED).alias("crowded"))
    wanted = shared.groupBy(*row).agg(F.collect_list(run).alias("shared_runs"))

    # Both joins deal out the same columns of the documents by the same key, so Spark moves the texts once.
    settled = rows.join(wanted, row, "left").where("shared_runs is not null")
    settled = settled.select(*row, "text", "shared_runs", "doc_id").mapInArrow(settle, SETTLED)
    bucket = ["minimiser", "salt"]
    ordered = settled.repartition(*bucket).sortWithinPartitions(*bucket)
    removed = ordered.mapInArrow(compare, REMOVED)
    spans = removed.groupBy(*row).agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    return rows.join(spans, row, "left").select("doc_id", "text", "spans").mapInArrow(
        keep, "doc_id long, n_words long, n_removed long, kept_text string"
    )
