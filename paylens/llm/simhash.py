"""Near-duplicate documents by SimHash fingerprints, linked through BK-trees.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the
document's word shingles. Two fingerprints that differ in at most r bits agree on
two of r + 2 blocks of bits, so comparing those that share two blocks misses no
link. Each such bucket is a shard with a BK-tree of its own: children hang on
their Hamming distance to the parent, and a search follows only the edges that
can lead to a fingerprint within the radius.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.exact_dedup import drop_copies
from paylens.llm.storage import stored
from paylens.operators.graph import connected_components

HASH_SEED = 42

#: Fingerprints per tree shard. A larger bucket is split, and every two of its parts meet in one tree.
SHARD = 1000

#: Which of its 8 bits each byte value has set.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit SimHash of a whole text, with A-Z lower-cased; 0 if it has no words.

    Words are parted by ASCII white space. A text of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.append(np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20), len(joined))
    starts = np.append(0, ends[:-1] + 1)
    size = min(shingle_words, len(words))
    hash64 = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    hashes = np.fromiter((hash64(joined[a:b], HASH_SEED) for a, b in spans), "<u8", len(words) - size + 1)
    octets = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(octets[:, i], minlength=256) @ BITS for i in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(
    docs: DataFrame, shingle_words: int, key: str = "doc_id", text: str = "text", content: Column | None = None
) -> DataFrame:
    """(doc_id, bits): the fingerprint of every row of `docs` as a signed long; with `content`, that column too."""
    extra = [] if content is None else [content.alias("content")]

    def computed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = pa.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], pa.int64())
            names = ["doc_id", "bits", "content"][: batch.num_columns]
            yield pa.record_batch([batch.column(0), bits, *batch.columns[2:]], names=names)

    keyed = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"), *extra)
    return keyed.mapInArrow(computed, "doc_id long, bits long" + ", content binary" * len(extra))


class BKTree:
    """Fingerprints by Hamming distance: a node is [fingerprint, {distance: child node}]."""

    def __init__(self):
        self.root: list | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = [value, {}]
            return
        node = self.root
        while True:
            distance = (node[0] ^ value).bit_count()
            if distance not in node[1]:
                node[1][distance] = [value, {}]
                return
            node = node[1][distance]

    def within(self, value: int, radius: int) -> Iterator[int]:
        """The fingerprints at most `radius` bits from `value`."""
        todo = [self.root] if self.root else []
        while todo:
            found, children = todo.pop()
            distance = (found ^ value).bit_count()
            if distance <= radius:
                yield found
            todo += [child for edge, child in children.items() if abs(edge - distance) <= radius]


def spanning_links(values: Iterable[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect what `radius` connects among distinct unsigned fingerprints, at most one for each."""
    tree, parent = BKTree(), {}

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for value in values:
        parent[value] = value
        for near in tree.within(value, radius):
            a, b = top(near), top(value)
            if a != b:
                parent[b] = a
                yield near, value
        tree.add(value)


def block_masks(radius: int) -> list[int]:
    """Signed 64-bit masks of every two of radius + 2 blocks of bits."""
    edges = [64 * i // (radius + 2) for i in range(radius + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(bits: DataFrame, radius: int) -> DataFrame:
    """(src, dst) links that connect all distinct fingerprints of column `bits` at most `radius` bits apart.

    Pairs whose ends are already connected within a bucket are left out, so a group
    of n near copies gives about n links per bucket and not n squared.
    """
    keys = F.array(*[
        F.struct(F.lit(i).alias("pair"), F.col("bits").bitwiseAND(F.lit(m)).alias("shared"))
        for i, m in enumerate(block_masks(radius))
    ])
    buckets = bits.select("bits", F.explode(keys).alias("key")).select("bits", "key.*")
    parts = F.ceil(F.count(F.lit(1)) / SHARD).alias("parts")
    large = stored(buckets.groupBy("pair", "shared").agg(parts).where("parts > 1"), "large-buckets")
    part = F.pmod(F.xxhash64("bits"), F.col("parts"))
    meetings = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
        lambda other: F.least(part, other) * F.col("parts") + F.greatest(part, other),
    )
    placed = buckets.join(large, ["pair", "shared"], "left").select(
        "pair", "shared", "bits", F.explode(F.coalesce(meetings, F.array(F.lit(0).cast("long")))).alias("tree")
    )

    def linked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(groups: Iterable[np.ndarray]) -> pa.RecordBatch:
            values = (group.view(np.uint64).tolist() for group in groups if len(group) > 1)
            links = np.array([link for v in values for link in spanning_links(v, radius)], np.uint64).reshape(-1, 2)
            return pa.record_batch(list(map(pa.array, links.view(np.int64).T)), names=["src", "dst"])

        held = np.empty((4, 0), np.int64)  # the last group may go on in the next batch
        for batch in batches:
            rows = np.hstack([held, np.array([c.to_numpy(zero_copy_only=False) for c in batch.columns], np.int64)])
            changes = np.flatnonzero((np.diff(rows[:3]) != 0).any(axis=0)) + 1
            if len(changes):
                yield found(np.split(rows[3, : changes[-1]], changes[:-1]))
                rows = rows[:, changes[-1] :]
            held = rows
        yield found([held[3]])

    group = ["pair", "shared", "tree"]
    ordered = placed.repartition(*group).sortWithinPartitions(*group).select(*group, "bits")
    return ordered.mapInArrow(linked, "src long, dst long").distinct()


def _with_first(of_docs: DataFrame, first: Column, radius: int) -> DataFrame:
    """`of_docs` with `component_id`, the smallest `first` in the group that links lead to from the row's `bits`."""
    distinct = stored(of_docs.groupBy("bits").agg(F.min(first).alias("first_id")), "distinct-fingerprints")
    labels = connected_components(stored(near_links(distinct.select("bits"), radius), "near-links"))
    linked = distinct.join(labels.withColumnRenamed("user_id", "bits"), "bits").withColumnRenamed("component_id", "label")
    linked = stored(linked, "linked-fingerprints")
    smallest = stored(linked.groupBy("label").agg(F.min("first_id").alias("component_id")), "components")
    moved = linked.join(smallest, "label").select("bits", "component_id")
    named = stored(
        distinct.join(moved, "bits", "left").select("bits", F.coalesce("component_id", "first_id").alias("component_id")),
        "fingerprint-components",
    )
    return of_docs.join(named, "bits")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per row of `docs`: (doc_id, fingerprint, component_id).

    component_id is the smallest id that links of at most `radius` differing bits lead
    to, over any number of steps, the document itself included. Texts without words
    have fingerprint zero and are linked like any other. Rows without id take part,
    but give no component its name unless no row in it has an id.
    """
    of_docs = stored(fingerprints(docs, shingle_words, key, text), "fingerprints")
    return _with_first(of_docs, F.col("doc_id"), radius).select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """`docs` with one document of each near-duplicate group, the one with the smallest id.

    All columns stay as they are. A document is known by its id and its text together, so
    rows that share an id, or have none, are judged each by its own text.
    """
    content = F.unhex(F.md5(F.coalesce(docs[text].cast("string"), F.lit(""))))
    of_docs = stored(fingerprints(docs, shingle_words, key, text, content), "fingerprints")
    document = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "content")
    kept = document.eqNullSafe(F.col("component_id")).alias("kept")
    return drop_copies(docs, docs[key], content, _with_first(of_docs, document, radius).select("doc_id", "content", kept))
