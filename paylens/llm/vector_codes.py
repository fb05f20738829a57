"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

The parts of a shard of vectors, at one part position, form a trie in lexicographic order:
parts with equal first dimensions share a path. A depth-first walk adds up the distances to
all codebook entries once per shared prefix and picks the nearest entry at each leaf. Only
sums per entry leave a task, so a round of learning sends as little for many vectors as for few.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.llm.storage import stored

#: Components are counted in steps of 1/SCALE; those of LARGEST or more in size have no code.
SCALE = 4096
LARGEST = 4096.0

#: Leaves of a trie visited at a time.
LEAVES = 4096


@dataclass
class Codes:
    """The code of every vector, and the codebooks as integers of shape (part, entry, dimension)."""

    vectors: DataFrame
    codebooks: np.ndarray


class Trie:
    """Distinct parts in lexicographic order, with the number of vectors that hold each."""

    def __init__(self, parts: np.ndarray, weights: np.ndarray):
        self.parts, self.weights = parts, weights
        # Whether a part leaves the path of the part before it at or above each dimension.
        self.opens = np.ones(parts.shape, bool)
        self.opens[1:] = np.logical_or.accumulate(parts[1:] != parts[:-1], axis=1)

    @classmethod
    def of(cls, rows: np.ndarray) -> tuple[Trie, np.ndarray]:
        """The trie of the rows, and the leaf of each row."""
        order = np.lexsort(rows.T[::-1])
        first = np.ones(len(rows), bool)
        first[1:] = (rows[order[1:]] != rows[order[:-1]]).any(axis=1)
        leaf = np.empty(len(rows), np.int32)
        leaf[order] = np.cumsum(first) - 1
        return cls(rows[order[first]], np.bincount(leaf)), leaf

    def nearest(self, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each leaf, the lower one of equals, and its squared distance."""
        entry, error = np.empty(len(self.parts), np.int64), np.empty(len(self.parts), np.int64)
        path = np.zeros((self.parts.shape[1], 1, len(codebook)), np.int64)  # distances down to the leaf visited last
        for start in range(0, len(self.parts), LEAVES):
            some = slice(start, start + LEAVES)
            values, opens = self.parts[some], self.opens[some]
            above, parent = np.zeros((1, len(codebook)), np.int64), np.zeros(len(values), np.int64)
            for depth in range(values.shape[1]):
                new = opens[:, depth]
                steps = values[new, depth][:, None] - codebook[:, depth]
                nodes = np.concatenate([path[depth], above[parent[new]] + steps * steps])
                parent = np.cumsum(new)
                above, path[depth] = nodes, nodes[parent[-1]]
            distances = above[parent]
            entry[some] = distances.argmin(axis=1)
            error[some] = distances.min(axis=1)
        return entry, error


def _shard(batch: pa.RecordBatch, parts: int) -> pa.RecordBatch:
    """One row for a batch of vectors: their ids and labels, and for each part position its trie and their leaves."""
    vectors = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)
    tries = [Trie.of(rows) for rows in np.split(np.floor(vectors * SCALE).astype(np.int64), parts, axis=1)]
    whole = [0, batch.num_rows]
    return pa.RecordBatch.from_pydict({
        "ids": pa.ListArray.from_arrays(whole, batch["vec_id"]),
        "labels": pa.ListArray.from_arrays(whole, batch["label"]),
        "parts": [[trie.parts.astype("<i4").tobytes() for trie, _ in tries]],
        "weights": [[trie.weights.astype("<i4").tobytes() for trie, _ in tries]],
        "leaves": [[leaf.astype("<i4").tobytes() for _, leaf in tries]],
    })


def _tries(batch: pa.RecordBatch, dimensions: int) -> Iterator[tuple[int, list[Trie]]]:
    for row, (parts, weights) in enumerate(zip(batch["parts"].to_pylist(), batch["weights"].to_pylist(), strict=True)):
        yield row, [
            Trie(np.frombuffer(p, "<i4").reshape(-1, dimensions).astype(np.int64), np.frombuffer(w, "<i4").astype(np.int64))
            for p, w in zip(parts, weights, strict=True)
        ]


def _learned(shards: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with every entry moved to the rounded-down mean of the parts nearest to it."""
    parts, entries, dimensions = codebooks.shape

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, members = np.zeros(codebooks.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for _, tries in _tries(batch, dimensions):
                for part, trie in enumerate(tries):
                    entry, _ = trie.nearest(codebooks[part])
                    for e in np.unique(entry):
                        mine = entry == e
                        totals[part, e] += trie.weights[mine] @ trie.parts[mine]
                        members[part, e] += trie.weights[mine].sum()
        part, entry = np.nonzero(members)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(part, pa.int32()),
            "entry": pa.array(entry, pa.int32()),
            "members": members[part, entry],
            "total": pa.array(totals[part, entry].tolist(), pa.list_(pa.int64())),
        })

    found = shards.select("parts", "weights").mapInArrow(sums, "part int, entry int, members long, total array<long>")
    found = found.select("part", "entry", "members", F.posexplode("total").alias("dimension", "total"))
    moved = codebooks.copy()
    # At most one row for each number in the codebooks.
    for row in found.groupBy("part", "entry", "dimension").agg(F.sum("total"), F.sum("members")).collect():
        part, entry, dimension, total, members = row
        moved[part, entry, dimension] = total // members
    return moved


def _coded(shards: DataFrame, codebooks: np.ndarray, id_type: T.DataType, label_type: T.DataType) -> DataFrame:
    """(vec_id, label, code, error) of every vector."""

    def codes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = batch["leaves"].to_pylist()
            for row, tries in _tries(batch, codebooks.shape[2]):
                entries, error = [], 0
                for part, trie in enumerate(tries):
                    entry, distance = trie.nearest(codebooks[part])
                    leaf = np.frombuffer(leaves[row][part], "<i4")
                    entries.append(entry[leaf].astype(np.uint8))
                    error = error + distance[leaf]
                code, width = np.stack(entries, axis=1).tobytes().hex(), 2 * len(tries)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch["ids"][row].values,
                    "label": batch["labels"][row].values,
                    "code": [code[i : i + width] for i in range(0, len(code), width)],
                    "error": error,
                })

    fields = [("vec_id", id_type), ("label", label_type), ("code", T.StringType()), ("error", T.LongType())]
    return shards.mapInArrow(codes, T.StructType([T.StructField(*f) for f in fields]))


def compress(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
) -> Codes:
    """Cut every vector into equal `parts` and code each part with one of up to 256 `entries`.

    The codebooks start from the vectors with the smallest ids (of equal ids, the smaller
    vector first; missing ids last) and are fitted to all vectors in so many rounds. Returns
    (vec_id, code, error, label_error) per vector: error is its squared distance in steps
    of 1/4096, label_error the sum of that over all vectors with its label, missing labels
    together. Left out are missing vectors, those with a component that is missing, not finite,
    or 4096 or more in size, and those not of the most common length that has equal parts.
    With fewer vectors than entries, each vector is an entry; repeated rows all have a code.
    """
    usable = vectors.select(
        F.col(key).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"), F.col(label).alias("label")
    ).where(F.forall("vector", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False))))
    lengths = usable.groupBy(F.size("vector").alias("length")).count().where((F.col("length") > 0) & (F.col("length") % parts == 0))
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    length = common["length"] if common else parts
    usable = usable.where(F.size("vector") == length)

    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    start = np.floor(np.array([r[0] for r in first]).reshape(-1, length) * SCALE).astype(np.int64)
    codebooks = start.reshape(-1, parts, length // parts).swapaxes(0, 1)

    id_type, label_type = usable.schema["vec_id"].dataType, usable.schema["label"].dataType
    of_parts = T.ArrayType(T.BinaryType())
    fields = [("ids", T.ArrayType(id_type)), ("labels", T.ArrayType(label_type)), ("parts", of_parts), ("weights", of_parts), ("leaves", of_parts)]
    shards = stored(
        usable.mapInArrow(lambda batches: (_shard(b, parts) for b in batches if b.num_rows), T.StructType([T.StructField(*f) for f in fields])),
        "vector-tries",
    )
    if len(first):
        for _ in range(rounds):
            codebooks = _learned(shards, codebooks)

    coded = stored(_coded(shards, codebooks, id_type, label_type), "vector-codes")
    of_label = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    result = coded.join(of_label, coded["label"].eqNullSafe(of_label["label"]))
    return Codes(result.select("vec_id", "code", "error", "label_error"), codebooks)
