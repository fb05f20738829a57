"""A store of token ids: raw little-endian ids in shards, each with an index from document key to place.

Documents lie in ascending key order. A shard is one row of a Parquet table, so
any file system that Spark reaches can hold the store: the ids of its documents
as one run of bytes, where each document starts, and a minimal perfect hash with
fingerprints that leads from a key to its document without a search.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.llm.perfect_hash import PerfectHash
from paylens.llm.text_pieces import piece_encoder

#: A shard is closed at the first document that brings it to so many bytes of ids.
SHARD_BYTES = 8 << 20

SHARDS = pa.schema(
    [
        ("part", pa.int32()),  # shards are in order by part, then shard
        ("shard", pa.int32()),
        ("first_key", pa.int64()),
        ("last_key", pa.int64()),
        ("n_tokens", pa.int64()),
        ("id_bytes", pa.int32()),  # width of an id
        ("ids", pa.binary()),  # the raw ids of all documents
        ("ends", pa.binary()),  # int64 per document: ids up to its end
        ("keys", pa.binary()),  # int64 per document; documents without key come first
        ("keyless", pa.int32()),  # how many have no key
        ("index_sizes", pa.list_(pa.int64())),
        ("index_words", pa.binary()),
        ("index_before", pa.binary()),
        ("fingerprints", pa.binary()),
        ("places", pa.binary()),  # uint32 per distinct key, by its number: its first document
    ]
)
SHARD_COLUMNS = (
    "part int, shard int, first_key long, last_key long, n_tokens long, id_bytes int, ids binary, ends binary, "
    "keys binary, keyless int, index_sizes array<long>, index_words binary, index_before binary, "
    "fingerprints binary, places binary"
)


def _shard(part: int, number: int, keys: list[int | None], ids: list[bytes], width: int) -> pa.RecordBatch:
    keyed = np.array([k for k in keys if k is not None], "<i8")
    distinct, first = np.unique(keyed, return_index=True)
    index = PerfectHash.build(distinct)
    places = np.empty(len(distinct), "<u4")
    places[index.numbers(distinct)] = first + len(keys) - len(keyed)
    ends = np.cumsum([len(x) // width for x in ids]).astype("<i8")
    row = {
        "part": part,
        "shard": number,
        "first_key": int(keyed[0]) if len(keyed) else None,
        "last_key": int(keyed[-1]) if len(keyed) else None,
        "n_tokens": int(ends[-1]),
        "id_bytes": width,
        "ids": b"".join(ids),
        "ends": ends.tobytes(),
        "keys": keyed.tobytes(),
        "keyless": len(keys) - len(keyed),
        "index_sizes": index.sizes,
        "index_words": index.words.tobytes(),
        "index_before": index.before.tobytes(),
        "fingerprints": index.fingerprints.tobytes(),
        "places": places.tobytes(),
    }
    return pa.RecordBatch.from_pylist([row], SHARDS)


class Shard:
    """One shard as read back."""

    def __init__(self, row: dict):
        self.ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}")
        self.ends = np.frombuffer(row["ends"], "<i8")
        self.keys = np.frombuffer(row["keys"], "<i8")
        self.keyless = row["keyless"]
        self.places = np.frombuffer(row["places"], "<u4")
        self.index = PerfectHash(
            row["index_sizes"],
            np.frombuffer(row["index_words"], "<u8"),
            np.frombuffer(row["index_before"], "<u4"),
            np.frombuffer(row["fingerprints"], "<u4"),
        )

    def first_places(self, keys: np.ndarray) -> np.ndarray:
        """The first document of each key, or -1 for a key that the shard doesn't hold."""
        numbers = self.index.find(keys)
        return np.where(numbers < 0, -1, self.places[numbers].astype(np.int64)) if len(self.places) else numbers

    def document(self, place: int) -> tuple[int, np.ndarray]:
        """Where the document at a place starts in the shard, and its ids."""
        start = int(self.ends[place - 1]) if place else 0
        return start, self.ids[start : int(self.ends[place])]


def write_store(
    docs: DataFrame, folder: str, tokenizer_json: str, end_id: int = 0, key: str = "doc_id", text: str = "text"
) -> None:
    """Encode every whole text, append `end_id` to each document, and write the store into a new folder.

    A missing or empty text holds only the end id. Repeated keys stay, side by side;
    documents without key stand first and are read with the others but can't be looked up.
    """

    def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_json)
        part, number, keys, ids, size = TaskContext.get().partitionId(), 0, [], [], 0
        end = encoder.pack([end_id])
        for batch in batches:
            for k, packed in zip(batch.column(0).to_pylist(), encoder.encode_all(t.as_py() for t in batch.column(1))):
                keys.append(k)
                ids.append(packed + end)
                size += len(ids[-1])
                if size >= SHARD_BYTES:
                    yield _shard(part, number, keys, ids, encoder.width)
                    number, keys, ids, size = number + 1, [], [], 0
        if keys:
            yield _shard(part, number, keys, ids, encoder.width)

    keyed = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    ordered = keyed.repartitionByRange("key", F.xxhash64("text")).sortWithinPartitions("key", F.xxhash64("text"))
    store = ordered.mapInArrow(shards, SHARD_COLUMNS)
    # Small row groups, so that a reader holds a few shards at a time.
    store.write.option("compression", "zstd").option("parquet.block.size", 2 * SHARD_BYTES).parquet(folder)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a store: (doc_id, start, n_tokens, ids_crc32).

    start counts the ids of all documents before it; ids_crc32 is the CRC-32 of its ids,
    end id included, as little-endian unsigned 32-bit integers. Places come from the index.
    """

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard, out = Shard(row), []
                places = shard.first_places(shard.keys)
                places += np.arange(len(places)) - np.searchsorted(shard.keys, shard.keys)  # repeats follow the first
                for k, place in zip([None] * shard.keyless + shard.keys.tolist(), [*range(shard.keyless), *places.tolist()]):
                    start, ids = shard.document(place)
                    out.append((row["part"], row["shard"], k, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                types = [pa.int32(), pa.int32(), *[pa.int64()] * 4]
                names = ["part", "shard", "doc_id", "start", "n_tokens", "ids_crc32"]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    store = spark.read.schema(SHARD_COLUMNS).parquet(folder)
    parts = store.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = store.select("part", "shard", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)).alias("shard_start"))
    starts = starts.join(parts, "part")
    rows = store.mapInArrow(
        documents, "part int, shard int, doc_id long, start long, n_tokens long, ids_crc32 long"
    )
    return rows.join(starts, ["part", "shard"]).select(
        "doc_id", (F.col("start") + F.col("shard_start") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32"
    )


def look_up(spark: SparkSession, folder: str, keys: list[int]) -> DataFrame:
    """(doc_id, ids) of the documents with the given keys, each found through its shard's index.

    Only shards whose key range holds a wanted key are read. Keys that the store lacks give no row.
    """
    wanted = np.unique(np.array(keys, np.int64))

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard, out = Shard(row), []
                for k, place in zip(wanted.tolist(), shard.first_places(wanted).tolist()):
                    while 0 <= place < len(shard.ends) and shard.keys[place - shard.keyless] == k:
                        out.append((k, shard.document(place)[1].tolist()))
                        place += 1
                yield pa.record_batch(
                    [pa.array([k for k, _ in out], pa.int64()), pa.array([i for _, i in out], pa.list_(pa.int64()))],
                    names=["doc_id", "ids"],
                )

    within = F.exists(
        F.array(*[F.lit(k) for k in wanted.tolist()]).cast("array<long>"),
        lambda k: (F.col("first_key") <= k) & (k <= F.col("last_key")),
    )
    return spark.read.schema(SHARD_COLUMNS).parquet(folder).where(within).mapInArrow(found, "doc_id long, ids array<long>")
