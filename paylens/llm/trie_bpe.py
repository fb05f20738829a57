"""Byte-pair encoding over a trie of distinct words, and decoding.

The encoding of a word is fixed by the last token of each of its prefixes: the
last token is the one suffix of the prefix that the merge rules leave unmerged
with the last token before it. New words are visited in sorted order, which is
depth-first order in their trie, and the last tokens along the current path are
kept, so the encoding of a prefix that many words share is computed once.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from os.path import commonprefix
from sys import intern

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.text_pieces import PieceEncoder, small_batches

#: Remembered answers of `_stay_apart` per worker; a full table is emptied.
PAIRS = 400_000


class TrieEncoder(PieceEncoder):
    """Encodes texts by the tokenizer's vocabulary and merge rules without calling its encoder."""

    kept_pieces = 500_000  # fewer, since the merge rules take memory too

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        model = json.loads(tokenizer_json)["model"]
        self.tokens = {i: t for t, i in self.vocabulary.items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merge_rank = {(a, b): rank for rank, (a, b) in enumerate(merges)}
        self.words = model["vocab"]
        self.longest = max(map(len, self.words))
        self.apart: dict[tuple[str, str], bool] = {}
        byte_of = {c: b for b, c in byte_characters().items()}
        added = {i: t.content for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.bytes_of = [
            added[i].encode() if i in added else bytes(byte_of[c] for c in self.tokens.get(i, ""))
            for i in range(len(self.token_bytes))
        ]
        self.decimals = [str(i) for i in range(len(self.token_bytes))]

    def _merge(self, symbols: list[str]) -> list[str]:
        """Apply the merge rules to a sequence of symbols, lowest rank first."""
        while len(symbols) > 1:
            ranks = [self.merge_rank.get(pair, len(self.merge_rank)) for pair in zip(symbols, symbols[1:])]
            best = min(ranks)
            if best == len(self.merge_rank):
                break
            at = ranks.index(best)
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def _stay_apart(self, last: str, token: str) -> bool:
        """Whether the merge rules encode the two tokens' characters as just these two tokens."""
        if len(self.apart) >= PAIRS:
            self.apart.clear()
        last, token = intern(last), intern(token)  # pairs share the few strings they are made of
        answer = self.apart[last, token] = self._merge(list(last + token)) == ([last, token] if last else [token])
        return answer

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Ids of each distinct word, written in the vocabulary's characters."""
        found, before = {}, ""
        vocabulary, apart, stay_apart = self.words, self.apart, self._stay_apart
        path: list[tuple[str, int]] = [("", 0)]  # for each prefix of the word before: its last token and where that starts
        for word in sorted(words):
            del path[len(commonprefix((before, word))) + 1 :]
            for end in range(len(path), len(word) + 1):
                for start in range(max(0, end - self.longest), end):
                    token = word[start:end]
                    if token in vocabulary:
                        last = path[start][0]
                        known = apart.get((last, token))
                        if known or known is None and stay_apart(last, token):
                            path.append((token, start))
                            break
            ids, end = [], len(word)
            while end:
                token, end = path[end]
                ids.append(self.words[token])
            found[word] = self.pack(ids[::-1])
            before = word
        return found

    def _split(self, text: str) -> list[str | bytes]:
        """The text's words in order; an added token stands as its packed id."""
        out: list[str | bytes] = []
        for part in self.added.split(text):
            if part and self.added.fullmatch(part):
                out.append(self.pack([self.vocabulary[part]]))
            elif part:
                out.extend(word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(part))
        return out

    def encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        split = {p: self._split(" " + p) for p in pieces}
        ids = self.encode_words({w for words in split.values() for w in words if isinstance(w, str)})
        return {p: b"".join([ids[w] if isinstance(w, str) else w for w in words]) for p, words in split.items()}

    def encode_whole(self, text: str) -> bytes:
        words = self._split(text)
        ids = self.encode_words({w for w in words if isinstance(w, str)})
        return b"".join([ids[w] if isinstance(w, str) else w for w in words])

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become U+FFFD."""
        ids = np.frombuffer(packed, self.dtype).tolist()
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it can be seen
    in Latin-1, else the next free one from U+0100 on."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in seen]
    return {b: chr(b) for b in seen} | {b: chr(0x100 + i) for i, b in enumerate(hidden)}


@lru_cache(maxsize=1)
def trie_encoder(tokenizer_json: str) -> TrieEncoder:
    return TrieEncoder(tokenizer_json)


def encode(docs: DataFrame, tokenizer_json: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, ids): the token ids of every whole text; none for a missing or empty text."""

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packed = TrieEncoder(tokenizer_json), []
        for batch in small_batches(batches):
            packed = encoder.encode_all(t.as_py() for t in batch.column(1))
            packed = [np.frombuffer(ids, encoder.dtype).astype(np.int32) for ids in packed]
            yield pa.record_batch([batch.column(0), pa.array(packed, pa.list_(pa.int32()))], names=["doc_id", "ids"])
        # Spark gives this worker to other steps, which need the memory.
        del encoder, packed
        pa.default_memory_pool().release_unused()

    keyed = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return keyed.mapInArrow(encoded, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """(doc_id, text) from the columns doc_id and ids that `encode` returns; missing ids give an empty text."""

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = trie_encoder(tokenizer_json)
        for batch in small_batches(batches):
            texts = [encoder.decode(encoder.pack(ids.as_py() or [])) for ids in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, text string")


def encoding_digests(docs: DataFrame, tokenizer_json: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every whole text: SHA-256 of its decimal ids
    joined by commas, and of the text decoded from these ids. Encodes and decodes in one pass."""

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = trie_encoder(tokenizer_json)
        for batch in small_batches(batches):
            counts, of_ids, of_texts = [], [], []
            for packed in encoder.encode_all(t.as_py() for t in batch.column(1)):
                ids = np.frombuffer(packed, encoder.dtype).tolist()
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(",".join(map(encoder.decimals.__getitem__, ids)).encode()).hexdigest())
                of_texts.append(hashlib.sha256(encoder.decode(packed).encode()).hexdigest())
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_texts, pa.string())]
            yield pa.record_batch(columns, names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    keyed = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return keyed.mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
