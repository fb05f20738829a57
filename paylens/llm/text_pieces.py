"""Encode whole texts with a byte-level BPE tokenizer, each distinct piece once per Python worker.

Such a tokenizer encodes a text piece by piece, and a space that does not stand
between other white space always begins a new piece. A text can therefore be cut
before such spaces, and the ids of its pieces joined are the ids of the text.
Pieces repeat, so a bounded cache answers most of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: A space before which the text cannot be cut.
SPACE_INSIDE_RUN = re.compile(r"\s \s")

#: White space to Python but ordinary characters to the tokenizer.
SEPARATORS = re.compile(r"[\x1c-\x1f]")

#: Pieces kept per worker. A full cache stays as it is: the common pieces come early.
CACHE_PIECES = 1_000_000

#: New pieces given to the tokenizer at a time, and characters of text whose pieces are held at a time.
PIECES_PER_CALL = 200
GROUP_CHARACTERS = 1_000_000

#: Rows whose ids are held at a time.
ROWS_PER_BATCH = 1_000


def small_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ROWS_PER_BATCH."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_PER_BATCH):
            yield batch.slice(start, ROWS_PER_BATCH)


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON, read where the job starts and sent to the workers with the code."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class PieceEncoder:
    """Ids of texts as little-endian unsigned integers of `width` bytes, by the tokenizers library."""

    kept_pieces = CACHE_PIECES

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.width = 2 if max(self.vocabulary.values()) < 1 << 16 else 4
        self.dtype = np.dtype(f"<u{self.width}")
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("(" + "|".join(map(re.escape, added)) + ")" if added else r"(?!)")
        self.token_bytes = np.zeros(max(self.vocabulary.values()) + 1, np.int64)
        # In the vocabulary one character stands for one byte.
        self.token_bytes[list(self.vocabulary.values())] = list(map(len, self.vocabulary))
        self.after_space: dict[str, bytes] = {}

    def pack(self, ids) -> bytes:
        return np.array(ids, self.dtype).tobytes()

    def encode_whole(self, text: str) -> bytes:
        return self.pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of each piece with a space before it. Plain pieces are encoded as one text, which is
        then cut where the bytes of its tokens reach the end of a piece."""
        plain = [p for p in pieces if p and not (p[0].isspace() or p[-1].isspace() or self.added.search(p))]
        found = {p: self.encode_whole(" " + p) for p in set(pieces).difference(plain)}
        for i in range(0, len(plain), PIECES_PER_CALL):
            some = plain[i : i + PIECES_PER_CALL]
            ids = np.array(self.tokenizer.encode_batch_fast([" " + " ".join(some)], add_special_tokens=False)[0].ids)
            piece_ends = np.cumsum([len(p.encode()) + 1 for p in some])
            ends = (np.searchsorted(np.cumsum(self.token_bytes[ids]), piece_ends) + 1) * self.width
            packed, start = self.pack(ids), 0
            for piece, end in zip(some, ends.tolist(), strict=True):
                found[piece] = packed[start:end]
                start = end
        return found

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text, packed; none for a missing or empty text."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The packed ids of each text, in order. The new pieces of many texts are encoded together."""
        group, size = [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size >= GROUP_CHARACTERS:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> Iterator[bytes]:
        known = self.after_space
        cut: list[tuple[list[str], list[bytes | None], list[int]] | None] = []
        new: set[str] = set()
        for text in texts:
            if SPACE_INSIDE_RUN.search(text) or SEPARATORS.search(text):
                cut.append(None)
                continue
            pieces = text.split(" ")
            packed = [self.encode_whole(pieces[0]), *map(known.get, islice(pieces, 1, None))]
            gaps, at = [], -1
            for _ in range(packed.count(None)):
                at = packed.index(None, at + 1)
                gaps.append(at)
            new.update([pieces[i] for i in gaps])
            cut.append((pieces, packed, gaps))
        found = self.encode_pieces(list(new)) if new else {}
        if len(known) + len(found) <= self.kept_pieces:
            known.update(found)
        for text, parts in zip(texts, cut, strict=True):
            if parts is None:
                yield self.encode_whole(text)
                continue
            pieces, packed, gaps = parts
            for i in gaps:
                packed[i] = found[pieces[i]]
            yield b"".join(packed)


@lru_cache(maxsize=1)
def piece_encoder(tokenizer_json: str) -> PieceEncoder:
    return PieceEncoder(tokenizer_json)
