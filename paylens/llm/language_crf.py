"""Name the language of every word, and so of every text, with a linear-chain conditional random field.

Each word scores the languages by its letter trigrams, its first and last letters and
the word itself where training knew it; learned transitions say how rarely a text
switches. Forward-backward gives each word's language probabilities given its whole
text, so texts that switch languages are labelled part by part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.hashing import span_hashes
from paylens.llm.splits import held_out
from paylens.llm.storage import stored

UNDETERMINED = "und"

#: The classifier learns from about so many labelled rows, equally many of each language, and of
#: each row from so many consecutive words and bytes.
TRAINING_ROWS = 2_000
TRAINING_WORDS = 120
TRAINING_BYTES = 4_000

#: Words of a training chain; a chain joins pieces of several rows, so that it switches languages.
CHAIN_WORDS = 48
PIECE_WORDS = 16

EPOCHS = 6
CHAINS_PER_STEP = 64
STEP_SIZE = 0.2

#: Rows of each table of feature weights; row 0 stays zero.
ROWS = 1 << 16

#: Letters of texts worked on together times languages; each takes about 25 bytes of memory on the way.
SHARD_SCORES = 1 << 21

#: ASCII other than letters parts words.
LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def letters_of(text: str | None) -> bytes:
    """The words of a text in lower case, joined by single spaces."""
    return b" ".join((text or "").lower().encode("utf-8", "surrogatepass").translate(LETTERS).split())


@dataclass
class WordFeatures:
    """Rows of the weight tables that each word of a text switches on."""

    trigrams: np.ndarray  #: One per letter.
    first: np.ndarray  #: Each word's first trigram.
    words: np.ndarray  #: Per word: start of the word, end of the word, the word itself.

    @classmethod
    def of(cls, joined: bytes) -> WordFeatures:
        """`joined` holds words joined by single spaces."""
        padded = b" " + joined + b"  "
        codes = np.frombuffer(padded, np.uint8).astype(np.uint32)
        triples = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(2654435761) >> np.uint32(16)
        triples[codes[1:-1] == 0x20] = 0
        spaces = np.flatnonzero(codes[: len(joined) + 2] == 0x20)
        starts, ends = spaces[:-1] + 1, spaces[1:]
        long = ends - starts >= 3
        affixes = [
            np.where(long, span_hashes(padded, a, b) % np.uint64(ROWS), np.uint64(0))
            for a, b in ((starts - 1, np.minimum(starts + 3, ends)), (np.maximum(ends - 3, starts), ends + 1))
        ]
        whole = span_hashes(padded, starts, ends) % np.uint64(ROWS)
        return cls(triples.astype(np.int64)[: len(joined) + 1], starts - 1, np.stack([*affixes, whole]).astype(np.int64))


@dataclass
class LanguageField:
    """A trained field: tables of feature weights (table, row, language) and transitions (from, to)."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: WordFeatures) -> np.ndarray:
        """Each word's score for each language."""
        total = np.add.reduceat(self.weights[0][features.trigrams], features.first, axis=0)
        for table, rows in zip(self.weights[1:], features.words):
            total += table[rows]
        return total

    @property
    def shard_bytes(self) -> int:
        """Letters of texts worked on together."""
        return SHARD_SCORES // max(4, len(self.languages))

    def _onward(self, states: np.ndarray, fresh: np.ndarray, backward: bool = False) -> np.ndarray:
        """States of blocks of words carried over one transition; a new text (`fresh`) forgets the one before."""
        step = np.exp(self.transitions - self.transitions.max())
        moved = states @ (step.T if backward else step)
        moved[fresh] = states[fresh].sum(axis=-1, keepdims=True)
        return moved

    def _effects(self, evidence: np.ndarray, fresh: np.ndarray, count: int) -> np.ndarray:
        """What each block makes of any state before it, as one matrix per block. Words after `count` are filling."""
        effect = np.tile(np.eye(evidence.shape[2]), (len(evidence), 1, 1))
        filled = count - (len(evidence) - 1) * evidence.shape[1]
        for t in range(evidence.shape[1]):
            real = slice(None if t < filled else -1)
            effect[real] = _scaled(self._onward(effect[real], fresh[real, t]) * evidence[real, t, None, :])
        return effect

    def _blocks(self, scores: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words' evidence for each language and where texts begin, in equal blocks of words."""
        count, size = scores.shape
        length = max(1, int(count**0.5))
        blocks = -(-count // length)
        evidence = np.ones((blocks * length, size))
        evidence[:count] = np.exp(scores - scores.max(axis=1, keepdims=True))
        fresh = np.zeros(blocks * length, bool)
        fresh[text_starts] = True
        return evidence.reshape(blocks, length, size), fresh.reshape(blocks, length)

    def word_probabilities(self, scores: np.ndarray, text_starts: np.ndarray, before: np.ndarray | None = None, after: np.ndarray | None = None) -> np.ndarray:
        """Forward-backward over many texts at once: each word's language probabilities given its text.

        The words are cut into equal blocks. Each block's effect on whatever comes before it
        is a small matrix; a short walk over these matrices gives the state at every block's
        edges, from which all blocks are then filled in side by side. The result is exact.
        `before` and `after` are the states around the words, where they are a piece of a text.
        """
        count, size = scores.shape
        evidence, fresh = self._blocks(scores, text_starts)
        blocks, length, _ = evidence.shape
        effect = self._effects(evidence, fresh, count)
        starts, ends = np.ones((blocks, size)), np.ones((blocks, size))
        starts[0] = 1 if before is None else before
        ends[-1] = 1 if after is None else after
        for b in range(1, blocks):
            starts[b] = _scaled((starts[b - 1] @ effect[b - 1])[None])[0]
            ends[-b - 1] = _scaled((effect[-b] @ ends[-b])[None])[0]

        forward = np.empty((blocks, length, size))
        state = starts
        for t in range(length):
            state = _scaled(self._onward(state, fresh[:, t]) * evidence[:, t])
            forward[:, t] = state
        state = ends
        for t in reversed(range(length)):
            forward[:, t] *= state
            real = slice(None if t < count - (blocks - 1) * length else -1)
            state[real] = _scaled(self._onward(evidence[real, t] * state[real], fresh[real, t], backward=True))
        return _scaled(forward.reshape(-1, size)[:count])

    def language_totals(self, joined: bytes, piece_bytes: int) -> np.ndarray:
        """The words of one text in each language, by probability, worked out a piece at a time.

        A first walk finds what each piece makes of the state before it, a second one fills the pieces in.
        """
        pieces, at = [], 0
        while at < len(joined):
            end = joined.find(b" ", at + piece_bytes)
            pieces.append(joined[at : end if end >= 0 else len(joined)])
            at += len(pieces[-1]) + 1
        effects = []
        for i, piece in enumerate(pieces):
            effect = np.eye(len(self.languages))
            for of_block in self._effects(*self._blocks(self.scores(WordFeatures.of(piece)), np.arange(i == 0)), piece.count(b" ") + 1):
                effect = _scaled((effect @ of_block)[None])[0]
            effects.append(effect)
        before, after = [np.ones(len(self.languages))], [np.ones(len(self.languages))]
        for left, right in zip(effects[:-1], effects[:0:-1]):
            before.append(_scaled((before[-1] @ left)[None])[0])
            after.append(_scaled((right @ after[-1])[None])[0])
        total = np.zeros(len(self.languages))
        for i, (piece, start, end) in enumerate(zip(pieces, before, reversed(after))):
            total += self.word_probabilities(self.scores(WordFeatures.of(piece)), np.arange(i == 0), start, end).sum(axis=0)
        return total


def _scaled(x: np.ndarray) -> np.ndarray:
    """Each entry of the first axis made to sum to one."""
    return x / x.sum(axis=tuple(range(1, x.ndim)), keepdims=True)


def _training_chains(rows: list[tuple[str, bytes]], languages: list[str], rng) -> tuple[list[bytes], np.ndarray]:
    """Chains of CHAIN_WORDS words made of pieces of rows in random order, and each word's language."""
    pieces = []
    for language, joined in rows:
        words = joined.split()
        pieces += [(languages.index(language), words[i : i + PIECE_WORDS]) for i in range(0, len(words), PIECE_WORDS)]
    words, labels = [], []
    for i in rng.permutation(len(pieces)):
        words += pieces[i][1]
        labels += [pieces[i][0]] * len(pieces[i][1])
    if len(words) < CHAIN_WORDS:  # a tiny sample is repeated to fill one chain
        repeats = -(-CHAIN_WORDS // max(1, len(words)))
        words, labels = words * repeats, labels * repeats
    whole = len(words) // CHAIN_WORDS * CHAIN_WORDS
    chains = [b" ".join(words[i : i + CHAIN_WORDS]) for i in range(0, whole, CHAIN_WORDS)]
    return chains, np.array(labels[:whole]).reshape(-1, CHAIN_WORDS)


def train(rows: list[tuple[str, bytes]], seed: int = 7) -> LanguageField:
    """Fit a field to (language, words joined by spaces) rows by stochastic gradient ascent."""
    rows = [(language, joined) for language, joined in rows if joined]
    languages = sorted({language for language, _ in rows})
    size = len(languages)
    field = LanguageField(languages, np.zeros((4, ROWS, size)), np.zeros((size, size)))
    if size < 2:
        return field
    rng = np.random.default_rng(seed)
    squares = [np.full(field.weights.shape, 1e-6), np.full((size, size), 1e-6)]
    for _ in range(EPOCHS):
        chains, labels = _training_chains(rows, languages, rng)
        for at in range(0, len(chains), CHAINS_PER_STEP):
            truth = labels[at : at + CHAINS_PER_STEP]
            features = WordFeatures.of(b" ".join(chains[at : at + CHAINS_PER_STEP]))
            scores = field.scores(features).reshape(*truth.shape, size)
            words, moves = _chain_gradient(scores, field.transitions, truth)
            words = words.reshape(-1, size)
            of_letter = np.repeat(np.arange(len(words)), np.diff(np.append(features.first, len(features.trigrams))))
            change = np.empty_like(field.weights)
            for language in range(size):
                change[0, :, language] = np.bincount(features.trigrams, words[of_letter, language], ROWS)
                for table in (1, 2, 3):
                    change[table, :, language] = np.bincount(features.words[table - 1], words[:, language], ROWS)
            change[:, 0] = 0
            for value, gradient, square in zip((field.weights, field.transitions), (change, moves), squares):
                square += gradient**2
                value += STEP_SIZE * gradient / np.sqrt(square)
    return field


def _chain_gradient(scores: np.ndarray, transitions: np.ndarray, truth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How the log-likelihood of chains of one length changes with the scores and with the transitions."""
    chains, length, size = scores.shape
    evidence = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(transitions)
    forward, backward = np.empty_like(evidence), np.ones_like(evidence)
    forward[:, 0] = evidence[:, 0] / evidence[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        state = forward[:, t - 1] @ step * evidence[:, t]
        forward[:, t] = state / state.sum(axis=1, keepdims=True)
        state = (evidence[:, -t] * backward[:, -t]) @ step.T
        backward[:, -t - 1] = state / state.sum(axis=1, keepdims=True)
    single = forward * backward
    single /= single.sum(axis=2, keepdims=True)
    double = forward[:, :-1, :, None] * step * (evidence * backward)[:, 1:, None, :]
    double /= double.sum(axis=(2, 3), keepdims=True)
    moves = np.zeros((size, size))
    np.add.at(moves, (truth[:, :-1], truth[:, 1:]), 1)
    return np.eye(size)[truth] - single, moves - double.sum(axis=(0, 1))


def training_rows(docs: DataFrame, may_learn: Column, key: str, text: str, language: str) -> list[tuple[str, bytes]]:
    """A bounded pseudo-random sample of the labelled rows, as many of each language: (language, some of its words)."""
    labelled = docs.where(may_learn & F.col(language).isNotNull() & F.col(text).isNotNull())
    labelled = labelled.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"), F.col(language).cast("string").alias("language"))
    counts = stored(labelled.groupBy("language").count(), "language-counts")
    rows_each = -(-TRAINING_ROWS // max(1, counts.count()))
    # Rows are taken by the hash of their id. Of a common language only the lowest hashes can be among them.
    place = F.xxhash64("id") / F.lit(2.0**64) + 0.5
    near = labelled.select("id", "language").join(F.broadcast(counts), "language").where(place * F.col("count") <= 3 * rows_each)
    turn = F.row_number().over(Window.partitionBy("language").orderBy(F.xxhash64("id"), "id"))
    chosen = near.withColumn("turn", turn).where(F.col("turn") <= rows_each).select("id", "language").distinct()
    words = F.split("text", r"[\x20\x09-\x0D]+")
    first = F.pmod(F.xxhash64("text"), F.greatest(F.size(words) - TRAINING_WORDS, F.lit(0)) + 1) + 1
    some = F.left(F.array_join(F.slice(words, first.cast("int"), TRAINING_WORDS), " "), F.lit(TRAINING_BYTES))
    sample = labelled.join(F.broadcast(chosen), ["id", "language"], "left_semi")
    sample = sample.select("language", some, "id").limit(2 * TRAINING_ROWS)  # ids may repeat
    return [(r[0], letters_of(r[1])) for r in sorted(sample.collect(), key=lambda r: (r[2], r[0], r[1]))]


def predict(docs: DataFrame, field: LanguageField, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) for every row of `docs`, from its whole text.

    lang_pred is the language with the largest share of the text's words by probability, and
    score that share. A text that is missing or has no letter is `und` with score 0. If nothing
    was learned, all other texts are `und` without a score.
    """

    def labelled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[str, float | None]] = []
            waiting: list[bytes] = []
            size = 0
            for i, (value, has_letter) in enumerate(zip(batch.column(1), batch.column(2)), 1):
                waiting.append(letters_of(value.as_py()) if has_letter.as_py() else b"")
                size += len(waiting[-1])
                if size >= field.shard_bytes or i == batch.num_rows:
                    out += text_languages(field, waiting)
                    waiting, size = [], 0
            names, shares = zip(*out) if out else ((), ())
            yield pa.record_batch(
                [batch.column(0), pa.array(names, pa.string()), pa.array(shares, pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    letter = F.coalesce(F.col(text).cast("string").rlike(r"\p{L}"), F.lit(False))
    keyed = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"), letter)
    return keyed.mapInArrow(labelled, "doc_id long, lang_pred string, score double")


def text_languages(field: LanguageField, texts: list[bytes]) -> list[tuple[str, float | None]]:
    """The main language of each text of words joined by spaces, and its share of the words."""
    if not field.languages:
        return [(UNDETERMINED, None if t else 0.0) for t in texts]
    out = [(UNDETERMINED, 0.0)] * len(texts)
    for i, text in enumerate(texts):
        if len(text) > field.shard_bytes:
            shares = field.language_totals(text, field.shard_bytes // 2) / (text.count(b" ") + 1)
            out[i] = (field.languages[shares.argmax()], min(float(shares.max()), 1.0))
    full = [i for i, t in enumerate(texts) if 0 < len(t) <= field.shard_bytes]
    if not full:
        return out
    counts = np.array([texts[i].count(b" ") + 1 for i in full])
    starts = np.cumsum(counts) - counts
    scores = field.scores(WordFeatures.of(b" ".join(texts[i] for i in full)))
    shares = np.add.reduceat(field.word_probabilities(scores, starts), starts, axis=0) / counts[:, None]
    for i, best, share in zip(full, shares.argmax(axis=1).tolist(), shares.max(axis=1).tolist()):
        out[i] = (field.languages[best], min(share, 1.0))
    return out


def train_on(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> LanguageField:
    return train(training_rows(docs, ~held_out(F.col(key), 5, 0), key, text, language))


def drop_undetermined(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> DataFrame:
    """`docs` without the texts that have no language because they have no letters; all columns stay as they are.

    Rows are judged by their text alone, so rows that share an id may fare differently. Texts
    whose language cannot be told, as nothing was learned, stay.
    """
    found = predict(docs.select(F.xxhash64(text).alias("content"), text), train_on(docs, key, text, language), "content", text)
    rejected = stored(found.where((F.col("lang_pred") == UNDETERMINED) & (F.col("score") == 0)).select("doc_id").distinct(), "rejected-texts")
    return docs.join(rejected, F.xxhash64(docs[text]) == rejected["doc_id"], "left_anti")
