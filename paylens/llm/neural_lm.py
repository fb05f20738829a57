"""Score texts with a log-bilinear neural language model trained by noise-contrastive estimation.

The network predicts a token from vectors of the two before it. Common words have
vectors of their own, as context and as target, and the larger the vocabulary, the
more of them; rarer words share vectors by their ending. These items are dealt into
classes, and the probability of an item is that of its class times its own within the
class, both normalised exactly. Words that share an item have the probability of their
smoothed counts in it. Training reads the counts of all item triples of the corpus
in tasks, each of which improves a copy of the network; the copies are then averaged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from copy import copy
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.storage import stored
from paylens.plans.output import new_run_dir

#: The token after the last word of each text; no word is empty.
END = b""

#: So many words have vectors of their own, and so many more for the vocabulary's size to the power of 2/3.
OWN_WORDS = 1_000
OWN_GROWTH = 2

#: Three item numbers fit into one long.
MOST_ITEMS = 2_000_000

ENDING_BYTES = 3

#: The commonest words, whose counts every task has; the counts of others are joined.
COMMON_WORDS = 100_000

DIMENSIONS = 24
CLASS_NOISE = 64
ITEM_NOISE = 3
STEP_SIZE = 0.2

#: Triples of about so many tokens are merged together, and stored in rows of at most so many.
TOKENS_MERGED = 1_000_000
TRIPLES_STORED = 50_000

#: The triples are dealt into so many rounds, after each of which the copies are averaged.
ROUNDS = 4
TRIPLES_PER_STEP = 512

#: Rows of the network sent together.
ROWS_SENT = 4096

SHARD_TOKENS = 500_000

#: Scoring holds several vectors for each token of a shard, so its shards are smaller.
SCORED_SHARD_TOKENS = 50_000

#: Scores of tokens and choices held together.
SCORES_AT_ONCE = 250_000


def tokens_of(text: str | None) -> list[bytes]:
    """The words of a text, parted by ASCII white space and with A-Z lower-cased, and one end."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def token_shards(
    batches: Iterable[pa.RecordBatch], column: int, shard_tokens: int = SHARD_TOKENS
) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    """The tokens of texts, about shard_tokens at a time, with the rows they come from."""
    for batch in batches:
        first, shard, size = 0, [], 0
        for i, text in enumerate(batch.column(column), 1):
            shard.append(tokens_of(text.as_py()))
            size += len(shard[-1])
            if size >= shard_tokens or i == batch.num_rows:
                yield batch.slice(first, len(shard)), shard
                first, shard, size = i, [], 0


@dataclass
class Lexicon:
    """What every task knows of the vocabulary: the commonest words and the items of all others."""

    words: dict[bytes, int]  #: Common word -> its place in the two arrays.
    items: np.ndarray
    log_counts: np.ndarray  #: log10(count + 1)
    endings: dict[bytes, int]

    def look_up(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For all tokens of some texts: place among the common words or -1, item, and start of each text."""
        size = sum(map(len, texts))
        tokens = [t for text in texts for t in text]
        places = np.fromiter(map(self.words.get, tokens, repeat(-1)), np.int64, size)
        items = self.items[places] if len(self.items) else np.zeros(size, np.int64)
        other = np.flatnonzero(places < 0)
        items[other] = [self.endings.get(tokens[i][-ENDING_BYTES:], 0) for i in other.tolist()]
        return places, items, np.cumsum([0, *map(len, texts[:-1])])

    def contexts(self, items: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The items two tokens and one token before each; texts begin as if after two ends."""
        end = self.items[self.words[END]] if END in self.words else 0
        one, two = np.append(end, items[:-1]), np.append([end, end], items[:-2])[: len(items)]
        one[starts] = two[starts] = end
        second = starts + 1
        two[second[second < len(items)]] = end
        return two, one


class Network:
    """Vectors, each with a bias, in one table: items two tokens back, one token back, as target, and classes."""

    def __init__(self, sizes: np.ndarray, seed: int = 5):
        """`sizes` are the smoothed token counts of all items."""
        self.items = len(sizes)
        # Choosing a class and then an item of it costs least if the roots of the items' shares sum to about
        # one in each class: common items then have few others beside them.
        roots = np.sqrt(sizes / sizes.sum())
        self.class_of = np.unique((np.cumsum(roots) - roots / 2).astype(np.int64), return_inverse=True)[1]
        self.widths = np.bincount(self.class_of)
        self.firsts = np.cumsum(self.widths) - self.widths
        self.classes = len(self.widths)
        self.target = 2 * self.items
        self.group = self.target + self.items
        self.rows = np.random.default_rng(seed).normal(0, 0.1, (self.group + self.classes, DIMENSIONS + 1)).astype(np.float32)
        self.rows[: self.target, -1] = 0
        by_class = np.bincount(self.class_of, sizes)
        self.rows[self.target : self.group, -1] = np.log(sizes / by_class[self.class_of])
        self.log_classes = np.log(by_class / by_class.sum()).astype(np.float32)
        self.rows[self.group :, -1] = self.log_classes
        self.class_sums = np.cumsum(by_class / by_class.sum())

    def predicted(self, far: np.ndarray, near: np.ndarray) -> np.ndarray:
        """What contexts say of the next token; the last column meets the biases."""
        out = self.rows.take(far, axis=0)
        out += self.rows.take(self.items + near, axis=0)
        out[:, -1] = 1
        return out

    def choices(self, targets: np.ndarray) -> Iterator[tuple[np.ndarray | slice, slice, np.ndarray]]:
        """Tokens, the table's rows they choose among, and their choice: first of classes, then within each class."""
        classes = self.class_of[targets]
        step = max(1, SCORES_AT_ONCE // self.classes)
        for at in range(0, len(targets), step):
            yield slice(at, at + step), slice(self.group, len(self.rows)), classes[at : at + step]
        order = np.argsort(classes, kind="stable")
        for tokens in np.split(order, np.flatnonzero(np.diff(classes[order])) + 1) if len(order) else []:
            first, width = (int(x[classes[tokens[0]]]) for x in (self.firsts, self.widths))
            rows = slice(self.target + first, self.target + first + width)
            step = max(1, SCORES_AT_ONCE // width)
            for at in range(0, len(tokens), step):
                part = tokens[at : at + step]
                yield part, rows, targets[part] - first

    def log_probabilities(self, far: np.ndarray, near: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """log10 P(item | two items before), normalised over all items."""
        predicted, total = self.predicted(far, near), np.zeros(len(targets))
        for tokens, rows, chosen in self.choices(targets):
            score = predicted[tokens] @ self.rows[rows].T
            if score.max() > 60:  # its exponential would not fit
                score -= score.max(axis=1, keepdims=True)
            own = score[np.arange(len(chosen)), chosen]
            total[tokens] += own - np.log(np.exp(score, out=score).sum(axis=1))
        return total / np.log(10)

    def learn(self, far: np.ndarray, near: np.ndarray, targets: np.ndarray, n: np.ndarray, rng: np.random.Generator, squares: np.ndarray, weights: np.ndarray) -> None:
        """One step of noise-contrastive estimation on counted triples.

        Classes learn to tell each triple's own from classes drawn once for the whole step, by their share
        of the tokens; items learn to tell it from a few items drawn evenly from its class. `squares` sums
        each value's squared gradients, `weights` the tokens that each row learned from.
        """
        predicted = self.predicted(far, near)
        classes = self.class_of[targets]
        draws = (np.arange(CLASS_NOISE) + rng.random(CLASS_NOISE)) / CLASS_NOISE
        noise = self.group + np.minimum(np.searchsorted(self.class_sums, draws), self.classes - 1)
        sizes = self.widths[classes]
        drawn = self.firsts[classes][:, None] + (rng.random((len(n), ITEM_NOISE), np.float32) * sizes[:, None]).astype(np.int64)
        items = self.target + np.column_stack([targets, drawn])
        # All changed rows with the gradients of each, and the tokens these come from.
        rows = np.concatenate([items.ravel(), far, self.items + near, self.group + classes, noise])
        gradient = np.empty((len(rows), DIMENSIONS + 1), np.float32)
        of_items, of_far, of_near, of_classes, of_noise = np.split(gradient, np.cumsum([items.size, len(n), len(n), len(n)]))
        seen = np.concatenate([np.repeat(n, ITEM_NOISE + 1), n, n, n, np.full(CLASS_NOISE, n.sum() / CLASS_NOISE, np.float32)])

        own, others = self.rows.take(self.group + classes, axis=0), self.rows.take(noise, axis=0)
        log_noise = self.log_classes + np.log(np.float32(CLASS_NOISE))
        # How far each is from being told apart: the own class as data, the others as noise.
        missed = n * _sigmoid(log_noise[classes] - np.einsum("ij,ij->i", predicted, own))
        taken = predicted @ others.T
        taken -= log_noise[noise - self.group]
        _sigmoid(taken)
        taken *= -n[:, None]
        np.multiply(missed[:, None], predicted, out=of_classes)
        np.matmul(taken.T, predicted, out=of_noise)

        chosen = self.rows.take(items, axis=0)
        apart = np.einsum("ij,ikj->ik", predicted, chosen) - np.log(ITEM_NOISE / sizes)[:, None].astype(np.float32)
        error = -_sigmoid(apart)
        error[:, 0] += 1
        error *= n[:, None]
        np.multiply(error[:, :, None], predicted[:, None, :], out=of_items.reshape(chosen.shape))
        of_far[:] = missed[:, None] * own + taken @ others + np.einsum("ik,ikj->ij", error, chosen)
        of_far[:, -1] = 0
        of_near[:] = of_far

        rows, gradient, seen = _summed_by_row(rows, gradient, seen)
        weights[rows] += seen
        summed = squares.take(rows, axis=0) + gradient**2
        squares[rows] = summed
        gradient *= STEP_SIZE
        gradient /= np.sqrt(summed, out=summed)
        gradient += self.rows.take(rows, axis=0)
        self.rows[rows] = gradient


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function of x, in its place."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def _summed_by_row(rows: np.ndarray, gradient: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rows with the sums of their gradients and token counts."""
    order = np.argsort(rows.astype(np.int32))  # short integers sort faster
    ordered = rows.take(order)
    new = np.diff(ordered, prepend=-1) > 0
    first = np.flatnonzero(new)
    sums = gradient.take(order[first], axis=0)
    # Most rows occur once; only the gradients of repeated ones are left to add.
    again = np.flatnonzero(~new)
    width = gradient.shape[1]
    at = (np.cumsum(new)[again] - 1)[:, None] * width + np.arange(width)
    np.add.at(sums.reshape(-1), at.ravel(), gradient.take(order[again], axis=0).ravel())
    return ordered[first], sums, np.add.reduceat(n.take(order), first)


@dataclass
class LanguageModel:
    """A trained model. `counts` is a stored table (word, n) of all training tokens."""

    counts: DataFrame
    lexicon: Broadcast
    network: Broadcast
    log_item_size: np.ndarray  #: log10 of the smoothed token count of each item.
    tokens: int
    distinct: int


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) over all tokens of all texts; words are bytes."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in token_shards(batches, 0):
            counts = Counter()
            for tokens in texts:
                counts.update(tokens)
            yield pa.record_batch([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    found = docs.select(F.col(text).cast("string")).mapInArrow(counted, "word binary, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def count_triples(docs: DataFrame, lexicon: Broadcast, n_items: int, tokens: int, text: str = "text") -> DataFrame:
    """How often each three items follow one another in the texts, stored by turn: (triples, n, turn).

    A triple is one long. Each row packs many of them, and their counts, as bytes, so that what Spark
    deals out by part are few long rows instead of one for nearly every token.
    """
    parts = ROUNDS * (1 + tokens // (ROUNDS * TOKENS_MERGED))

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in token_shards(batches, 0):
            _, targets, starts = lexicon.value.look_up(texts)
            far, near = lexicon.value.contexts(targets, starts)
            triples, n = np.unique((far * n_items + near) * n_items + targets, return_counts=True)
            # The high bits of a product with an odd number spread the triples evenly.
            part = (triples.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(parts)
            order = np.argsort(part.astype(np.min_scalar_type(parts)), kind="stable")
            part = part[order].astype(np.int64)
            first = np.flatnonzero(np.diff(part, prepend=-1))
            packed = [[x.tobytes() for x in np.split(values[order], first[1:])] for values in (triples, n)]
            yield pa.record_batch([pa.array(part[first]), *(pa.array(x, pa.binary()) for x in packed)], names=["part", "triples", "n"])

    def merged(table: pa.Table) -> pa.Table:
        triples, n = (np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in table[c]]) for c in ("triples", "n"))
        order = np.argsort(triples, kind="stable")
        triples = triples[order]
        first = np.flatnonzero(np.diff(triples, prepend=-1))
        triples, n = triples[first], np.add.reduceat(n[order], first)
        rows = -(-len(triples) // TRIPLES_STORED)
        packed = [pa.array([values[i::rows].tobytes() for i in range(rows)], pa.binary()) for values in (triples, n)]
        return pa.table([*packed, pa.array([table["part"][0].as_py() % ROUNDS] * rows, pa.int32())], names=["triples", "n", "turn"])

    found = docs.select(F.col(text).cast("string")).mapInArrow(counted, "part long, triples binary, n binary")
    found = found.groupBy("part").applyInArrow(merged, "triples binary, n binary, turn int")
    folder = new_run_dir(docs.sparkSession, "item-triples")
    found.write.partitionBy("turn").parquet(folder, compression="zstd")
    return docs.sparkSession.read.schema(found.schema).parquet(folder)


def fit(triples: DataFrame, network: Network) -> Network:
    """Train on the table of `count_triples`: tasks improve copies of the network, which are averaged row by row.

    All triples are read once. Each round reads other files, so that a task sees many triples for the copy it sends.
    """
    context = triples.sparkSession.sparkContext
    for turn in range(ROUNDS):
        shared = context.broadcast(network)
        some = triples.where(F.col("turn") == turn).select("triples", "n")

        def improved(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = copy(shared.value)
            own.rows = own.rows.copy()
            squares, weights = np.ones_like(own.rows), np.zeros(len(own.rows), np.float32)
            rng = np.random.default_rng(5)

            for packed in (row for batch in batches for row in zip(*batch.columns)):
                triple, n = (np.frombuffer(x.as_buffer(), np.int64) for x in packed)
                for part in np.array_split(rng.permutation(len(n)), -(-len(n) // TRIPLES_PER_STEP)):
                    before, target = np.divmod(triple[part], own.items)
                    own.learn(*np.divmod(before, own.items), target, n[part].astype(np.float32), rng, squares, weights)
            moved = (own.rows - shared.value.rows).astype(np.float16)
            for at in range(0, len(moved) if weights.any() else 0, ROWS_SENT):
                some = slice(at, at + ROWS_SENT)
                yield pa.record_batch(
                    [pa.array([at]), pa.array([moved[some].tobytes()], pa.binary()), pa.array([weights[some].tobytes()], pa.binary())],
                    names=["start", "moved", "weights"],
                )

        def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, np.ndarray] = {}
            for batch in batches:
                for start, moved, weights in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                    seen = np.frombuffer(weights.as_buffer(), np.float32)[:, None]
                    rows = np.frombuffer(moved.as_buffer(), np.float16).reshape(len(seen), -1).astype(np.float32)
                    sums[start] = sums.get(start, 0) + np.concatenate([rows * seen, seen], axis=1)
            values = pa.array([v.astype(np.float32).tobytes() for v in sums.values()], pa.binary())
            yield pa.record_batch([pa.array(sums.keys(), pa.int64()), values], names=["start", "moved"])

        sent, columns = "start long, moved binary, weights binary", "start long, moved binary"
        network = copy(network)
        network.rows = network.rows.copy()
        for row in some.mapInArrow(improved, sent).repartition("start").mapInArrow(summed, columns).collect():
            moved = np.frombuffer(row.moved, np.float32).reshape(-1, DIMENSIONS + 2)
            network.rows[row.start : row.start + len(moved)] += moved[:, :-1] / np.maximum(moved[:, -1:], 1)
        shared.unpersist()
    return network


def train(docs: DataFrame, text: str = "text") -> LanguageModel:
    """Learn from all texts of `docs`. A missing text is empty, and still ends once."""
    context = docs.sparkSession.sparkContext
    counts = stored(count_words(docs, text), "word-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    own = min(total[1], OWN_WORDS + int(OWN_GROWTH * total[1] ** (2 / 3)), MOST_ITEMS * 3 // 4)
    common = counts.orderBy(F.desc("n"), "word").limit(max(COMMON_WORDS, own)).collect()
    ending = F.expr(f"substring(word, -least({ENDING_BYTES}, octet_length(word)), {ENDING_BYTES})")
    last = common[own - 1] if own else None
    others = counts.where((F.col("n") < last.n) | (F.col("n") == last.n) & (F.col("word") > F.lit(last.word))) if own else counts
    endings = others.groupBy(ending.alias("ending")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words"))
    top = endings.orderBy(F.desc("n"), "ending").limit(1 + own // 4).collect()
    by_ending = {bytes(r.ending): i for i, r in enumerate(top, 1 + own)}
    words = [bytes(r.word) for r in common]
    items = [*range(1, own + 1), *(by_ending.get(w[-ENDING_BYTES:], 0) for w in words[own:])]
    lexicon = Lexicon({w: i for i, w in enumerate(words)}, np.array(items, np.int64), np.log10([r.n + 1 for r in common]), by_ending)
    # An item of several words has room for one more, which training never saw.
    sizes = np.array([1, *(r.n + 1 for r in common[:own]), *(r.n + r.words + 1 for r in top)], float)
    sizes[0] += total[0] + total[1] - sizes[1:].sum() + len(top)
    known = context.broadcast(lexicon)
    triples = count_triples(docs, known, len(sizes), int(total[0]), text)
    network = context.broadcast(fit(triples, Network(sizes)))
    return LanguageModel(counts, known, network, np.log10(sizes), int(total[0]), int(total[1]))


def score(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of `docs`: (doc_id, n_tokens, n_known, train_tokens, base_score, score).

    score is the model's log10 probability of the whole text with its end; base_score that
    of a unigram model, (c + 1) / (N + V + 1) for each token. n_known counts tokens that
    training saw. A missing text is empty.
    """
    lexicon, network, log_size = model.lexicon, model.network, model.log_item_size

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in token_shards(batches, 1, SCORED_SHARD_TOKENS):
            places, items, starts = lexicon.value.look_up(texts)
            by_item = network.value.log_probabilities(*lexicon.value.contexts(items, starts), items) - log_size[items]
            common = places >= 0
            log_count = np.where(common, lexicon.value.log_counts[places], 0.0) if common.any() else np.zeros(len(places))
            ends = np.append(starts[1:], len(places))
            rare = [[t for t, c in zip(tokens, common[a:b]) if not c] for tokens, a, b in zip(texts, starts, ends)]
            yield pa.record_batch(
                [
                    rows.column(0),
                    pa.array(ends - starts),
                    pa.array(np.add.reduceat(common.astype(np.int64), starts)),
                    pa.array(np.add.reduceat(log_count, starts)),
                    pa.array(np.add.reduceat(by_item, starts)),
                    pa.array(rare, pa.list_(pa.binary())),
                ],
                names=["doc_id", "n_tokens", "n_common", "log_common", "by_item", "rare"],
            )

    keyed = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    columns = "doc_id long, n_tokens long, n_common long, log_common double, by_item double, rare array<binary>"
    texts = stored(keyed.mapInArrow(scored, columns).withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    found = texts.select("row", F.explode("rare").alias("word")).join(model.counts, "word")
    found = found.groupBy("row").agg(F.count(F.lit(1)).alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("log_rare"))
    log_count = F.col("log_common") + F.coalesce("log_rare", F.lit(0.0))
    return texts.join(found, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (log_count - F.col("n_tokens") * float(np.log10(model.tokens + model.distinct + 1))).alias("base_score"),
        (log_count + F.col("by_item")).alias("score"),
    )
