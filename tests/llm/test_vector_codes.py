"""Vector codes against a plain version that measures every part against every entry."""

import math
import random

import numpy as np

from paylens.llm import vector_codes


def plain(rows, parts, entries, rounds):
    """(codebooks, {vec_id: (code, error, label_error)}) by comparing lists of integers."""
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows)
    size = len(kept[0][1]) // parts
    cut = {i: [v[p * size : (p + 1) * size] for p in range(parts)] for i, v, _ in kept}
    books = [[cut[i][p] for i, _, _ in kept[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for own in cut.values():
                members[nearest(own[p], book)[1]].append(own[p])
            books[p] = [[sum(x) // len(m) for x in zip(*m)] if m else entry for m, entry in zip(members, book)]
    found = {i: [nearest(own[p], books[p]) for p in range(parts)] for i, own in cut.items()}
    error = {i: sum(d for d, _ in f) for i, f in found.items()}
    labels = {i: label for i, _, label in kept}
    total = {lab: sum(e for i, e in error.items() if labels[i] == lab) for lab in set(labels.values())}
    return books, {i: ("".join(f"{e:02x}" for _, e in f), error[i], total[labels[i]]) for i, f in found.items()}


def test_codes_match_plain_version(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "LEAVES", 7)  # tries are walked in several steps
    rng = random.Random(5)
    rows = [(i, [rng.choice([-0.5, 0.25, rng.gauss(0, 1)]) for _ in range(12)], rng.choice([None, "a", "b"])) for i in range(200)]
    rows += [(i, [0.5] * 12, "hot") for i in range(200, 320)]  # one vector that repeats
    odd = [(900, None, "a"), (901, [1.0] * 11 + [None], "a"), (902, [math.nan] * 12, "a"), (903, [math.inf] * 12, None), (904, [1.0] * 8, "a"), (905, [], "a")]
    columns = "vec_id long, embedding array<double>, label string, error string"
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], columns).repartition(5)
    books, expected = plain(rows, parts=4, entries=16, rounds=6)
    found = vector_codes.compress(table, parts=4)
    assert found.codebooks.tolist() == books
    assert {r[0]: tuple(r)[1:] for r in found.vectors.collect()} == expected


def test_few_repeated_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.1] * 8, 1), (1, [0.1] * 8, 1), (None, [0.9] * 8, None)], "vec_id long, embedding array<float>, label int")
    rows = vector_codes.compress(table).vectors.collect()
    assert [r.error for r in rows] == [0, 0, 0]
    assert sorted((r.vec_id or 0, r.code) for r in rows) == [(0, "02" * 8), (1, "00" * 8), (1, "00" * 8)]
    assert vector_codes.compress(table.where("false")).vectors.count() == 0


def test_equally_near_entries_go_to_the_lower_one():
    trie, leaf = vector_codes.Trie.of(np.array([[1, 1], [0, 3], [1, 1]]))
    entry, error = trie.nearest(np.array([[0, 1], [2, 1], [0, 3]]))
    assert entry[leaf].tolist() == [0, 2, 0] and error[leaf].tolist() == [1, 0, 1]
