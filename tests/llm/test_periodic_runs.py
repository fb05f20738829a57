"""Runs found through the grammar against runs found by comparing words, over invented texts."""

import random
import re

import numpy as np
import pytest

from paylens.llm import periodic_runs, repair_grammar


def plain_runs(words):
    """(start, length, period) of all maximal runs, by trying every period at every word."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                length = i + q - start
                if length >= max(6, 4 * q):
                    found.setdefault((start, length), q)
                start = i + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def made_up_text(rng):
    """Random words of a small vocabulary with stretches that repeat, some of them inside others."""
    words = []
    for _ in range(rng.randint(0, 6)):
        part = rng.choices("abcd", k=rng.randint(1, 12))
        words += part * rng.choice([1, 1, 2, 4, 5, 9]) + part[: rng.randint(0, len(part))]
    return words * rng.choice([1, 1, 1, 4])


@pytest.mark.parametrize("periods_at_once", [1_000_000, 5])
def test_runs_match_word_by_word_search(periods_at_once, monkeypatch):
    monkeypatch.setattr(periodic_runs, "PERIODS_AT_ONCE", periods_at_once)
    rng = random.Random(9)
    for _ in range(60):
        texts = [t for t in (made_up_text(rng) for _ in range(rng.randint(1, 6))) if t] or [["a"]]
        starts = np.cumsum([0, *map(len, texts)])[:-1]
        words = np.array([ord(w) for t in texts for w in t])
        expected = [(s + a, s + a + n, q) for a, t in zip(starts.tolist(), texts) for s, n, q in plain_runs(t)]
        assert [tuple(r) for r in periodic_runs.find_runs(words, starts).tolist()] == expected


def test_every_place_of_a_symbol_has_the_same_words():
    words = np.array([ord(c) for c in "abcabcabxabcabcabyzzzzzzzz" * 3])
    grammar = repair_grammar.build(words, np.array([0, 26, 52]), 2)
    for i, (start, middle, end) in enumerate(zip(grammar.starts, grammar.middles, grammar.ends)):
        assert start < middle < end
        for place in grammar.places[grammar.firsts[i] : grammar.firsts[i + 1]]:
            assert (words[place : place + end - start] == words[start:end]).all()
    assert {(0, 26)} <= set(zip(grammar.starts.tolist(), grammar.ends.tolist()))  # three equal texts are one symbol
    assert len(grammar.places) > len(grammar.starts)


def test_collapsed_texts(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "GROUP_BYTES", 50)
    texts = [None, "", " \t", "one", "go " * 50, "x\x0by  z " * 4 + "x", "é\x85 \xa0b " * 9 + "end", "a b c d e f g", "p q r s " * 5000, "tick tock " * 3]
    rows = [*((i, t, 1) for i, t in enumerate(texts)), (None, "no no no no no no", 1), (4, "go " * 50, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int").coalesce(2)
    found = periodic_runs.periodic_runs(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", (texts[row.doc_id] if row.doc_id is not None else rows[-2][1]) or "")
        runs = plain_runs(words) if len(words) < 1000 else [(0, 20_000, 4)]
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert [tuple(r) for r in row.runs] == runs
        assert row.kept_text == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs.periodic_runs(docs.where("false")).count() == 0
