"""The quality cascade against measures counted word by word, over invented texts."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paylens.llm import quality_rules

WORDS = "river stone window garden paper morning quiet letter bridge summer north candle".split()


def text_of(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


# Invented texts: clean ones, junk of several kinds, odd white space, and passages that repeat within a text.
PHRASE = "one two three four five six seven eight nine"
TEXTS = [
    None, "", " \n\t", "short text", text_of(1, 300), text_of(2, 40).upper() + " ABC", "##word " * 30, text_of(3, 30) + "\n" + text_of(3, 30),
    f"{PHRASE} {text_of(4, 60)} {PHRASE}", "a " * 500, (text_of(5, 25) + "\n") * 2 + "\x85 \n" + text_of(6, 90), text_of(7, 20_000),
    "12 34 56 78 " * 3 + text_of(8, 10), "what?? " * 3 + "no!! " * 30, "x" * 5000, f"{PHRASE}\x0b{PHRASE} end", "ab ab cd cd " + text_of(9, 60),
]


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    count = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if count[w] > 1 for j in range(i, i + 8)}
    n = len(words)
    symbols = sum(c in "#*$%&|<>" for c in text)
    return n, sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), n < 20 or 100 * len(repeated) > 30 * n


@pytest.fixture(scope="module")
def docs(spark):
    rows = [*((i, t, 7) for i, t in enumerate(TEXTS)), (None, text_of(1, 300), 7), (4, text_of(1, 300), 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words long")


def test_measures_and_verdicts(docs):
    found = quality_rules.judged(docs).collect()
    assert len(found) == len(TEXTS) + 2
    for row in found:
        text = TEXTS[4] if row.doc_id is None else TEXTS[row.doc_id]
        assert tuple(row)[1:7] == measures(text), row.doc_id
    kept = {row.doc_id for row in found if row.kept}
    assert kept == {None, 4, 8, 11, 16}
    assert not any(row.kept and row.base_failed for row in found)


def test_order_of_the_rules_changes_no_verdict(docs):
    rules = quality_rules.RULES
    rows = quality_rules.measured(docs)
    one, other = (rows.select("doc_id", quality_rules.cascade(rules, order).alias("kept")).collect() for order in (list(rules), list(rules)[::-1]))
    assert one == other
    rejects = rows.select(~F.expr(quality_rules.BASE_RULE) & ~F.expr(" OR ".join(f"({r})" for r in rules.values()))).collect()
    assert [r.kept for r in one] == [r[0] for r in rejects]


def test_rules_that_reject_most_for_their_time_come_first(docs):
    sample = quality_rules.sampled(docs)
    slow = "aggregate(sequence(1, 20000), 0L, (a, x) -> a + x) < length(text)"
    order = quality_rules.ordered_by_yield(sample, {"never": "n_words < 0", "slow": f"n_words < 100 OR {slow}", "quick": "n_words < 100000"})
    assert order[0] == "quick" and order[-1] == "never"


def test_no_documents(docs):
    assert quality_rules.judged(docs.where("false")).count() == 0
