"""Keep or reject documents by a cascade of quality rules, cheapest rejections first.

Every rule is a SQL predicate that rejects a document. On a sample, each rule's cost and
the share of documents it rejects are measured; the rules then run in order of rejections
per second, and a rejected document skips the rules after the one that rejected it. The
order decides the time only: a document is kept when no rule rejects it, in any order.

All steps are DataFrame expressions over single rows, so nothing is shuffled.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.storage import stored

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

#: Rows on which the rules are timed.
SAMPLE_ROWS = 2_000
TIMED_RUNS = 3

#: A document is rejected before any other rule when it is short or mostly repeats itself.
BASE_RULE = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

#: Rules over the text and its measures, by name; each is true for a document to reject.
RULES = {
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "repeated_lines": r"2 * n_dup_lines > 1 + regexp_count(text, '\\n')",
    "all_capitals": "text = upper(text) AND text <> lower(text)",
    "words_without_letters": r"10 * regexp_count(text, '\\p{L}[^\\x20\\x09-\\x0D]*') < 7 * n_words",
    "doubled_marks": "10 * regexp_count(text, '[!?]{2,}') > n_words",
    "stuttered_words": r"5 * regexp_count(text, '(?<![^\\s])([^\\s]+)\\s+\\1(?![^\\s])') > n_words",
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_positions(words: Column, window: int) -> Column:
    """Where windows start whose words also stand elsewhere in the text, in order."""

    # Windows with one hash stand next to each other once sorted; their words are compared.
    def same(a: Column, b: Column) -> Column:
        equal = F.slice(words, a["start"] + 1, window) == F.slice(words, b["start"] + 1, window)
        return F.when(a["hash"] == b["hash"], equal).otherwise(False)

    def starts(hashes: Column) -> Column:
        in_order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
        repeated = _let(in_order, lambda s: F.filter(s, lambda x, i: same(x, F.get(s, i - 1)) | same(x, F.get(s, i + 1))))
        return F.sort_array(F.transform(repeated, lambda x: x["start"]))

    def of_windows(of_words: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(of_words) - window),
            lambda i: F.xxhash64(*[F.get(of_words, i + k) for k in range(window)]),
        )

    hashes = _let(F.transform(words, lambda w: F.xxhash64(w)), of_windows)
    none = F.array().cast("array<int>")
    return _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), none).otherwise(starts(h)))


def repeated_words(words: Column, window: int = 8) -> Column:
    """How many words lie in windows of consecutive words that a text has twice or more, the first included."""

    def covered(starts: Column) -> Column:
        # Each window adds its words up to where the next one starts.
        return F.aggregate(
            F.transform(starts, lambda s, i: F.least(F.lit(window), F.coalesce(F.get(starts, i + 1) - s, F.lit(window)))),
            F.lit(0).cast("long"),
            lambda total, n: total + n,
        )

    return F.when(F.size(words) < window, F.lit(0).cast("long")).otherwise(_let(_repeated_positions(words, window), covered))


def measured(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) per row; a missing text is empty."""
    docs = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    words = F.filter(F.split("text", f"{SPACE}+"), lambda w: w != "")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).alias("repeated")))
    return docs.withColumn("of_words", of_words).select(
        "doc_id",
        "text",
        F.col("of_words.n").alias("n_words"),
        (F.length("text") - F.regexp_count("text", F.lit(SPACE))).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.col("of_words.repeated").alias("n_repeat_words"),
    )


def sampled(docs: DataFrame, key: str = "doc_id", text: str = "text", rows: int = SAMPLE_ROWS) -> DataFrame:
    """About `rows` random rows with their measures, stored as one piece so that timings compare."""
    share = min(1.0, rows / max(1, docs.count()))
    texts = stored(docs.select(key, text).sample(share, seed=1), "sampled-texts")
    return stored(measured(texts.coalesce(1), key, text), "rule-sample")


def _seconds(sample: DataFrame, predicate: str) -> tuple[float, int]:
    """The shortest time in which a rule judged the sample, and how many rows it rejected."""
    times, rejected = [], 0
    for _ in range(TIMED_RUNS):
        start = time.perf_counter()
        rejected = sample.agg(F.count_if(F.expr(predicate))).first()[0]
        times.append(time.perf_counter() - start)
    return min(times), rejected


def ordered_by_yield(sample: DataFrame, rules: Mapping[str, str]) -> list[str]:
    """Names of the rules, those with most rejections per second first."""
    reading, _ = _seconds(sample, "length(text) < 0")
    judged = {name: _seconds(sample, predicate) for name, predicate in rules.items()}
    gain = {name: rejected / max(seconds - reading, 1e-3) for name, (seconds, rejected) in judged.items()}
    return sorted(rules, key=lambda name: -gain[name])


def cascade(rules: Mapping[str, str], order: list[str], base: str = BASE_RULE) -> Column:
    """Whether no rule rejects a row; the first that does ends the row's evaluation."""
    kept = F.when(F.expr(base), False)
    for name in order:
        kept = kept.when(F.expr(rules[name]), False)
    return kept.otherwise(True)


def judged(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: Mapping[str, str] = RULES) -> DataFrame:
    """Each row's measures, whether the base rule rejects it (base_failed) and whether it is kept.

    One row per row of `docs`, repeated and missing ids included. A missing or empty text has
    no words and is rejected. One text is judged within one task, whatever its length.
    """
    docs = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    order = ordered_by_yield(sampled(docs), rules)
    return measured(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.expr(BASE_RULE).alias("base_failed"),
        cascade(rules, order).alias("kept"),
    )
