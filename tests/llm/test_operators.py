"""Corpus operators against brute-force versions, over small invented rows with odd cases among them."""

import base64
import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from paylens.llm import (
    decontamination,
    exact_dedup,
    language_crf,
    neural_lm,
    repeated_passages,
    simhash,
    token_lengths,
    token_store,
    trie_bpe,
    warc,
)
from paylens.llm.perfect_hash import PerfectHash
from paylens.llm.text_pieces import read_tokenizer
from paylens.plans.output import new_run_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

PASSAGE = " ".join(f"word{i}" for i in range(30))
ENGLISH = "the house and the garden were quiet when they came home with their friends "
FRENCH = "la maison et le jardin étaient calmes quand nous sommes revenus avec des amis "

# Invented texts: missing, empty, copies, white space of all kinds, special tokens, repeats, a long one.
TEXTS = [
    None, "", " ", "\t\n", "A a  a\n\na", "A a a a", PASSAGE, "x " + PASSAGE + " y", PASSAGE + " " + PASSAGE,
    "it's 12 ½ é中😀   b\x1c!\x1f", "<|endoftext|> a<|endoftext|>", "12345 !!", "a " * 200, ENGLISH * 40, FRENCH * 3,
    ENGLISH, ENGLISH, ENGLISH.upper(),
]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with extra columns whose names the operators use themselves; one row has no id."""
    rows = [(i, t, "fr" if t and "maison" in t else "en", "h", 1) for i, t in enumerate(TEXTS)] + [(None, "no id here", None, "h", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, hash string, n long").repartition(3)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def ids_of(text):
    return Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0] is not None, r[0] or 0))


ALL = [(None, "no id here"), *enumerate(TEXTS)]


def test_context_limits(docs, no_docs):
    tokenizer = read_tokenizer(TOKENIZER)
    lengths = [len(ids_of(t)) for _, t in ALL]
    limits = token_lengths.context_limits(token_lengths.length_histogram(token_lengths.token_lengths(docs, tokenizer))).cache()
    for n, count, longer, longer_tokens, kept, cut, share in limits.collect():
        assert (count, longer) == (lengths.count(n), sum(x > n for x in lengths))
        assert (longer_tokens, kept) == (sum(x for x in lengths if x > n), sum(min(x, n) for x in lengths))
        assert cut == sum(lengths) - kept and share == pytest.approx(sum(x <= n for x in lengths) / len(lengths))
    for limit in (1, 50, 10_000):
        expected = (sum(x > limit for x in lengths), sum(min(x, limit) for x in lengths))
        assert tuple(token_lengths.truncated_total(limits, limit).first()) == expected
    assert token_lengths.length_quantile(limits, 0.5).first()[0] == sorted(lengths)[(len(lengths) + 1) // 2 - 1]
    assert token_lengths.token_lengths(no_docs, tokenizer).count() == 0


def test_perfect_hash():
    keys = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 5000)
    index = PerfectHash.build(keys)
    assert sorted(index.find(keys)) == list(range(len(keys)))
    assert (index.find(keys + 1) >= 0).sum() <= 1
    assert len(PerfectHash.build(keys[:0]).find(keys[:3])) == 3


def test_token_store(spark, docs, no_docs):
    folder = new_run_dir(spark, "tokens")
    token_store.write_store(docs.unionByName(docs.where("doc_id = 6")), folder, read_tokenizer(TOKENIZER))
    expected, start = [], 0
    for key, text in sorted([*ALL, (6, TEXTS[6])], key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*ids_of(text), 0]
        expected.append((key, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(rows_of(token_store.read_documents(spark, folder)), key=lambda r: r[1]) == expected
    found = token_store.look_up(spark, folder, [6, 14, 999]).collect()
    assert sorted((r.doc_id, r.ids) for r in found) == sorted((k, [*ids_of(TEXTS[k]), 0]) for k in (6, 6, 14))
    empty = new_run_dir(spark, "tokens")
    token_store.write_store(no_docs, empty, read_tokenizer(TOKENIZER))
    assert token_store.read_documents(spark, empty).count() == 0


def test_trie_encoding_round_trip(docs, no_docs):
    tokenizer = read_tokenizer(TOKENIZER)
    encoded = trie_bpe.encode(docs, tokenizer)
    assert rows_of(encoded) == [(k, ids_of(t)) for k, t in ALL]
    assert rows_of(trie_bpe.decode(encoded, tokenizer)) == [(k, t or "") for k, t in ALL]
    assert trie_bpe.encoding_digests(no_docs, tokenizer).count() == 0


@pytest.mark.parametrize("weak", [False, True])
def test_exact_duplicates(docs, no_docs, weak):
    from pyspark.sql import functions as F

    normal = {k: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for k, t in ALL}
    groups = defaultdict(list)
    for k, t in normal.items():
        groups[t].append(k)
    # A hash with two values makes different texts collide; their bytes keep them apart.
    options = {"content_hash": lambda c: F.length(c) % 2} if weak else {}
    found = rows_of(exact_dedup.exact_duplicates(docs, **options))
    assert found == [
        (k, groups[t][0], len(groups[t]), k == groups[t][0], hashlib.sha256(t.encode()).hexdigest()) for k, t in normal.items()
    ]
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.exact_duplicates(no_docs).count() == 0


def test_a_table_loaded_twice_leaves_each_text_once(docs):
    twice = docs.union(docs)
    once = exact_dedup.drop_exact_duplicates(docs)
    assert rows_of(exact_dedup.drop_exact_duplicates(twice)) == rows_of(once)
    assert rows_of(simhash.drop_near_duplicates(twice)) == rows_of(simhash.drop_near_duplicates(docs))


def test_near_duplicates(docs, no_docs):
    prints = {}
    for k, t in ALL:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[k] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    for k, bits in prints.items():
        near, todo = {k}, [k]
        while todo:
            at = prints[todo.pop()]
            new = {j for j, b in prints.items() if (at ^ b).bit_count() <= 4} - near
            near |= new
            todo += new
        assert found[k].fingerprint == f"{bits:016x}"
        assert found[k].component_id == min((j for j in near if j is not None), default=None)
    assert simhash.near_duplicates(no_docs).count() == 0


def test_near_copies_without_id_or_with_a_shared_id_take_no_other_text_along(spark):
    near, french, other = ENGLISH * 40 + "today", FRENCH * 3, PASSAGE
    rows = [(1, ENGLISH * 40), (None, near), (None, french), (2, near), (2, other), (None, "9 8 7 6 5"), (None, "9  8 7 6 5")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in simhash.drop_near_duplicates(docs).collect()]
    assert {(1, ENGLISH * 40), (None, french), (2, other)} < set(kept)
    assert len(kept) == 4 and sum(t.startswith("9") for _, t in kept) == 1


def test_bk_tree_links_connect_what_distance_connects():
    rng = np.random.default_rng(3)
    values = {int(v) for v in rng.integers(0, 2**62, 30)}
    values |= {v ^ (1 << int(b)) ^ (1 << int(c)) for v in list(values) for b, c in rng.integers(0, 63, (4, 2))}
    links = list(simhash.spanning_links(sorted(values), 4))
    assert all((a ^ b).bit_count() <= 4 for a, b in links) and len(links) < len(values)


def test_contamination(spark, docs, no_docs):
    items = spark.createDataFrame(
        [(1, PASSAGE.upper()), (2, "12345"), (None, "garden were quiet"), (4, None), (5, "")], "item_id long, text string"
    )
    rows = {r.doc_id: r for r in decontamination.contamination(docs, items).collect()}
    assert [k for k, r in rows.items() if r.contaminated and k is not None] and len(rows) == len(ALL)
    assert (rows[7].n_words, rows[7].n_hit, rows[7].n_items) == (32, 30, 1)
    assert rows[7].items_sha256 == hashlib.sha256(b"1").hexdigest()
    assert (rows[11].n_hit, rows[11].n_items) == (1, 1)
    assert (rows[15].n_hit, rows[15].n_items) == (3, 0)
    assert (rows[0].n_words, rows[0].contaminated) == (0, False)
    kept = {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()}
    assert kept == {k for k, r in rows.items() if not r.contaminated}
    assert decontamination.contamination(docs, items.where("false")).where("contaminated").count() == 0
    assert decontamination.contamination(no_docs, items).count() == 0


@pytest.mark.parametrize("crowded", [20_000, 1])
def test_repeated_passages(docs, no_docs, monkeypatch, crowded):
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    words = {-1 if k is None else k: re.findall(r"[^\x20\x09-\x0D]+", t or "") for k, t in ALL}
    first, expected = {}, []
    for k, w in words.items():
        for i in range(len(w) - 19):
            first.setdefault(tuple(w[i : i + 20]), (k, i))
    for k, w in words.items():
        gone = {j for i in range(len(w) - 19) if first[tuple(w[i : i + 20])] < (k, i) for j in range(i, i + 20)}
        expected.append((None if k < 0 else k, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    assert rows_of(repeated_passages.without_repeats(docs)) == expected
    assert repeated_passages.without_repeats(no_docs).count() == 0


def test_languages(spark, docs, no_docs):
    rng = np.random.default_rng(2)
    texts = [(i, " ".join(rng.permutation((FRENCH if i % 2 else ENGLISH).split())), "fr" if i % 2 else "en") for i in range(60)]
    field = language_crf.train_on(spark.createDataFrame(texts, "doc_id long, text string, lang string"))
    found = {r.doc_id: r for r in language_crf.predict(docs, field).collect()}
    assert (found[13].lang_pred, found[14].lang_pred, found[15].lang_pred) == ("en", "fr", "en")
    assert all((found[k].lang_pred, found[k].score) == ("und", 0.0) for k in (0, 1, 2, 3, 11))
    mixed = (ENGLISH + FRENCH).strip()
    features = language_crf.WordFeatures.of(language_crf.letters_of(mixed))
    words = field.word_probabilities(field.scores(features), np.array([0])).argmax(axis=1)
    truth = [0] * len(ENGLISH.split()) + [1] * len(FRENCH.split())
    assert np.mean(words == truth) > 0.9
    untrained = language_crf.train_on(no_docs)
    assert {r.lang_pred for r in language_crf.predict(docs, untrained).collect()} == {"und"}


def made_up_field(rng, size):
    field = language_crf.LanguageField([str(i) for i in range(size)], rng.normal(size=(4, language_crf.ROWS, size)), 2 * rng.normal(size=(size, size)))
    field.weights[:, 0] = 0
    return field


def test_word_probabilities_match_all_label_sequences():
    rng = np.random.default_rng(1)
    field = made_up_field(rng, 3)
    for _ in range(20):
        lengths = rng.integers(1, 7, rng.integers(1, 5))
        starts, scores = np.cumsum(lengths) - lengths, 2 * rng.normal(size=(lengths.sum(), 3))
        expected = np.zeros_like(scores)
        for start, length in zip(starts, lengths):
            for path in product(range(3), repeat=int(length)):
                words = start + np.arange(length)
                weight = np.exp(scores[words, path].sum() + sum(field.transitions[step] for step in zip(path, path[1:])))
                expected[words, path] += weight
        assert np.allclose(field.word_probabilities(scores, starts), expected / expected.sum(axis=1, keepdims=True))


def test_long_text_is_labelled_in_pieces():
    rng = np.random.default_rng(2)
    field = made_up_field(rng, 4)
    text = b" ".join(bytes(rng.integers(97, 101, rng.integers(1, 6)).astype(np.uint8)) for _ in range(700))
    whole = field.word_probabilities(field.scores(language_crf.WordFeatures.of(text)), np.array([0])).sum(axis=0)
    for piece_bytes in (1, 40, 10_000):
        assert np.allclose(field.language_totals(text, piece_bytes), whole)


def test_rare_languages_are_learned(spark):
    texts = [(i, FRENCH if i == 77 else ENGLISH, "fr" if i == 77 else "en") for i in range(5000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    rows = language_crf.training_rows(docs, docs["doc_id"] >= 0, "doc_id", "text", "lang")
    assert {language for language, _ in rows} == {"en", "fr"} and len(rows) == 1 + language_crf.TRAINING_ROWS // 2


def test_documents_stay_when_no_language_was_learned(docs):
    unlabelled = docs.drop("lang").selectExpr("*", "string(null) AS lang")
    kept = {r.doc_id for r in language_crf.drop_undetermined(unlabelled).collect()}
    assert kept == {k for k, t in ALL if re.search(r"[^\W\d_]", t or "")}


def test_language_model(docs, no_docs):
    tokens = {k: [*(t or "").encode().lower().split(), None] for k, t in ALL}
    counts = Counter(t for w in tokens.values() for t in w)
    total, distinct = sum(counts.values()), len(counts)
    model = neural_lm.train(docs)
    for k, n, known, train, base, score in rows_of(neural_lm.score(docs, model)):
        assert (n, known, train) == (len(tokens[k]), len(tokens[k]), total)
        assert base == pytest.approx(sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens[k]))
        assert score < 0
    network = model.network.value
    far, near, targets = (x.ravel() for x in np.indices((3, 4, network.items)))
    assert np.allclose((10.0 ** network.log_probabilities(far, near, targets)).reshape(12, -1).sum(axis=1), 1, atol=1e-3)
    unseen = neural_lm.score(docs, neural_lm.train(no_docs)).collect()
    assert len(unseen) == len(ALL) and all(r.n_known == 0 for r in unseen)


def test_language_model_learns_what_follows_each_of_many_words(spark):
    pairs = [f"{i}key {i}end" for i in range(300)]
    rng = np.random.default_rng(4)
    texts = spark.createDataFrame([(i, " ".join(rng.permutation(pairs))) for i in range(40)], "doc_id long, text string")
    for row in neural_lm.score(texts, neural_lm.train(texts)).collect():
        assert row.score > 0.75 * row.base_score


def test_common_words_choose_among_few_others():
    sizes = 1e6 / np.arange(1, 10_001)
    choices = np.zeros(len(sizes))
    for tokens, rows, _ in neural_lm.Network(sizes).choices(np.arange(len(sizes))):
        choices[tokens] += rows.stop - rows.start
    assert np.average(choices, weights=sizes) < 150  # 100 classes of 100 words each would make it 200


def test_item_triples_are_counted_in_packed_rows(docs, monkeypatch):
    monkeypatch.setattr(neural_lm, "TOKENS_MERGED", 10)
    words = sorted({t for _, text in ALL for t in neural_lm.tokens_of(text)})
    lexicon = neural_lm.Lexicon({w: i for i, w in enumerate(words)}, np.arange(len(words)), np.zeros(len(words)), {})
    expected = Counter()
    for _, text in ALL:
        tokens = [0, 0, *(words.index(t) for t in neural_lm.tokens_of(text))]  # the end is the smallest word
        expected.update(zip(tokens, tokens[1:], tokens[2:]))
    size = len(words)
    known = docs.sparkSession.sparkContext.broadcast(lexicon)
    rows = neural_lm.count_triples(docs, known, size, 100).collect()
    found = [x for r in rows for x in zip(np.frombuffer(r.triples, np.int64).tolist(), np.frombuffer(r.n, np.int64).tolist())]
    assert len(rows) <= 12 and {r.turn for r in rows} == set(range(neural_lm.ROUNDS))
    assert sorted(found) == sorted(((a * size + b) * size + c, n) for (a, b, c), n in expected.items())


def test_token_shards_are_bounded():
    batch = pa.record_batch([pa.array(["a b", None, "c", "d e f g", "h"])], names=["text"])
    shards = list(neural_lm.token_shards([batch], 0, shard_tokens=4))
    assert [rows.num_rows for rows, _ in shards] == [2, 2, 1]
    assert [texts for _, shard in shards for texts in shard] == [neural_lm.tokens_of(t.as_py()) for t in batch.column(0)]


def test_archives(spark):
    # Invented pages, some of which hold what looks like an archive record.
    record = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = [(1, "u", f"x{record}y"), (2, None, record), (3, "é", "WARC/1.1\r\n"), (4, "u", ""), (5, "u", None), (6, "u", record * 40 + "é"), (7, "u", "same"), (8, "u\n", "same")]
    folder = new_run_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), folder)
    original = {4: 5, 7: 8}
    payload = {k: (h or "").encode() for k, _, h in pages}
    assert rows_of(warc.page_records(warc.read_archives(spark, folder)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")) == [
        (k, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), "revisit" if k in original else "response", original.get(k))
        for k, p in payload.items()
    ]
