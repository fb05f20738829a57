"""The operators applied to whole stored tables, as functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import (
    decontamination,
    exact_dedup,
    language_crf,
    neural_lm,
    quality_rules,
    repeated_passages,
    simhash,
    token_lengths,
    token_store,
    trie_bpe,
    vector_codes,
    warc,
)
from paylens.llm.splits import held_out
from paylens.llm.storage import read_table, stored
from paylens.llm.text_pieces import read_tokenizer
from paylens.plans.output import new_run_dir


def tokenizer_json() -> str:
    """The byte-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def context_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document length that occurs: documents and tokens kept or cut if it were the context limit."""
    lengths = token_lengths.token_lengths(read_table(spark, data_dir, "documents"), tokenizer_json())
    histogram = stored(token_lengths.length_histogram(lengths), "length-histogram")  # read twice, encoded once
    return token_lengths.context_limits(histogram)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents as an indexed store and report each document as read back from it."""
    folder = new_run_dir(spark, "token-ids")
    token_store.write_store(read_table(spark, data_dir, "documents"), folder, tokenizer_json())
    return token_store.read_documents(spark, folder)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint over 4-word shingles and its group at up to 4 differing bits."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, radius=4)


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the document that stays of those with its text."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents, encoded over a trie of their words and decoded again."""
    return trie_bpe.encoding_digests(read_table(spark, data_dir, "documents"), tokenizer_json())


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in 10-word passages of benchmark items, and of how many items."""
    return decontamination.contamination(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), window=10
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document after its words in 20-word windows that occurred earlier are removed, as counts and a digest."""
    kept = repeated_passages.without_repeats(read_table(spark, data_dir, "documents"), size=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document by a model that never saw the held-out fifth of them."""
    docs = read_table(spark, data_dir, "documents")
    found = language_crf.predict(docs, language_crf.train_on(docs))
    return found.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "lang_pred", "score")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of each document under a neural language model and a unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    held = held_out(F.col("doc_id"), 7, 2)
    scores = neural_lm.score(docs, neural_lm.train(docs.where(~held)))
    return scores.select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all web pages as WARC archives and report each page's record as read back from them."""
    folder = new_run_dir(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    return warc.page_records(warc.read_archives(spark, folder))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document and whether the rules keep it."""
    return quality_rules.judged(read_table(spark, data_dir, "documents"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's code in 8 parts of 16 entries, its error, and a digest of the codebooks."""
    codes = vector_codes.compress(read_table(spark, data_dir, "embeddings"), parts=8, entries=16, rounds=6)
    numbers = ",".join(map(str, codes.codebooks.ravel().tolist()))
    return codes.vectors.withColumn("codebooks_sha256", F.sha2(F.lit(numbers), 256))
