"""Find documents with equal text: grouped by a 128-bit hash, then compared byte by byte.

All steps are DataFrame expressions. Only hashes travel for all documents; the
texts themselves travel only where a hash repeats, and copies are merged before
the shuffle, so a text that fills a third of the corpus costs one row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.storage import stored


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space made one space; a missing text is empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    content_hash: Callable[[Column], Column] = lambda c: F.unhex(F.md5(c)),
) -> DataFrame:
    """One row per row of `docs`: (doc_id, keep_id, group_size, kept, text_sha256).

    keep_id is the smallest id among the rows whose normalised texts are equal; that
    row stays. Rows that repeat the kept id with the same text all count as kept, as
    do rows without id in a group where no row has one. `content_hash` may be any
    function of the text: texts that share a hash are told apart by their bytes.
    """
    texts = docs.select(F.col(key).alias("doc_id"), normalised(F.col(text)).alias("content"))
    texts = texts.withColumn("hash", content_hash(F.col("content")))
    hashed = stored(texts.select("doc_id", "hash", F.sha2("content", 256).alias("text_sha256")), "text-hashes")
    repeated = stored(
        hashed.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash"), "repeated-hashes"
    )

    # Equal texts under one hash: grouping by the text itself compares its bytes.
    shared = texts.join(repeated, "hash", "left_semi")
    same_text = shared.groupBy("hash", "content").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    groups = stored(
        same_text.groupBy("hash").agg(
            F.count(F.lit(1)).alias("texts"), F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
        ),
        "text-groups",
    )
    result = hashed.join(groups.where("texts = 1").drop("texts"), "hash", "left")

    collided = stored(groups.where("texts > 1").select("hash"), "collided-hashes")
    if not collided.isEmpty():
        apart = shared.join(collided, "hash", "left_semi").join(same_text, ["hash", "content"])
        apart = apart.select("hash", "doc_id", F.sha2("content", 256).alias("text_sha256"), "keep_id", "group_size")
        result = result.join(collided, "hash", "left_anti").unionByName(apart)

    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return result.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, key: Column, content: Column, copies: DataFrame) -> DataFrame:
    """`docs` without those that `copies` (doc_id, content, kept) marks as not kept, and with each other one once.

    `key` and `content` are the columns of `docs` that tell which document a row holds. Dropped
    copies grow with the corpus, so they are never broadcast: both sides are dealt out by document.
    """
    marked = copies.groupBy("doc_id", "content").agg(F.min("kept").alias("kept"), F.count(F.lit(1)).alias("n"))
    marked = stored(marked.where("n > 1 OR NOT kept"), "dropped-copies").hint("merge")
    left = docs.join(marked, key.eqNullSafe(marked["doc_id"]) & (content == marked["content"]), "left_anti")
    repeated = marked.where("kept").select("doc_id", "content")
    if repeated.isEmpty():
        return left
    same = key.eqNullSafe(repeated["doc_id"]) & (content == repeated["content"])
    parts = [" ".join([name, *docs.columns]) for name in ("id", "content")]  # no column has such a name
    again = docs.join(repeated, same, "left_semi").withColumns(dict(zip(parts, (key, content))))
    return left.union(again.dropDuplicates(parts).drop(*parts))


def drop_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with, of equal texts, only one row, with the smallest id; all columns stay as they are."""
    copies = exact_duplicates(docs, key, text).where("group_size > 1")
    copies = copies.select("doc_id", F.col("text_sha256").alias("content"), "kept")
    return drop_copies(docs, docs[key], F.sha2(normalised(docs[text]), 256), copies)
