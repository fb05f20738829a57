"""How many tokens a corpus has under every context limit, from an exact histogram of document lengths.

Documents are counted by encoded length. Running sums over that histogram, whose
size follows the longest document and not the corpus, then answer totals,
quantiles and truncated totals for all limits at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.text_pieces import piece_encoder

#: Lengths per block of the running sums: blocks are summed in parallel, then their totals.
BLOCK = 1024


def token_lengths(docs: DataFrame, tokenizer_json: str, text: str = "text") -> DataFrame:
    """One row (n_tokens) per row of `docs`; a missing text has no tokens."""

    def lengths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_json)
        for batch in batches:
            packed = encoder.encode_all(t.as_py() for t in batch.column(0))
            counts = [len(ids) // encoder.width for ids in packed]
            yield pa.record_batch([pa.array(counts, pa.int64())], names=["n_tokens"])

    return docs.select(F.col(text).cast("string")).mapInArrow(lengths, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """(n_tokens, documents): the number of documents of each length that occurs."""
    return lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each length in the histogram would mean as a context limit.

    Per n_tokens: documents of that length, documents_longer and tokens_longer
    (both of longer documents), tokens_kept and tokens_cut if every document is
    truncated to the limit, and quantile, the share of documents that fit. An empty
    corpus gives no rows. For a limit between two lengths, see `truncated_total`.
    """
    rows = histogram.select("n_tokens", "documents", F.floor(F.col("n_tokens") / BLOCK).alias("block"))
    rows = rows.withColumn("tokens", F.col("n_tokens") * F.col("documents"))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    blocks = rows.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("d").over(later), F.lit(0)).alias("documents_after"),
        F.coalesce(F.sum("t").over(later), F.lit(0)).alias("tokens_after"),
        F.sum("d").over(every).alias("all_documents"),
        F.sum("t").over(every).alias("all_tokens"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.join(blocks, "block").select(
        "n_tokens",
        "documents",
        (F.coalesce(F.sum("documents").over(longer), F.lit(0)) + F.col("documents_after")).alias("documents_longer"),
        (F.coalesce(F.sum("tokens").over(longer), F.lit(0)) + F.col("tokens_after")).alias("tokens_longer"),
        "all_documents",
        "all_tokens",
    )
    cut = F.col("tokens_longer") - F.col("n_tokens") * F.col("documents_longer")
    return summed.select(
        "n_tokens",
        "documents",
        "documents_longer",
        "tokens_longer",
        (F.col("all_tokens") - cut).alias("tokens_kept"),
        cut.alias("tokens_cut"),
        (1 - F.col("documents_longer") / F.col("all_documents")).alias("quantile"),
    )


def truncated_total(limits: DataFrame, limit: int) -> DataFrame:
    """(documents_longer, tokens_kept) for any context limit, from the next longer length that occurs.

    Between two lengths, each longer document loses one token per token of the limit.
    """
    longer = F.when(F.col("n_tokens") > limit, F.struct("n_tokens", "documents", "documents_longer", "tokens_kept"))
    row = limits.agg(F.min(longer).alias("next"), F.max("tokens_kept").alias("all_tokens"))
    over = F.col("next.documents") + F.col("next.documents_longer")
    return row.select(
        F.coalesce(over, F.lit(0)).alias("documents_longer"),
        F.coalesce(F.col("next.tokens_kept") - over * (F.col("next.n_tokens") - limit), "all_tokens").alias("tokens_kept"),
    )


def length_quantile(limits: DataFrame, share: float) -> DataFrame:
    """(n_tokens): the smallest context limit that fits at least this share of the documents."""
    return limits.where(F.col("quantile") >= share).agg(F.min("n_tokens").alias("n_tokens"))
