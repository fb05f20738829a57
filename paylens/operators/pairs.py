"""Directed buyer-seller pairs: repeat trading, pair profiles and the pair fraud rule.

All pair results are single aggregations keyed by (buyer_id, seller_id), so
partial aggregation collapses a hot pair map-side before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions import dates

TS = "transaction_created_datetime"
AMOUNT = "transaction_amount"
PAIR = ["buyer_id", "seller_id"]
MICROS_PER_DAY = 86_400_000_000


def _both_known(tx: DataFrame) -> DataFrame:
    return tx.where(F.col("buyer_id").isNotNull() & F.col("seller_id").isNotNull())


def repeat_pairs(tx: DataFrame, more_than: int = 1) -> DataFrame:
    """Pairs as stored (null is a value, direction kept) with more than `more_than` counted ids."""
    return (
        tx.groupBy(*PAIR)
        .agg(F.count("dpt_id").alias("total_transactions_with_seller"))
        .where(F.col("total_transactions_with_seller") > more_than)
    )


def pair_profile(tx: DataFrame) -> DataFrame:
    """Per directed pair with both ids known: amount count, summed anomaly, last time and
    the span in whole days from the first to the last time."""
    agg = _both_known(tx).groupBy(*PAIR).agg(
        F.count(AMOUNT).alias("total_transactions"),
        F.coalesce(F.sum("anomaly"), F.lit(0)).cast("bigint").alias("flagged_fraud"),
        F.max(TS).alias("last_transaction"),
        F.min(TS).alias("_first"),
    )
    return agg.select(
        *PAIR,
        "total_transactions",
        "flagged_fraud",
        "last_transaction",
        dates.whole_days_between("_first", "last_transaction").alias("days_inactive"),
    )


def with_fraud_flag(pairs: DataFrame, span_days: int = 30) -> DataFrame:
    """fraud_flag is 1 when the pair has anomalies and spans more than `span_days` days."""
    flag = F.when((F.col("flagged_fraud") > 0) & (F.col("days_inactive") > span_days), 1).otherwise(0)
    return pairs.withColumn("fraud_flag", flag)


def pair_fraud_flags(tx: DataFrame, span_days: int = 30) -> DataFrame:
    return with_fraud_flag(pair_profile(tx), span_days)


def fraudulent_pairs(tx: DataFrame, span_days: int = 30) -> DataFrame:
    """Only the pairs whose fraud flag is set; a buyer may appear several times."""
    return pair_fraud_flags(tx, span_days).where(F.col("fraud_flag") == 1)


def clean_fraud_pairs(pairs: DataFrame) -> DataFrame:
    """Fill missing measures with 0 and turn them into doubles; other columns unchanged."""
    filled = {
        "flagged_fraud": F.coalesce(F.col("flagged_fraud").cast("double"), F.lit(0.0)),
        "days_inactive": F.coalesce(F.col("days_inactive").cast("double"), F.lit(0.0)),
    }
    return pairs.select([filled.get(c, F.col(c)).alias(c) for c in pairs.columns])


def fraud_summary(pairs: DataFrame) -> DataFrame:
    """Exactly one row: summed anomaly, mean pair span and distinct buyers of the pairs."""
    return pairs.agg(
        F.coalesce(F.sum("flagged_fraud"), F.lit(0.0)).cast("double").alias("total_fraud_transactions"),
        F.avg("days_inactive").alias("avg_days_inactive"),
        F.count_distinct("buyer_id").alias("total_fraud_buyers"),
    )


def pair_longest_gap(tx: DataFrame) -> DataFrame:
    """Per directed pair: payment count and the longest quiet period in whole days.

    Times are first reduced to one row per (pair, calendar day) with the day's
    earliest and latest time. A gap inside one day is under 24 hours, so it is
    0 whole days; every longer gap runs between the last time of one active day
    and the first time of the next. The window therefore sorts at most one row
    per active day of a pair, never the pair's raw payments.
    """
    days = (
        tx.where(F.col("buyer_id").isNotNull() & F.col("seller_id").isNotNull() & F.col(TS).isNotNull())
        .groupBy(*PAIR, dates.epoch_day(TS).alias("_day"))
        .agg(F.min(TS).alias("_lo"), F.max(TS).alias("_hi"), F.count(F.lit(1)).alias("_n"))
    )
    ordered = Window.partitionBy(*PAIR).orderBy("_day")
    gaps = days.withColumn(
        "_gap", dates.whole_days_between(F.lag("_hi").over(ordered), F.col("_lo"))
    )
    return gaps.groupBy(*PAIR).agg(
        F.sum("_n").cast("bigint").alias("payments"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("bigint").alias("longest_gap_days"),
    )
