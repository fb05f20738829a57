"""Fraud rates by buyer cohort and promotion use.

The cohort comes from all of a buyer's payments, promoted or not, and is found
before the promotion filter. Payments are reduced to one row per (buyer,
used_promotion) in a single scan; the cohort is then a window over at most two
rows per buyer, and the final cells aggregate those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions import dates
from paylens.functions.flags import is_fraud, used_promotion
from paylens.operators.cohorts import with_known_cohort

TS = "transaction_created_datetime"
AMOUNT = "transaction_amount"


def buyer_promotion_counts(tx: DataFrame) -> DataFrame:
    """Per known buyer and promotion use: amount count, fraud count, row count, plus cohort_month.

    Buyers without any dated payment have no cohort and are left out; an undated
    payment keeps its buyer's cohort.
    """
    per_buyer = (
        tx.where(F.col("buyer_id").isNotNull())
        .groupBy("buyer_id", used_promotion().alias("used_promotion"))
        .agg(
            F.count(AMOUNT).alias("amount_count"),
            F.sum(is_fraud()).alias("fraud_count"),
            F.count(F.lit(1)).alias("row_count"),
            F.min(TS).alias("_first"),
        )
    )
    cohort = dates.month_bucket(F.min("_first").over(Window.partitionBy("buyer_id")))
    return per_buyer.withColumn("cohort_month", cohort).where(F.col("cohort_month").isNotNull())


def _rate(num: str, den: str):
    return F.col(num).cast("double") / F.col(den)


def cohort_promotion_fraud(tx: DataFrame) -> DataFrame:
    """Per (cohort_month, used_promotion): amount count, fraud count and fraud rate over all rows."""
    cells = buyer_promotion_counts(tx).groupBy("cohort_month", "used_promotion").agg(
        F.sum("amount_count").cast("bigint").alias("total_transactions"),
        F.sum("fraud_count").cast("bigint").alias("total_fraud"),
        F.sum("row_count").alias("_rows"),
    )
    return cells.select(
        "cohort_month",
        "used_promotion",
        "total_transactions",
        "total_fraud",
        _rate("total_fraud", "_rows").alias("fraud_rate"),
    )


def promotion_fraud(tx: DataFrame) -> DataFrame:
    """Per cohort, fraud among promoted payments only."""
    cells = (
        buyer_promotion_counts(tx)
        .where(F.col("used_promotion") == 1)
        .groupBy("cohort_month")
        .agg(
            F.sum("amount_count").cast("bigint").alias("promo_transactions"),
            F.sum("fraud_count").cast("bigint").alias("promo_fraud"),
            F.sum("row_count").alias("_rows"),
        )
    )
    return cells.select(
        "cohort_month", "promo_transactions", "promo_fraud", _rate("promo_fraud", "_rows").alias("promo_fraud_rate")
    )


def promoted_transactions(tx: DataFrame) -> DataFrame:
    """Promoted payments with the cohort their buyer has over all of its payments."""
    return with_known_cohort(tx).where(F.col("dpt_promotion_id").isNotNull())


def fraud_rate_matrix(rates: DataFrame) -> DataFrame:
    """fraud_rate as a matrix: one row per cohort, columns no_promotion and promotion."""
    wide = rates.groupBy("cohort_month").pivot("used_promotion", [0, 1]).agg(F.first("fraud_rate"))
    return wide.select("cohort_month", F.col("0").alias("no_promotion"), F.col("1").alias("promotion"))


def fraud_rate_matrix_percent(matrix: DataFrame) -> DataFrame:
    """Both matrix columns times 100, not rounded."""
    return matrix.select(
        "cohort_month",
        (F.col("no_promotion") * 100).alias("no_promotion"),
        (F.col("promotion") * 100).alias("promotion"),
    )


def promotion_fraud_series(promo: DataFrame) -> DataFrame:
    """Chart series: cohort as YYYY-MM text and promoted fraud rate in percent."""
    return promo.select(
        dates.month_label("cohort_month").alias("cohort_label"),
        (F.col("promo_fraud_rate") * 100).alias("promo_fraud_rate_percent"),
    )


def promotion_usage(tx: DataFrame) -> DataFrame:
    """Per promotion id: payments, distinct known buyers, fraud payments and fraud rate, and the
    most payments one known buyer made with it, with that buyer's share of the payments.

    A promotion used over and over by one buyer, or with a high fraud rate, is a
    candidate for abuse. Payments are first combined per (promotion, buyer), so a
    promotion carried by a third of all payments is spread over its buyers before
    the per-promotion step, which is partially aggregated again. Payments of an
    unknown buyer count in payments and fraud but belong to no buyer.
    """
    per_buyer = (
        tx.where(F.col("dpt_promotion_id").isNotNull())
        .groupBy("dpt_promotion_id", "buyer_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(is_fraud()).alias("_fraud"))
    )
    known = F.col("buyer_id").isNotNull()
    per_promotion = per_buyer.groupBy("dpt_promotion_id").agg(
        F.sum("_n").cast("bigint").alias("payments"),
        F.count(F.when(known, 1)).alias("buyers"),
        F.sum("_fraud").cast("bigint").alias("fraud_payments"),
        F.max(F.when(known, F.col("_n"))).cast("bigint").alias("top_buyer_payments"),
    )
    return per_promotion.select(
        "dpt_promotion_id",
        "payments",
        "buyers",
        "fraud_payments",
        (F.col("fraud_payments").cast("double") / F.col("payments")).alias("fraud_rate"),
        "top_buyer_payments",
        (F.col("top_buyer_payments").cast("double") / F.col("payments")).alias("top_buyer_share"),
    )


def fraud_after_promotion(tx: DataFrame) -> DataFrame:
    """Fraud per month before and after each buyer's first promoted payment, and of buyers without one (null).

    Payments are first reduced to one row per buyer and month, so a busy buyer adds few rows.
    Those without a buyer or time are left out; an empty promotion id is a promotion.
    """
    known = tx.where(F.col("buyer_id").isNotNull() & F.col(TS).isNotNull())
    months = known.groupBy("buyer_id", dates.month_bucket(TS).alias("month")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col("anomaly") > 0).alias("frauds"),
        F.min(F.when(F.col("dpt_promotion_id").isNotNull(), F.col(TS))).alias("promoted"),
    )
    buyer = Window.partitionBy("buyer_id")
    since = dates.calendar_months_between(F.min("promoted").over(buyer), "month")
    # A buyer has one row per distance, but without a promotion all its months are in one group.
    counts_buyer = since.isNotNull() | (F.col("month") == F.min("month").over(buyer))
    placed = months.withColumns({"months_since_first_promotion": since, "counts_buyer": counts_buyer})
    totals = placed.groupBy("months_since_first_promotion").agg(
        F.count_if("counts_buyer").alias("buyers"),
        F.sum("payments").alias("payments"),
        F.sum("frauds").alias("fraud_payments"),
    )
    return totals.withColumn("fraud_rate", _rate("fraud_payments", "payments"))
