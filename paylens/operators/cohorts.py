"""Buyer cohorts and buyer activity over time.

A buyer's cohort is the calendar month of its earliest payment, taken over all
of its payments before any other filter. Row-level results attach the buyer's
first time with an aggregate-and-join (partial aggregation, then an equi-join
that adaptive execution can broadcast or split when one buyer is huge) rather
than a window, which would put a whole buyer into one task.

Cell-level results never go back to the payment rows at all: payments are first
reduced to one row per (buyer, month) with map-side combine, and the cohort is
found with a window over those rows, which hold at most one row per month of the
data's span for any buyer, however many payments it makes.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions import dates
from paylens.functions.flags import is_flagged
from paylens.plans.output import stored
from paylens.schema import MONEY_SUM

TS = "transaction_created_datetime"
AMOUNT = "transaction_amount"
FIRST = "first_transaction_date"
MATRIX_OFFSETS = tuple(range(36))


def first_transactions(tx: DataFrame) -> DataFrame:
    """Per buyer_id (null forming its own group): the earliest non-null payment time."""
    return tx.groupBy("buyer_id").agg(F.min(TS).alias(FIRST))


def _known(tx: DataFrame) -> DataFrame:
    return tx.where(F.col("buyer_id").isNotNull())


def with_first_transaction(tx: DataFrame) -> DataFrame:
    """Every payment of a known buyer plus that buyer's first_transaction_date."""
    known = _known(tx)
    firsts = stored(first_transactions(known.select("buyer_id", TS)), "first-times")
    return known.join(firsts, "buyer_id", "inner").select(*tx.columns, FIRST)


def with_cohort_month(tx: DataFrame) -> DataFrame:
    """Every payment plus cohort_month, null for a null buyer or a buyer with no time.

    Null buyers are never pooled into one cohort: the left join matches nothing
    for a null key.
    """
    firsts = stored(first_transactions(_known(tx).select("buyer_id", TS)), "first-times")
    cohorts = firsts.select("buyer_id", dates.month_bucket(FIRST).alias("cohort_month"))
    return tx.join(cohorts, "buyer_id", "left").select(*tx.columns, "cohort_month")


def with_known_cohort(tx: DataFrame) -> DataFrame:
    """Payments whose buyer has a cohort, plus cohort_month; the others are left out."""
    firsts = first_transactions(_known(tx).select("buyer_id", TS)).where(F.col(FIRST).isNotNull())
    firsts = stored(firsts, "first-times")
    cohorts = firsts.select("buyer_id", dates.month_bucket(FIRST).alias("cohort_month"))
    return tx.join(cohorts, "buyer_id", "inner").select(*tx.columns, "cohort_month")


def month_bucket(tx: DataFrame) -> DataFrame:
    """Each payment's id, time and calendar month of creation."""
    return tx.select("dpt_id", TS, dates.month_bucket(TS).alias("transaction_month"))


def payment_month_offsets(tx: DataFrame) -> DataFrame:
    """Each payment with its buyer's cohort month and the month boundaries since it."""
    return with_cohort_month(tx).select(
        "dpt_id",
        "buyer_id",
        TS,
        "cohort_month",
        dates.calendar_months_between("cohort_month", TS).alias("months_since_first_transaction"),
    )


def year_month_diff(tx: DataFrame) -> DataFrame:
    """Each known-buyer payment with separate year and month-number differences from the first."""
    return with_first_transaction(tx).select(
        "dpt_id",
        "buyer_id",
        FIRST,
        TS,
        dates.year_diff(FIRST, TS).alias("year_diff"),
        dates.month_diff(FIRST, TS).alias("month_diff"),
    )


def complete_months_between(tx: DataFrame) -> DataFrame:
    """Each known-buyer payment with the complete months elapsed since the buyer's first."""
    return with_first_transaction(tx).select(
        "dpt_id",
        "buyer_id",
        FIRST,
        TS,
        dates.complete_months_between(FIRST, TS).alias("complete_months"),
    )


def late_transactions(tx: DataFrame, months: int = 3) -> DataFrame:
    """Payments after the buyer's first with more than `months` complete months elapsed."""
    joined = with_first_transaction(tx)
    return joined.where(
        (F.col(TS) > F.col(FIRST)) & (dates.complete_months_between(FIRST, TS) > months)
    )


def late_flagged_activity(tx: DataFrame, months: int = 3) -> DataFrame:
    """Per buyer with late payments: late id count and late flagged count (0 stays).

    The late payments are stored first: counting right after the join would need all payments
    of a buyer in one task, while counts of what is stored start in every task that reads it.
    """
    late = late_transactions(tx.select("buyer_id", TS, "dpt_id", is_flagged().alias("flagged")), months)
    late = stored(late.select("buyer_id", F.col("dpt_id").isNotNull().alias("has_id"), "flagged"), "late-payments")
    return late.groupBy("buyer_id").agg(
        F.count_if("has_id").alias("total_transactions"), F.sum("flagged").cast("bigint").alias("flagged_transactions")
    )


def buyer_activity(tx: DataFrame) -> DataFrame:
    """One row per known buyer: first time, id count, and year/month differences to the last time."""
    agg = (
        _known(tx)
        .groupBy("buyer_id")
        .agg(
            F.min(TS).alias(FIRST),
            F.count("dpt_id").alias("total_transactions"),
            F.max(TS).alias("_last"),
        )
    )
    return agg.select(
        "buyer_id",
        FIRST,
        "total_transactions",
        dates.year_diff(FIRST, "_last").alias("year_diff"),
        dates.month_diff(FIRST, "_last").alias("month_diff"),
    )


def buyer_month_totals(tx: DataFrame) -> DataFrame:
    """One row per (buyer, active calendar month) of dated payments of known buyers:
    the month's amount sum and count, id count, row count and earliest time.

    Payments are combined map-side before the shuffle.
    """
    return (
        tx.where(F.col("buyer_id").isNotNull() & F.col(TS).isNotNull())
        .groupBy("buyer_id", dates.month_bucket(TS).alias("activity_month"))
        .agg(
            F.sum(AMOUNT).alias("amount_sum"),
            F.count(AMOUNT).alias("amount_count"),
            F.count("dpt_id").alias("id_count"),
            F.count(F.lit(1)).alias("row_count"),
            F.count(F.when(F.col("anomaly") > 0, 1)).alias("fraud_count"),
            F.min(TS).alias("month_first"),
        )
    )


def with_cohort_offsets(per_month: DataFrame) -> DataFrame:
    """Add each buyer's cohort_month, first time and the month offset to buyer-month rows.

    The window runs over at most one row per month of the data's span per buyer,
    however many payments the buyer makes.
    """
    buyer = Window.partitionBy("buyer_id")
    return (
        per_month.withColumn("cohort_month", F.min("activity_month").over(buyer))
        .withColumn(FIRST, F.min("month_first").over(buyer))
        .withColumn(
            "months_since_first_transaction",
            dates.calendar_months_between("cohort_month", "activity_month"),
        )
    )


def buyer_months(tx: DataFrame) -> DataFrame:
    """Buyer-month totals with cohort month and month offset."""
    return with_cohort_offsets(buyer_month_totals(tx))


def _mean(total: str, count: str):
    return F.when(F.col(count) > 0, F.col(total).cast("double") / F.col(count))


def cohort_metrics(tx: DataFrame) -> DataFrame:
    """Spend, mean payment and distinct buyers per (cohort_month, months_since_first_transaction).

    total_transactions is money, not a count. Each buyer contributes exactly one
    buyer-month row to a cell, so distinct buyers is a plain count and needs no
    distinct aggregation.
    """
    return cohort_cells(buyer_months(tx))


def cohort_cells(months: DataFrame) -> DataFrame:
    """cohort_metrics from buyer-month rows that carry cohort offsets."""
    cells = months.groupBy("cohort_month", "months_since_first_transaction").agg(
        F.coalesce(F.sum("amount_sum"), F.lit(0)).cast(MONEY_SUM).alias("total_transactions"),
        F.sum("amount_count").alias("_n"),
        F.count(F.lit(1)).alias("unique_buyers"),
    )
    return cells.select(
        "cohort_month",
        "months_since_first_transaction",
        "total_transactions",
        _mean("total_transactions", "_n").alias("avg_transaction"),
        "unique_buyers",
    )


def approx_cohort_metrics(tx: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """cohort_metrics with unique_buyers estimated by an HLL sketch per cell.

    The sketches are mergeable partial aggregates, so the estimate costs no
    distinct shuffle; money and means stay exact.
    """
    cells = buyer_months(tx).groupBy("cohort_month", "months_since_first_transaction").agg(
        F.coalesce(F.sum("amount_sum"), F.lit(0)).cast(MONEY_SUM).alias("total_transactions"),
        F.sum("amount_count").alias("_n"),
        F.hll_sketch_estimate(F.hll_sketch_agg("buyer_id", lg_config_k)).alias("unique_buyers"),
    )
    return cells.select(
        "cohort_month",
        "months_since_first_transaction",
        "total_transactions",
        _mean("total_transactions", "_n").alias("avg_transaction"),
        F.col("unique_buyers").cast("bigint"),
    )


def cohort_summary(metrics: DataFrame) -> DataFrame:
    """Per cohort over cohort_metrics cells: summed spend, unweighted mean of cell means,
    summed buyer counts (so a buyer counts once per active offset)."""
    return metrics.groupBy("cohort_month").agg(
        F.sum("total_transactions").cast(MONEY_SUM).alias("total_transactions"),
        F.avg("avg_transaction").alias("avg_transaction"),
        F.sum("unique_buyers").cast("bigint").alias("unique_buyers"),
    )


def cohort_true_summary(tx: DataFrame) -> DataFrame:
    """Per cohort: total spend, payment-weighted mean payment and true buyer count."""
    agg = buyer_months(tx).groupBy("cohort_month").agg(
        F.coalesce(F.sum("amount_sum"), F.lit(0)).cast(MONEY_SUM).alias("total_amount"),
        F.sum("amount_count").alias("_n"),
        F.sum(F.when(F.col("months_since_first_transaction") == 0, 1).otherwise(0))
        .cast("bigint")
        .alias("buyers"),
    )
    return agg.select("cohort_month", "total_amount", _mean("total_amount", "_n").alias("avg_transaction"), "buyers")


def cohort_retention(tx: DataFrame) -> DataFrame:
    """Share of each cohort's buyers active at each month offset (1.0 at offset 0)."""
    cells = buyer_months(tx).groupBy("cohort_month", "months_since_first_transaction").agg(
        F.count(F.lit(1)).alias("active_buyers")
    )
    cohort = Window.partitionBy("cohort_month")
    size = F.max(
        F.when(F.col("months_since_first_transaction") == 0, F.col("active_buyers"))
    ).over(cohort)
    return cells.select(
        "cohort_month",
        "months_since_first_transaction",
        size.alias("cohort_size"),
        "active_buyers",
        (F.col("active_buyers").cast("double") / size).alias("retention"),
    )


def buyer_monthly_activity(tx: DataFrame) -> DataFrame:
    """Per buyer and active calendar month: id count and year/month differences from the first time."""
    return buyer_months(tx).select(
        "buyer_id",
        FIRST,
        dates.year_diff(FIRST, "activity_month").alias("year_diff"),
        dates.month_diff(FIRST, "activity_month").alias("month_diff"),
        F.col("id_count").alias("total_transactions"),
    )


def cohort_fraud_rates(tx: DataFrame) -> DataFrame:
    """Per (cohort_month, months_since_first_transaction): payments, fraud payments
    (anomaly > 0) and their ratio, over dated payments of known buyers.

    Shows how fraud evolves over a cohort's lifetime; the rate divides by all
    payments of the cell, as the promotion fraud rate does.
    """
    cells = buyer_months(tx).groupBy("cohort_month", "months_since_first_transaction").agg(
        F.sum("row_count").cast("bigint").alias("payments"),
        F.sum("fraud_count").cast("bigint").alias("fraud_payments"),
    )
    return cells.select(
        "cohort_month",
        "months_since_first_transaction",
        "payments",
        "fraud_payments",
        (F.col("fraud_payments").cast("double") / F.col("payments")).alias("fraud_rate"),
    )


def cohort_matrix(metrics: DataFrame, offsets: Iterable[int] = MATRIX_OFFSETS) -> DataFrame:
    """Cohort spend as a matrix: one row per cohort, column mK for offset K.

    Only the listed offsets become columns, so the schema is fixed; an absent
    cell is null, not 0.
    """
    offsets = list(offsets)
    wide = (
        metrics.groupBy("cohort_month")
        .pivot("months_since_first_transaction", offsets)
        .agg(F.first("total_transactions"))
    )
    return wide.select("cohort_month", *[F.col(str(k)).alias(f"m{k}") for k in offsets])


def cohort_matrix_millions(matrix: DataFrame) -> DataFrame:
    """Every matrix cell divided by 1,000,000 as a double, not rounded."""
    return matrix.select(
        "cohort_month",
        *[(F.col(c).cast("double") / 1_000_000).alias(c) for c in matrix.columns if c != "cohort_month"],
    )


def monthly_flag_counts(tx: DataFrame) -> DataFrame:
    """Per calendar month of dated payments: rows, and rows carrying each upstream risk label."""
    return (
        tx.where(F.col(TS).isNotNull())
        .groupBy(dates.month_bucket(TS).alias("transaction_month"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count(F.when(F.col("anomaly") > 0, 1)).alias("anomaly_rows"),
            F.count(F.when(F.col("is_outlier_iqr") == 1, 1)).alias("outlier_rows"),
            F.count(F.when(F.col("is_burst") == 1, 1)).alias("burst_rows"),
            F.count(F.when(is_flagged() == 1, 1)).alias("flagged_rows"),
        )
    )
