"""Derive the upstream risk labels from the payments themselves.

The payments carry is_outlier_iqr and is_burst from an upstream system; these
operators compute labels of the same kind so that they can be produced for data
that lacks them, or compared with the upstream ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TS = "transaction_created_datetime"
AMOUNT = "transaction_amount"


def iqr_outlier_labels(tx: DataFrame, k: float = 1.5, accuracy: int = 10_000) -> DataFrame:
    """Every payment plus the interquartile fences of all amounts and iqr_outlier:
    1 when the amount lies below q1 - k*IQR or above q3 + k*IQR, else 0 (null amount: 0).

    Quartiles come from percentile_approx, a mergeable sketch with rank error about
    1/accuracy, computed in one pass and evaluated once as a scalar subquery.
    """
    amounts = tx.select(F.col(AMOUNT).cast("double").alias("a"))
    quartiles = amounts.select(F.percentile_approx("a", [0.25, 0.75], accuracy)).scalar()
    q1, q3 = F.element_at(quartiles, 1), F.element_at(quartiles, 2)
    iqr = q3 - q1
    lower, upper = q1 - F.lit(k) * iqr, q3 + F.lit(k) * iqr
    a = F.col(AMOUNT).cast("double")
    return tx.select(
        *tx.columns,
        lower.alias("lower_fence"),
        upper.alias("upper_fence"),
        F.when((a < lower) | (a > upper), 1).otherwise(0).alias("iqr_outlier"),
    )


def burst_labels(tx: DataFrame, window_seconds: int = 600, min_payments: int = 5) -> DataFrame:
    """Every payment plus burst_count, the buyer's payments in the window_seconds up to and
    including this one's time, and burst: 1 when burst_count >= min_payments.

    Exact without a window over the whole buyer: time is cut into buckets of
    window_seconds, and each payment is also copied, as context, into the next
    bucket. A payment's trailing window then lies inside its own bucket plus that
    context, so a window over (buyer, bucket) sees all of it, and no task holds
    more than two buckets of one buyer's payments. Payments without buyer or time
    get burst_count null and burst 0.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, F.col(TS))
    dated = tx.where(F.col("buyer_id").isNotNull() & F.col(TS).isNotNull()).withColumn(
        "_bucket", F.floor(F.timestamp_diff("SECOND", epoch, F.col(TS)) / window_seconds)
    )
    own = dated.withColumn("_own", F.lit(True))
    kept = {"buyer_id", TS, "_bucket"}
    context = dated.select(
        *[
            F.col(f.name) if f.name in kept else F.lit(None).cast(f.dataType).alias(f.name)
            for f in dated.schema.fields
        ],
        F.lit(False).alias("_own"),
    ).withColumn("_bucket", F.col("_bucket") + 1)
    trailing = (
        Window.partitionBy("buyer_id", "_bucket").orderBy("_micros").rangeBetween(-window_seconds * 1_000_000, 0)
    )
    counted = (
        own.unionByName(context)
        .withColumn("_micros", micros)
        .withColumn("burst_count", F.count(F.lit(1)).over(trailing))
        .where(F.col("_own"))
        .select(*tx.columns, "burst_count")
    )
    undated = tx.where(F.col("buyer_id").isNull() | F.col(TS).isNull()).withColumn(
        "burst_count", F.lit(None).cast("bigint")
    )
    return counted.unionByName(undated).withColumn(
        "burst", F.when(F.col("burst_count") >= min_payments, 1).otherwise(0)
    )
