"""Per-company activity measures: how fast a buyer pays, how dependent a seller is.

* payment_velocity compares each buyer's day with that buyer's trailing 30 days,
  so a sudden run of payments (card testing, account takeover) stands out.
* seller_concentration gives each seller the share of its received money that
  comes from its single largest buyer; a seller fed mostly by one buyer is a
  typical shape of a collusive pair.
* buyer_review_queue puts a model's payment scores and the spike days side by
  side per buyer, to order buyers for manual review.

Both reduce payments map-side to one row per (company, day) or (seller, buyer)
before anything is keyed by the company alone, so a company holding a third of
all payments adds at most one row per active day or per partner to the
per-company step, never its raw payments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions import dates

TS = "transaction_created_datetime"
AMOUNT = "transaction_amount"


def payment_velocity(tx: DataFrame, trailing_days: int = 30, spike_factor: float = 3.0) -> DataFrame:
    """Per known buyer and active calendar day: payments, amount, and the buyer's mean daily
    payments and amount over the `trailing_days` days before it.

    Days without payments count as zero in the trailing mean, so the mean is the
    trailing sum divided by `trailing_days`. is_spike is 1 when the day's payments
    exceed `spike_factor` times the trailing mean and the buyer paid at least once in
    the trailing days; a buyer's first day is never a spike.
    """
    daily = (
        tx.where(F.col("buyer_id").isNotNull() & F.col(TS).isNotNull())
        .groupBy("buyer_id", dates.epoch_day(TS).alias("_day"))
        .agg(F.count(F.lit(1)).alias("payments"), F.sum(AMOUNT).alias("amount"))
    )
    trailing = Window.partitionBy("buyer_id").orderBy("_day").rangeBetween(-trailing_days, -1)
    prior_payments = F.coalesce(F.sum("payments").over(trailing), F.lit(0))
    prior_amount = F.coalesce(F.sum("amount").over(trailing), F.lit(0))
    with_prior = daily.select(
        "buyer_id",
        "_day",
        "payments",
        "amount",
        prior_payments.alias("_prior_payments"),
        prior_amount.alias("_prior_amount"),
    )
    mean_payments = F.col("_prior_payments") / F.lit(float(trailing_days))
    return with_prior.select(
        "buyer_id",
        F.date_from_unix_date("_day").alias("payment_day"),
        F.col("payments").cast("bigint").alias("payments"),
        "amount",
        mean_payments.alias("trailing_mean_payments"),
        (F.col("_prior_amount").cast("double") / F.lit(float(trailing_days))).alias("trailing_mean_amount"),
        F.when(
            (F.col("_prior_payments") > 0) & (F.col("payments") > F.lit(spike_factor) * mean_payments), 1
        )
        .otherwise(0)
        .alias("is_spike"),
    )


def seller_concentration(tx: DataFrame) -> DataFrame:
    """Per known seller, over payments whose buyer is known too: money received, number of
    buyers, the top buyer (largest summed amount, smallest id on a tie), that buyer's money
    and its share of the seller's money.

    top_buyer_share is null when the seller's money is not positive, since a share of a
    zero or negative total means nothing. Buyers whose amounts are all null have no sum
    and are never the top buyer.
    """
    pair_money = (
        tx.where(F.col("buyer_id").isNotNull() & F.col("seller_id").isNotNull())
        .groupBy("seller_id", "buyer_id")
        .agg(F.sum(AMOUNT).alias("_money"))
    )
    # min over (-money, buyer_id) picks the largest money, then the smallest id.
    best = F.min(F.when(F.col("_money").isNotNull(), F.struct((-F.col("_money")).alias("m"), "buyer_id")))
    per_seller = pair_money.groupBy("seller_id").agg(
        F.sum("_money").alias("received_amount"),
        F.count(F.lit(1)).alias("buyers"),
        best.alias("_best"),
    )
    return per_seller.select(
        "seller_id",
        "received_amount",
        "buyers",
        F.col("_best.buyer_id").alias("top_buyer_id"),
        (-F.col("_best.m")).alias("top_buyer_amount"),
        F.when(
            F.col("received_amount") > 0,
            (-F.col("_best.m")).cast("double") / F.col("received_amount").cast("double"),
        ).alias("top_buyer_share"),
    )


def buyer_review_queue(scored: DataFrame, velocity: DataFrame) -> DataFrame:
    """Per known buyer: payments, mean and highest fraud_probability of its scored payments,
    active days and spike days, to order buyers for manual review.

    `scored` is payments with a fraud_probability column (a model's score);
    `velocity` is payment_velocity's output. Both are reduced to one row per buyer
    (partial aggregation first) before they are joined. The table carries no global
    rank, which would take every buyer through one task; sort it where it is written,
    by mean_fraud_probability and spike_days, descending.
    """
    scores = (
        scored.where(F.col("buyer_id").isNotNull())
        .groupBy("buyer_id")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.avg("fraud_probability").alias("mean_fraud_probability"),
            F.max("fraud_probability").alias("max_fraud_probability"),
        )
    )
    days = velocity.groupBy("buyer_id").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.sum("is_spike").cast("bigint").alias("spike_days"),
    )
    joined = scores.join(days, "buyer_id", "left")
    return joined.select(
        "buyer_id",
        "payments",
        "mean_fraud_probability",
        "max_fraud_probability",
        F.coalesce(F.col("active_days"), F.lit(0)).cast("bigint").alias("active_days"),
        F.coalesce(F.col("spike_days"), F.lit(0)).cast("bigint").alias("spike_days"),
    )
