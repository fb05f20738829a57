"""Promotions that many different buyers redeem at one seller within a day.

A buyer counts for a day that starts at some moment when its next payment lies within that day.
Every payment therefore adds one to a stretch of starting moments, and the count at any moment is
a running total of stretches begun and ended. Totals run within each calendar day, after the few
totals of whole days before it, so a promotion with a third of all payments is spread over its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TS = "transaction_created_datetime"
GROUP = ["dpt_promotion_id", "seller_id"]
EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
DAY = 86_400_000_000  # microseconds


def promotion_rushes(tx: DataFrame) -> DataFrame:
    """(dpt_promotion_id, seller_id, buyers, peak_buyers, peak_start) per promotion and seller.

    peak_buyers is the largest number of different buyers in any 24 hours, both ends included, that
    begin at a payment; peak_start is the first such beginning. Payments that lack a promotion, party
    or time are left out.
    """
    known = tx.select(*GROUP, "buyer_id", TS).dropna().distinct()
    moment = F.timestamp_diff("MICROSECOND", F.expr(EPOCH), F.col(TS))
    before = F.lag("at").over(Window.partitionBy(*GROUP, "buyer_id").orderBy("at"))
    stretches = known.withColumn("at", moment).withColumn("since", F.greatest(before + 1, F.col("at") - DAY))
    steps = F.array(
        F.struct(F.col("since").alias("at"), F.lit(1).alias("step"), F.lit(False).alias("is_payment")),
        F.struct((F.col("at") + 1).alias("at"), F.lit(-1).alias("step"), F.lit(False).alias("is_payment")),
        F.struct("at", F.lit(0).alias("step"), F.lit(True).alias("is_payment")),
    )
    moments = stretches.select(*GROUP, F.explode(steps).alias("s")).select(*GROUP, "s.*").groupBy(*GROUP, "at")
    moments = moments.agg(F.sum("step").alias("step"), F.max("is_payment").alias("is_payment")).withColumn("day", F.floor(F.col("at") / DAY))

    days = moments.groupBy(*GROUP, "day").agg(F.sum("step").alias("step"))
    earlier = Window.partitionBy(*GROUP).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*GROUP, "day", F.coalesce(F.sum("step").over(earlier), F.lit(0)).alias("carried"))
    so_far = F.sum("step").over(Window.partitionBy(*GROUP, "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    counted = moments.withColumn("so_far", so_far).where("is_payment").join(days, [*GROUP, "day"])
    peaks = counted.groupBy(*GROUP).agg(F.max(F.struct((F.col("carried") + F.col("so_far")).alias("buyers"), (-F.col("at")).alias("before"))).alias("peak"))

    buyers = known.select(*GROUP, "buyer_id").distinct().groupBy(*GROUP).agg(F.count(F.lit(1)).alias("buyers"))
    start = F.timestamp_add("MICROSECOND", -F.col("peak.before"), F.expr(EPOCH))
    return buyers.join(peaks, GROUP).select(*GROUP, "buyers", F.col("peak.buyers").alias("peak_buyers"), start.alias("peak_start"))
