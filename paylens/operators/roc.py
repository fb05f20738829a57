"""Exact area under the ROC curve, per group, over any number of scored rows.

The area is the chance that a positive row scores above a negative one, ties counting half:
for each score, the positives with it times the negatives below it. Equal scores are counted
together first; the sum of negatives below is then a running total over ranges of scores,
within each range and over the few totals of whole ranges, so no group is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.plans.output import stored


def area_under_roc(scored: DataFrame, group: str, score: str, positive: str) -> DataFrame:
    """(group, area_under_roc) per value of `group`; `positive` is 1 or 0. The area is null without both kinds."""
    counts = scored.groupBy(F.col(group).alias("grp"), F.col(score).alias("score")).agg(
        F.sum(F.col(positive).cast("long")).alias("positives"), F.sum(1 - F.col(positive).cast("long")).alias("negatives")
    )
    ranges = stored(counts.repartitionByRange("grp", "score").withColumn("range", F.spark_partition_id()), "score-counts")

    totals = ranges.groupBy("grp", "range").agg(F.sum("negatives").alias("in_range"))
    before = Window.partitionBy("grp").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("grp", "range", F.coalesce(F.sum("in_range").over(before), F.lit(0)).alias("lower_ranges"))
    below = Window.partitionBy("grp", "range").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranges.withColumn("below", F.coalesce(F.sum("negatives").over(below), F.lit(0)))
    placed = placed.join(totals, placed["grp"].eqNullSafe(totals["grp"]) & (placed["range"] == totals["range"])).drop(totals["grp"])

    beaten = (F.col("lower_ranges") + F.col("below")).cast("decimal(19,0)") * 2 + F.col("negatives")
    sums = placed.groupBy("grp").agg(
        F.sum(F.col("positives") * beaten).alias("won_twice"), F.sum("positives").alias("p"), F.sum("negatives").alias("n")
    )
    pairs = 2.0 * F.col("p") * F.col("n")
    return sums.select(F.col("grp").alias(group), F.when(pairs > 0, F.col("won_twice").cast("double") / pairs).alias("area_under_roc"))
