"""One clean set of payments from several sources: each payment once, contradictory ones apart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.plans.output import stored
from paylens.schema import FEED_PAYMENT_COLUMNS


def distinct_payments(*sources: DataFrame) -> DataFrame:
    """The distinct payments of all sources, and how many copies they hold of each.

    Payments are equal when all columns but the arrival time are, null being equal to null.
    """
    rows = reduce(DataFrame.unionByName, [s.select(*FEED_PAYMENT_COLUMNS) for s in sources])
    return rows.groupBy(*FEED_PAYMENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def without_conflicts(payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct payments whose id stands for one payment only, and those of all other ids.

    Payments without id never conflict.
    """
    ids = payments.where("dpt_id IS NOT NULL").groupBy("dpt_id").count().where("count > 1").select("dpt_id")
    ids = stored(ids, "contradictory-ids")
    return payments.join(ids, "dpt_id", "left_anti").select(payments.columns), payments.join(ids, "dpt_id", "left_semi").select(payments.columns)
