"""When each company was blacklisted, and the payments it made or received while it was.

The company table keeps every change of a company's record. Its status periods follow from
those records; payments are then matched to the period that held at their time. The match
runs per company and calendar month, on the months in which a company was blacklisted: a
company with years of payments meets only one month of them at a time, and since the periods
are stored first, Spark broadcasts them while they are small and splits a hot company's
payments where they are not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.dates import month_bucket
from paylens.plans.output import stored

TS = "transaction_created_datetime"


def status_history(companies: DataFrame) -> DataFrame:
    """(company_id, is_blacklisted, valid_from, valid_to): one row per unbroken period of one status.

    Records without id, time or flag do not count. Of records with one time, any that is flagged 1
    makes the company blacklisted. A period ends where the next one starts; the last has no end.
    """
    records = companies.where("company_id IS NOT NULL AND updated_at IS NOT NULL AND blacklist_account_flag IS NOT NULL")
    statuses = records.groupBy("company_id", "updated_at").agg(
        F.max((F.col("blacklist_account_flag") == 1).cast("int")).alias("is_blacklisted")
    )
    in_time = Window.partitionBy("company_id").orderBy("updated_at")
    changes = statuses.withColumn("before", F.lag("is_blacklisted").over(in_time)).where(
        F.col("before").isNull() | (F.col("before") != F.col("is_blacklisted"))
    )
    return changes.select(
        "company_id", "is_blacklisted", F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(in_time).alias("valid_to")
    )


def blacklisted_months(history: DataFrame, tx: DataFrame) -> DataFrame:
    """The periods of blacklisting, once for each month with payments in which they hold."""
    month = month_bucket(TS)
    known = [r[0] for r in tx.where(F.col(TS).isNotNull()).select(month).distinct().collect()]  # as many as the data has months
    starts, ends = month_bucket("valid_from"), F.col("valid_to")
    held = F.filter(F.array(*map(F.lit, known)).cast("array<date>"), lambda m: (m >= starts) & (ends.isNull() | (m < ends)))
    return history.where("is_blacklisted = 1").select("company_id", F.explode(held).alias("month"), "valid_from", "valid_to")


def blacklist_breaches(tx: DataFrame, history: DataFrame) -> DataFrame:
    """Payments whose buyer or seller was blacklisted at their time, with buyer_blacklisted and seller_blacklisted.

    Repeated payments stay repeated. Payments without a time are left out, and a missing or unknown
    company was never blacklisted.
    """
    periods = stored(blacklisted_months(history, tx), "blacklisted-months")
    marked = tx.where(F.col(TS).isNotNull()).withColumn("_month", month_bucket(TS))
    for role in ("buyer", "seller"):
        held = periods.select(*[F.col(c).alias(f"_{role}_{c}") for c in periods.columns])
        at_the_time = (F.col(TS) >= F.col(f"_{role}_valid_from")) & (F.col(f"_{role}_valid_to").isNull() | (F.col(TS) < F.col(f"_{role}_valid_to")))
        same = (F.col(f"{role}_id") == F.col(f"_{role}_company_id")) & (F.col("_month") == F.col(f"_{role}_month"))
        marked = marked.join(held, same & at_the_time, "left")
    flags = {f"{role}_blacklisted": F.col(f"_{role}_company_id").isNotNull().cast("int") for role in ("buyer", "seller")}
    breaches = marked.where(F.col("_buyer_company_id").isNotNull() | F.col("_seller_company_id").isNotNull())
    return breaches.select("dpt_id", "buyer_id", "seller_id", "transaction_amount", TS, *[c.alias(n) for n, c in flags.items()])
