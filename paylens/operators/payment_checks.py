"""Check every payment before analysis, and count the failures per load month.

Repeated and conflicting payments are found by partial aggregates over the whole table; only
the few that repeat are joined back to the payments, so one payment that is repeated millions
of times costs each task one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions.dates import month_bucket
from paylens.plans.output import stored
from paylens.schema import FEED_PAYMENT_COLUMNS

TS = "transaction_created_datetime"

#: Checks that a row fails by its own values.
OWN_CHECKS = {
    "missing_id": "dpt_id IS NULL",
    "missing_time": f"{TS} IS NULL",
    "missing_amount": "transaction_amount IS NULL",
    "missing_party": "buyer_id IS NULL OR seller_id IS NULL",
    "nonpositive_amount": "transaction_amount <= 0",
    "self_payment": "buyer_id = seller_id",
    "created_after_ingested": f"{TS} > ingested_at",
}

CHECKS = [*OWN_CHECKS, "unknown_party", "repeated_row", "conflicting_id"]


def _content() -> Column:
    """All of a payment but its arrival, as one value that is never null and compares null with null."""
    return F.struct(*FEED_PAYMENT_COLUMNS)


def _numbered_copies(tx: DataFrame, contents: DataFrame) -> DataFrame:
    """`tx` plus repeated_row: true for each copy of a payment after the first that arrived."""
    repeated = stored(contents.where("copies > 1").select(_content().alias("content"), "first_arrival"), "repeated-payments")
    joined = tx.join(repeated, _content() == F.col("content"), "left").drop("content")
    is_first = F.col("ingested_at").eqNullSafe(F.col("first_arrival")) & F.col("first_arrival").isNotNull()
    others = joined.where(~is_first).select(*tx.columns, F.col("first_arrival").isNotNull().alias("repeated_row"))
    # Copies that arrived first at the same moment are equal in all columns: one of them is the first.
    tied = joined.where(is_first).groupBy(*tx.columns).count()
    tied = tied.select(*tx.columns, F.explode(F.sequence(F.lit(1), F.col("count"))).alias("nth"))
    return others.unionByName(tied.select(*tx.columns, (F.col("nth") > 1).alias("repeated_row")))


def failing_payments(tx: DataFrame, companies: DataFrame) -> DataFrame:
    """Every payment that fails a check, with load_month and the names of the checks it fails.

    A missing value fails only the checks for missing values. Of copies of a payment, all but the first
    to arrive fail; a payment id that stands for different payments fails on all of them.
    """
    contents = stored(tx.groupBy(*FEED_PAYMENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"), F.min("ingested_at").alias("first_arrival")), "distinct-payments")
    conflicts = contents.where("dpt_id IS NOT NULL").groupBy("dpt_id").count().where("count > 1")
    conflicts = stored(conflicts.select("dpt_id", F.lit(True).alias("conflicting_id")), "conflicting-ids")
    known = stored(companies.where("company_id IS NOT NULL").select("company_id").distinct(), "known-companies")

    rows = _numbered_copies(tx, contents).join(conflicts, "dpt_id", "left")
    unknown = F.lit(False)
    for party in ("buyer_id", "seller_id"):
        rows = rows.join(known.select(F.col("company_id").alias(party), F.lit(True).alias(f"known_{party}")), party, "left")
        unknown = unknown | (F.col(party).isNotNull() & F.col(f"known_{party}").isNull())
    conditions = {name: F.expr(sql) for name, sql in OWN_CHECKS.items()}
    conditions |= {"unknown_party": unknown, "repeated_row": F.col("repeated_row"), "conflicting_id": F.col("conflicting_id")}
    failed = F.array_compact(F.array(*[F.when(conditions[name], name) for name in CHECKS]))
    marked = rows.select(month_bucket("ingested_at").alias("load_month"), *tx.columns, failed.alias("failed_checks"))
    return marked.where(F.size("failed_checks") > 0)


def check_counts(tx: DataFrame, failing: DataFrame) -> DataFrame:
    """(load_month, check, total_rows, failed_rows) for every load month of `tx` and every check."""
    months = tx.groupBy(month_bucket("ingested_at").alias("load_month")).agg(F.count(F.lit(1)).alias("total_rows"))
    months = months.select("load_month", F.explode(F.array(*map(F.lit, CHECKS))).alias("check"), "total_rows")
    failed = failing.select(F.col("load_month").alias("month"), F.explode("failed_checks").alias("failed")).groupBy("month", "failed").count()
    joined = months.join(failed, F.col("load_month").eqNullSafe(F.col("month")) & (F.col("check") == F.col("failed")), "left")
    return joined.select("load_month", "check", "total_rows", F.coalesce("count", F.lit(0)).alias("failed_rows"))
