"""How closely the payments of each company tie it to blacklisted companies.

A blacklisted company has risk 1; any other has half the mean risk of its partners, weighted
by payments. These are linear equations with one solution, found in steps: each step
computes every company's value from its partners' values of the step before. As influence
halves with every link, a Chebyshev step that also uses the values before last needs about half
as many passes over the links. What the equations leave over bounds the error, so the steps end
when it is small enough, whatever the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.operators.network import blacklisted_ids
from paylens.plans.output import stored

#: A partner's risk counts by half.
SHARE = 0.5

#: Largest error of a risk.
PRECISION = 5e-7


def company_links(tx: DataFrame) -> DataFrame:
    """(company_id, partner_id, weight): both directions of each link, weighing as many as its payments."""
    known = tx.where("buyer_id IS NOT NULL AND seller_id IS NOT NULL AND buyer_id <> seller_id")
    pairs = known.groupBy("buyer_id", "seller_id").count()
    ends = F.array(
        F.struct(F.col("buyer_id").alias("company_id"), F.col("seller_id").alias("partner_id")),
        F.struct(F.col("seller_id").alias("company_id"), F.col("buyer_id").alias("partner_id")),
    )
    both_ways = pairs.select(F.explode(ends).alias("link"), "count").select("link.*", "count")
    return both_ways.groupBy("company_id", "partner_id").agg(F.sum("count").alias("weight"))


def risk_spread(tx: DataFrame, companies: DataFrame, precision: float = PRECISION) -> DataFrame:
    """(company_id, is_blacklisted, partners, risk) of every company that trades with another.

    Payments without a buyer or seller and payments to oneself link nobody. Each risk is within
    `precision` of the exact solution.
    """
    links = stored(company_links(tx), "company-links")
    bad = stored(blacklisted_ids(companies), "blacklisted-companies")
    from_bad = links.join(bad.withColumnRenamed("company_id", "partner_id"), "partner_id", "left_semi")
    pull = from_bad.groupBy("company_id").agg(F.sum("weight").alias("bad_weight"))
    everyone = links.groupBy("company_id").agg(F.count(F.lit(1)).alias("partners"), F.sum("weight").alias("total"))
    everyone = stored(
        everyone.join(pull, "company_id", "left")
        .join(bad.withColumn("is_blacklisted", F.lit(1)), "company_id", "left")
        .select(
            "company_id",
            F.coalesce("is_blacklisted", F.lit(0)).alias("is_blacklisted"),
            "partners",
            (SHARE * F.coalesce("bad_weight", F.lit(0)) / F.col("total")).alias("direct"),
            "total",
        ),
        "linked-companies",
    )
    # Only companies that are not blacklisted have an unknown risk.
    unknown = everyone.where("is_blacklisted = 0").select("company_id", "direct", "total")
    inner = links.join(bad, "company_id", "left_anti").join(bad.withColumnRenamed("company_id", "partner_id"), "partner_id", "left_anti")
    inner = stored(inner, "links-of-unknown-risk")

    state = stored(unknown.select("company_id", "direct", "total", F.col("direct").alias("risk"), F.lit(0.0).alias("before")), "risk-0")
    momentum, step = 2.0, 1
    while True:
        partner = state.select(F.col("company_id").alias("partner_id"), "risk")
        received = inner.join(partner, "partner_id").groupBy("company_id").agg(F.sum(F.col("weight") * F.col("risk")).alias("received"))
        momentum = 1 / (1 - SHARE**2 / 4 * momentum)
        computed = F.col("direct") + SHARE * F.coalesce("received", F.lit(0.0)) / F.col("total")
        moved = state.join(received, "company_id", "left").withColumn("computed", computed)
        state = stored(
            moved.select(
                "company_id",
                "direct",
                "total",
                (F.col("before") + momentum * (F.col("computed") - F.col("before"))).alias("risk"),
                F.col("risk").alias("before"),
                "computed",
            ),
            f"risk-{step}",
        )
        # An error e of all risks leaves at least (1 - SHARE) * e over; `computed` has SHARE of it.
        left_over = state.agg(F.max(F.abs(F.col("computed") - F.col("before")))).first()[0] or 0.0
        if left_over * SHARE / (1 - SHARE) <= precision:
            break
        step += 1
    within = F.least(F.greatest("computed", F.lit(0.0)), F.lit(SHARE))
    return everyone.join(state.select("company_id", "computed"), "company_id", "left").select(
        "company_id", "is_blacklisted", "partners", F.when(F.col("is_blacklisted") == 1, 1.0).otherwise(within).alias("risk")
    )
