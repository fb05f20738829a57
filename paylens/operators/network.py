"""Buyer-seller relationships, blacklist involvement and per-company connections.

A company is blacklisted when any of its records carries flag 1, whatever its
other records say. Blacklist marks are joined after grouping: the flag depends
only on the pair's ids, so the join runs over one row per pair rather than one
row per payment, and it joins against the distinct blacklisted ids so that it
can neither drop nor repeat rows.

The blacklisted ids are joined as they are: Spark broadcasts them where their
measured size allows it, and otherwise shuffles both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions.flags import is_burst, is_flagged
from paylens.plans.output import stored

PAIR = ["buyer_id", "seller_id"]


def blacklisted_ids(companies: DataFrame) -> DataFrame:
    """Distinct company ids with at least one record flagged 1; null ids never match."""
    return (
        companies.where((F.col("blacklist_account_flag") == 1) & F.col("company_id").isNotNull())
        .select("company_id")
        .distinct()
    )


def _mark(df: DataFrame, bad: DataFrame, name: str) -> DataFrame:
    """Two left joins against the distinct blacklisted ids; a null id matches nothing."""
    as_buyer = bad.select(F.col("company_id").alias("buyer_id"), F.lit(1).alias("_bad_buyer"))
    as_seller = bad.select(F.col("company_id").alias("seller_id"), F.lit(1).alias("_bad_seller"))
    marked = df.join(as_buyer, "buyer_id", "left").join(as_seller, "seller_id", "left")
    flag = F.when(F.col("_bad_buyer").isNotNull() | F.col("_bad_seller").isNotNull(), 1).otherwise(0)
    return marked.select(*df.columns, flag.alias(name))


def mark_blacklisted(df: DataFrame, companies: DataFrame, name: str = "involves_blacklisted_user") -> DataFrame:
    """Add `name`: 1 when buyer_id or seller_id is a blacklisted company, else 0."""
    return _mark(df, blacklisted_ids(companies), name)


def with_blacklist_flag(tx: DataFrame, companies: DataFrame, name: str = "involves_blacklisted_user") -> DataFrame:
    """Every payment plus `name` (default involves_blacklisted_user).

    The blacklisted ids are stored first, so that Spark knows their size before it shuffles payments.
    """
    return _mark(tx, stored(blacklisted_ids(companies), "blacklisted-companies"), name)


def pair_relationships(tx: DataFrame, companies: DataFrame) -> DataFrame:
    """Per directed pair as stored (null is a value): id count, flagged count, burst flag and
    blacklist involvement."""
    pairs = tx.groupBy(*PAIR).agg(
        F.count("dpt_id").alias("transaction_count"),
        F.sum(is_flagged()).cast("bigint").alias("flagged_transaction_count"),
        F.max(is_burst()).cast("int").alias("burst_flag"),
    )
    return mark_blacklisted(pairs, companies)


def suspicious(relationships: DataFrame) -> DataFrame:
    """Relationships with a flagged payment or a blacklisted party."""
    return relationships.where(
        (F.col("flagged_transaction_count") > 0) | (F.col("involves_blacklisted_user") == 1)
    )


def suspicious_relationships(tx: DataFrame, companies: DataFrame) -> DataFrame:
    return suspicious(pair_relationships(tx, companies))


def pair_flag_counts(tx: DataFrame) -> DataFrame:
    """Per directed pair as stored (null is a value): flagged payments.

    The keys of this table are the distinct pairs, so a role's distinct partners
    are a plain count over it: both roles read one partially aggregated pair
    table instead of each running a distinct aggregation over the payments.
    """
    return tx.groupBy(*PAIR).agg(F.sum(is_flagged()).cast("bigint").alias("flagged"))


def _connections(pairs: DataFrame, role: str, partner: str) -> DataFrame:
    return pairs.groupBy(F.col(role).alias("user_id")).agg(
        F.count(partner).alias("unique_partners"),
        F.sum("flagged").cast("bigint").alias("flagged_transactions"),
    )


def buyer_connections(tx: DataFrame) -> DataFrame:
    """Per buyer (null forming one row): distinct non-null sellers and flagged payments."""
    return _connections(pair_flag_counts(tx), "buyer_id", "seller_id")


def seller_connections(tx: DataFrame) -> DataFrame:
    """Per seller (null forming one row): distinct non-null buyers and flagged payments."""
    return _connections(pair_flag_counts(tx), "seller_id", "buyer_id")


def role_connections(tx: DataFrame) -> DataFrame:
    """Buyer rows followed by seller rows; identical rows from both roles both stay."""
    pairs = pair_flag_counts(tx)
    return _connections(pairs, "buyer_id", "seller_id").unionByName(_connections(pairs, "seller_id", "buyer_id"))


def user_connections(tx: DataFrame) -> DataFrame:
    """Per company over both roles: summed partners and summed flagged payments."""
    return role_connections(tx).groupBy("user_id").agg(
        F.sum("unique_partners").cast("bigint").alias("total_partners"),
        F.sum("flagged_transactions").cast("bigint").alias("total_flagged"),
    )


def approx_user_connections(tx: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """user_connections with each role's distinct partner count estimated by an HLL sketch.

    The sketch is a mergeable partial aggregate, so neither role needs the
    (company, partner) distinct shuffle; flagged counts stay exact.
    """

    def role(r: str, p: str) -> DataFrame:
        return tx.groupBy(F.col(r).alias("user_id")).agg(
            F.hll_sketch_estimate(F.hll_sketch_agg(p, lg_config_k)).alias("unique_partners"),
            F.sum(is_flagged()).cast("bigint").alias("flagged_transactions"),
        )

    both = role("buyer_id", "seller_id").unionByName(role("seller_id", "buyer_id"))
    return both.groupBy("user_id").agg(
        F.sum("unique_partners").cast("bigint").alias("total_partners"),
        F.sum("flagged_transactions").cast("bigint").alias("total_flagged"),
    )


def blacklist_exposure(tx: DataFrame, companies: DataFrame) -> DataFrame:
    """Per company exposed to blacklisted counterparties: how many, over how many payments,
    and how much money, plus whether the company itself is blacklisted.

    Payments are first reduced per directed pair; each side whose counterparty is
    blacklisted is then exposed through the pair's rows.
    """
    pairs = (
        tx.where(
            F.col("buyer_id").isNotNull()
            & F.col("seller_id").isNotNull()
            & (F.col("buyer_id") != F.col("seller_id"))
        )
        .groupBy(*PAIR)
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.sum("transaction_amount").alias("_amount"),
        )
    )
    bad = blacklisted_ids(companies)
    marked = (
        pairs.join(bad.select(F.col("company_id").alias("buyer_id"), F.lit(1).alias("_bad_buyer")), "buyer_id", "left")
        .join(bad.select(F.col("company_id").alias("seller_id"), F.lit(1).alias("_bad_seller")), "seller_id", "left")
        .where(F.col("_bad_buyer").isNotNull() | F.col("_bad_seller").isNotNull())
    )
    sides = marked.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("buyer_id").alias("company_id"),
                    F.col("seller_id").alias("partner_id"),
                    F.col("_bad_seller").isNotNull().alias("exposed"),
                    F.col("_bad_buyer").isNotNull().alias("self_bad"),
                    "_rows",
                    "_amount",
                ),
                F.struct(
                    F.col("seller_id").alias("company_id"),
                    F.col("buyer_id").alias("partner_id"),
                    F.col("_bad_buyer").isNotNull().alias("exposed"),
                    F.col("_bad_seller").isNotNull().alias("self_bad"),
                    "_rows",
                    "_amount",
                ),
            )
        ).alias("s")
    ).select("s.*")
    exposed = sides.where(F.col("exposed"))
    per_partner = exposed.groupBy("company_id", "partner_id").agg(
        F.sum("_rows").alias("_rows"),
        F.sum("_amount").alias("_amount"),
        F.max(F.col("self_bad").cast("int")).alias("_self_bad"),
    )
    return per_partner.groupBy("company_id").agg(
        F.max("_self_bad").cast("int").alias("is_blacklisted"),
        F.count(F.lit(1)).alias("blacklisted_partners"),
        F.sum("_rows").cast("bigint").alias("exposed_transactions"),
        F.coalesce(F.sum("_amount"), F.lit(0)).cast("decimal(28,2)").alias("exposed_amount"),
    )
