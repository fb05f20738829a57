"""Rings of two or three companies through which money returns to its payer.

A ring's payments lie within 30 days, so rings are sought among the payments of each two
neighbouring 30-day spans, and only among companies that both pay and are paid. Those are
ranked by their number of partners, and a ring of three is found from its lowest-ranked
member: a company has few partners that outrank it, however many it has in all, so a busy
company lists no paths of its own.
Only for rings whose links all exist are payment times looked at, in one pass in time order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.plans.output import stored

TS = "transaction_created_datetime"
SPAN_DAYS = 30
EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def payment_moves(tx: DataFrame) -> DataFrame:
    """(span, payer, payee, time): distinct payments between different companies, each of which both
    pays and is paid, with the 30-day span they lie in. No other payment can be part of a ring."""
    known = tx.where(f"buyer_id <> seller_id AND {TS} IS NOT NULL")
    moves = known.select(F.col("buyer_id").alias("payer"), F.col("seller_id").alias("payee"), F.col(TS).alias("time"))
    traders = stored(moves.select("payer").intersect(moves.select("payee")), "payers-and-payees")
    for role in ("payer", "payee"):
        moves = moves.join(traders.select(F.col("payer").alias(role)), role, "left_semi")
    span = F.floor(F.timestamp_diff("SECOND", F.expr(EPOCH), F.col("time")) / (SPAN_DAYS * 86400))
    return moves.distinct().select(span.alias("span"), "payer", "payee", "time")


def _rings(moves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(span, company_1, company_2[, company_3]) of all rings of two and of three whose links have payments
    in the span or the one after it."""
    seen = moves.select(F.explode(F.array(F.col("span") - 1, "span")).alias("span"), "payer", "payee", "time")
    links = stored(seen.groupBy("span", "payer", "payee").agg(F.min("time").alias("first"), F.max("time").alias("last")), "payment-links")

    # A ring's members each pay and are paid within its span.
    ends = F.explode(F.array(F.struct(F.col("payer").alias("company"), F.lit(True).alias("pays")), F.struct(F.col("payee").alias("company"), F.lit(False).alias("pays"))))
    degrees = links.select("span", ends.alias("end")).select("span", "end.*").groupBy("span", "company")
    degrees = degrees.agg(F.count("*").alias("count"), F.max("pays").alias("pays"), F.min("pays").alias("only_pays"))
    degrees = stored(degrees.where("pays AND NOT only_pays").select("span", "company", "count"), "link-counts")
    ranked = links
    for role in ("payer", "payee"):
        ranked = ranked.join(degrees.select("span", F.col("company").alias(role), F.struct("count", "company").alias(f"{role}_rank")), ["span", role])
    ranked = stored(ranked, "ranked-links")
    pair = ranked.groupBy("span", F.least("payer", "payee").alias("a"), F.greatest("payer", "payee").alias("b"))
    two = pair.count().where("count = 2").select("span", F.array("a", "b").alias("ring"))
    # The lowest-ranked member pays one of the others and is paid by the other one.
    paid = ranked.where("payer_rank < payee_rank").select("span", F.col("payer").alias("a"), F.col("payee").alias("b"), F.col("first").alias("first_ab"), F.col("last").alias("last_ab"))
    paying = ranked.where("payee_rank < payer_rank").select("span", F.col("payee").alias("a"), F.col("payer").alias("c"), F.col("first").alias("first_ca"), F.col("last").alias("last_ca"))
    between = ranked.select("span", F.col("payer").alias("b"), F.col("payee").alias("c"), F.col("first").alias("first_bc"), F.col("last").alias("last_bc"))
    three = paid.join(paying, ["span", "a"]).where("b <> c").join(between, ["span", "b", "c"])
    # From one of the members, the links can be used in order of time.
    in_order = [f"first_{x} <= last_{y} AND first_{y} <= last_{z}" for x, y, z in (("ab", "bc", "ca"), ("bc", "ca", "ab"), ("ca", "ab", "bc"))]
    three = three.where(" OR ".join(f"({x})" for x in in_order))
    turned = F.when((F.col("a") < F.col("b")) & (F.col("a") < F.col("c")), F.array("a", "b", "c"))
    turned = turned.when(F.col("b") < F.col("c"), F.array("b", "c", "a")).otherwise(F.array("c", "a", "b"))
    three = three.select("span", turned.alias("ring"))
    return two, three


def _returns(rings: DataFrame, moves: DataFrame, size: int) -> DataFrame:
    """(ring, first_start, fastest): the earliest start and shortest duration of each ring's round trips."""
    following = F.transform("ring", lambda c, i: F.struct(i.alias("leg"), c.alias("payer"), F.get("ring", (i + 1) % size).alias("payee")))
    legs = rings.select("span", "ring", F.explode(following).alias("link")).select(F.col("span").alias("ring_span"), "ring", "link.*")
    legs = legs.withColumn("span", F.explode(F.array("ring_span", F.col("ring_span") + 1)))
    steps = legs.join(moves, ["span", "payer", "payee"]).select("ring_span", "ring", "leg", "time", F.col("time").alias("done"))
    # All payments of the ring at the same time or later, the latest first.
    later = Window.partitionBy("ring_span", "ring").orderBy(F.col("time").desc())
    for _ in range(size - 1):
        # The earliest end of a trip that goes on with the next leg.
        on_leg = [F.min(F.when(F.col("leg") == (leg + 1) % size, F.col("done"))).over(later) for leg in range(size)]
        chosen: Column = reduce(lambda rest, leg: F.when(F.col("leg") == leg, on_leg[leg]).otherwise(rest), range(size), F.lit(None))
        steps = steps.withColumn("done", chosen)
    trips = steps.where(F.col("done") <= F.col("time") + F.expr(f"INTERVAL '{SPAN_DAYS}' DAY"))
    fastest = F.min(F.timestamp_diff("MICROSECOND", F.col("time"), F.col("done")))
    return trips.groupBy("ring").agg(F.min("time").alias("first_start"), fastest.alias("fastest"))


def round_trips(tx: DataFrame) -> DataFrame:
    """(company_1, company_2, company_3, first_start, fastest_return_seconds) per ring with a round trip.

    A round trip pays along the ring and back to its first payer within 30 days, each payment
    at or after the one before. company_1 is the ring's smallest id and pays company_2; company_3
    is missing in a ring of two. Payments without a party or time do not count, and neither do
    amounts and repeated rows.
    """
    moves = stored(payment_moves(tx), "payment-moves")
    two, three = _rings(moves)
    found = _returns(two, moves, 2).unionByName(_returns(three.distinct(), moves, 3))
    return found.select(
        *[F.get("ring", F.lit(i)).alias(f"company_{i + 1}") for i in range(3)],
        "first_start",
        F.floor(F.col("fastest") / 1_000_000).cast("long").alias("fastest_return_seconds"),
    )
