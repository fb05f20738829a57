"""Buyer velocity, seller concentration and the review queue against brute force on small built rows."""

import datetime as dt
import random
from decimal import Decimal

from paylens import schema
from paylens.operators import activity
from tests.fixture import ARRIVED


def _made_up_payments(spark, seed=11):
    # Made-up payments for the test: a hot buyer, a quiet month then a spike, ties in
    # money between buyers of one seller, null amounts, null ids and a refund-only seller.
    rnd = random.Random(seed)
    start = dt.datetime(2023, 1, 1, 8, 0)
    rows = []

    def add(buyer, seller, amount, t):
        rows.append((f"p{len(rows)}", buyer, seller, amount, t, None, 0, 0, 0, ARRIVED))

    for i in range(300):
        t = start + dt.timedelta(days=rnd.randint(0, 90), seconds=rnd.randint(0, 86399))
        amount = Decimal(rnd.choice(["5.00", "20.00", "-3.50", "100.00"])) if i % 13 else None
        add(1 if i % 2 == 0 else rnd.randint(2, 6), rnd.randint(10, 13), amount, t)
    for d in (0, 1, 40):
        add(7, 20, Decimal("1.00"), start + dt.timedelta(days=d))
    for k in range(6):
        add(7, 20, Decimal("1.00"), start + dt.timedelta(days=41, minutes=k))
    add(8, 30, Decimal("50.00"), start)
    add(9, 30, Decimal("50.00"), start + dt.timedelta(days=3))
    add(10, 30, None, start)
    add(11, 40, Decimal("-10.00"), start)
    add(None, 30, Decimal("999.00"), start)
    add(8, None, Decimal("999.00"), start)
    add(8, 30, Decimal("7.00"), None)
    return spark.createDataFrame(rows, schema.PAYMENTS), rows


def test_velocity_matches_brute_force(spark):
    df, rows = _made_up_payments(spark)
    days = {}
    for _, buyer, _, amount, t, *_ in rows:
        if buyer is None or t is None:
            continue
        n, s = days.get((buyer, t.date()), (0, None))
        days[(buyer, t.date())] = (n + 1, s if amount is None else (s or 0) + amount)
    got = {(r["buyer_id"], r["payment_day"]): r for r in activity.payment_velocity(df).collect()}
    assert set(got) == set(days)
    for (buyer, day), (n, s) in days.items():
        prior = [v for (b, d), v in days.items() if b == buyer and 1 <= (day - d).days <= 30]
        prior_n = sum(v[0] for v in prior)
        prior_s = [v[1] for v in prior if v[1] is not None]
        r = got[(buyer, day)]
        assert (r["payments"], r["amount"]) == (n, s)
        assert abs(r["trailing_mean_payments"] - prior_n / 30) < 1e-12
        assert abs(r["trailing_mean_amount"] - float(sum(prior_s)) / 30) < 1e-9
        assert r["is_spike"] == int(prior_n > 0 and n > 3 * prior_n / 30)
    # The quiet buyer: day 41 follows one payment on day 40, six payments is a spike.
    assert got[(7, dt.date(2023, 2, 11))]["is_spike"] == 1
    assert got[(7, dt.date(2023, 1, 1))]["is_spike"] == 0


def test_concentration_matches_brute_force(spark):
    df, rows = _made_up_payments(spark)
    money = {}
    for _, buyer, seller, amount, *_ in rows:
        if buyer is None or seller is None:
            continue
        prev = money.get((seller, buyer))
        money[(seller, buyer)] = prev if amount is None else (prev or 0) + amount
    got = {r["seller_id"]: r for r in activity.seller_concentration(df).collect()}
    sellers = {s for s, _ in money}
    assert set(got) == sellers
    for seller in sellers:
        mine = {b: m for (s, b), m in money.items() if s == seller}
        known = {b: m for b, m in mine.items() if m is not None}
        total = sum(known.values()) if known else None
        top = min(known, key=lambda b: (-known[b], b)) if known else None
        r = got[seller]
        assert (r["received_amount"], r["buyers"], r["top_buyer_id"]) == (total, len(mine), top)
        if top is not None:
            assert r["top_buyer_amount"] == known[top]
        if total is not None and total > 0:
            assert abs(r["top_buyer_share"] - float(known[top]) / float(total)) < 1e-12
        else:
            assert r["top_buyer_share"] is None
    # A tie in money goes to the smaller buyer id; a refund-only seller has no share.
    assert (got[30]["top_buyer_id"], got[30]["buyers"]) == (8, 3)
    assert got[40]["top_buyer_share"] is None


def test_review_queue_matches_brute_force(spark):
    df, rows = _made_up_payments(spark)
    # Made-up model scores for the test: a fixed probability per payment id.
    scores = {r[0]: (int(r[0][1:]) % 10) / 10 for r in rows}
    scored = spark.createDataFrame(
        [(r[0], r[1], scores[r[0]]) for r in rows], "dpt_id string, buyer_id bigint, fraud_probability double"
    )
    velocity = activity.payment_velocity(df)
    got = {r["buyer_id"]: r for r in activity.buyer_review_queue(scored, velocity).collect()}
    spikes = {}
    for v in velocity.collect():
        n, s = spikes.get(v["buyer_id"], (0, 0))
        spikes[v["buyer_id"]] = (n + 1, s + v["is_spike"])
    buyers = {r[1] for r in rows if r[1] is not None}
    assert set(got) == buyers
    for buyer in buyers:
        mine = [scores[r[0]] for r in rows if r[1] == buyer]
        r = got[buyer]
        assert r["payments"] == len(mine)
        assert abs(r["mean_fraud_probability"] - sum(mine) / len(mine)) < 1e-12
        assert r["max_fraud_probability"] == max(mine)
        assert (r["active_days"], r["spike_days"]) == spikes.get(buyer, (0, 0))
    # The quiet buyer pays on days 0, 1, 40 and 41: days 1 and 41 each exceed three
    # times a trailing mean of one payment in 30 days, so two of its four days spike.
    assert (got[7]["active_days"], got[7]["spike_days"]) == (4, 2)
