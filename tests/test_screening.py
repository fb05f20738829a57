"""Screening queries against their reference SQL, on the stored tables and on small invented
payments with busy companies, ties and repeats, and against plain calculations."""

import datetime as dt
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from paylens import schema
from paylens.operators import backtest, blacklist_history, namesakes, payment_checks, promotion_rushes, risk_spread, roc, round_trips, screening_sql
from paylens.plans import payment_store, screening
from paylens.plans.output import new_run_dir
from paylens.sources.tables import read_companies, read_payments
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import duck_for

CASES = [
    (screening.blacklist_breach_job, screening_sql.BLACKLIST_BREACHES_SQL),
    (screening.round_trip_payments_job, screening_sql.ROUND_TRIPS_SQL),
    (screening.company_namesakes, screening_sql.COMPANY_NAMESAKES_SQL),
    (screening.payments_quality_job, screening_sql.PAYMENT_CHECKS_SQL),
    (screening.promotion_rushes, screening_sql.PROMOTION_RUSHES_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_query_matches_reference_sql(spark, data_root, tables, query, sql):
    df, expected = query(spark, f"{data_root}/{tables}"), duck_for(f"{data_root}/{tables}").sql(sql)
    assert df.columns == list(expected.columns)
    assert_same_rows(spark_rows(df), expected.fetchall(), query.__name__)


def invented(spark, seed, rows=400, companies=9, days=100):
    """Made-up payments and company records; company 1 takes part in a third of the payments."""
    rng = random.Random(seed)
    start = dt.datetime(2024, 1, 1)
    moment = lambda: start + dt.timedelta(days=rng.randrange(days), hours=rng.choice([0, 0, 7, 12]))
    company = lambda: rng.choice([1, 1, 1, None, *range(2, companies)])
    tx = [(f"p{rng.randrange(rows)}", company(), company(), None, rng.choice([None, moment(), moment(), moment()]), None, rng.choice([0, 1]), 0, 0, moment()) for _ in range(rows)]
    tx += tx[: rows // 10]
    names = ["Acme", " ACME  ", "acme ltd", "Acme  Ltd", "B\tco", "b co", None, " ", "Élan", "elan", "solo"]
    records = [(rng.choice([None, *range(1, companies)]), rng.choice(names), "buyer", start, rng.choice([0, 0, 1, None]), rng.choice([None, moment(), moment(), moment()])) for _ in range(5 * companies)]
    payments, parties = spark.createDataFrame(tx, schema.PAYMENTS), spark.createDataFrame(records, schema.COMPANIES)
    duck = duckdb.connect()
    duck.register("payments", payments.toArrow())
    duck.register("companies", parties.toArrow())
    return payments, parties, duck


@pytest.mark.parametrize("seed", [1, 2])
def test_invented_payments_match_reference_sql(spark, seed):
    tx, companies, duck = invented(spark, seed)
    breaches = blacklist_history.blacklist_breaches(tx, blacklist_history.status_history(companies))
    assert breaches.count() > 20
    assert_same_rows(spark_rows(breaches), duck.sql(screening_sql.BLACKLIST_BREACHES_SQL).fetchall())
    assert_same_rows(spark_rows(round_trips.round_trips(tx)), duck.sql(screening_sql.ROUND_TRIPS_SQL).fetchall())
    checks = payment_checks.check_counts(tx, payment_checks.failing_payments(tx, companies))
    assert_same_rows(spark_rows(checks), duck.sql(screening_sql.PAYMENT_CHECKS_SQL).fetchall())
    for most_names in (1, 2, 6):  # with companies whose namesakes are listed, and without
        found = spark_rows(namesakes.company_namesakes(companies, most_names))
        assert found and found[0][2] > 0
        assert_same_rows(found, duck.sql(screening_sql.COMPANY_NAMESAKES_SQL).fetchall())


def test_rings_are_sought_among_payers_that_are_paid(spark):
    day = dt.datetime(2024, 1, 1)
    # Made-up payments: 1 and 2 pay each other, the first payment is there twice, 3 only pays and 4 is only paid.
    rows = [(f"p{i}", a, b, None, day, None, 0, 0, 0, day) for i, (a, b) in enumerate([(1, 2), (1, 2), (2, 1), (3, 1), (2, 4), (3, 4)])]
    tx = spark.createDataFrame(rows, schema.PAYMENTS)
    moves = round_trips.payment_moves(tx).select("payer", "payee", "time")
    assert sorted(spark_rows(moves)) == [(1, 2, day), (2, 1, day)]
    assert spark_rows(round_trips.round_trips(tx)) == [(1, 2, None, day, 0)]


def test_rushes_of_busy_promotions_match_reference_sql(spark):
    tx, _, _ = invented(spark, 7, days=12)
    tx = tx.withColumn("dpt_promotion_id", F.when(F.hash("dpt_id") % 3 != 0, F.substring("dpt_id", 2, 1)))
    duck = duckdb.connect()
    duck.register("payments", tx.toArrow())
    found = spark_rows(promotion_rushes.promotion_rushes(tx))
    assert max(r[3] for r in found) > 3
    assert_same_rows(found, duck.sql(screening_sql.PROMOTION_RUSHES_SQL).fetchall())


def test_breaches_are_payments_with_a_blacklisted_party(spark, data_root):
    from paylens.plans.network_plans import with_blacklist_flag

    breaches = screening.blacklist_breach_job(spark, f"{data_root}/odd").select("dpt_id", "buyer_id", "seller_id").distinct()
    marked = with_blacklist_flag(spark, f"{data_root}/odd").where("involves_blacklisted_user = 1")
    assert breaches.count() > 0 and breaches.exceptAll(marked.select(breaches.columns).distinct()).isEmpty()


def test_status_history_has_unbroken_periods(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    records = [(1, n, flag) for n, flag in [(1, 0), (2, 1), (2, 0), (3, 1), (5, 0), (6, None)]] + [(2, 4, 1), (None, 1, 1)]
    companies = spark.createDataFrame([(c, None, None, None, flag, day(n)) for c, n, flag in records], schema.COMPANIES)
    expected = [(1, 0, day(1), day(2)), (1, 1, day(2), day(5)), (1, 0, day(5), None), (2, 1, day(4), None)]
    assert_same_rows(spark_rows(blacklist_history.status_history(companies)), expected)


@pytest.mark.parametrize("seed", [3, 4])
def test_risk_solves_the_equations(spark, seed):
    tx, companies, duck = invented(spark, seed, rows=60, companies=40)
    tx = tx.unionByName(tx.limit(1).withColumns({"buyer_id": F.lit(901).cast("long"), "seller_id": F.lit(902).cast("long")}))
    duck.register("payments", tx.toArrow())
    pairs = duck.sql("SELECT buyer_id, seller_id FROM payments WHERE buyer_id <> seller_id").fetchall()
    bad = {r[0] for r in duck.sql("SELECT company_id FROM companies WHERE blacklist_account_flag = 1").fetchall()}
    ids = sorted({c for pair in pairs for c in pair})
    weights = np.zeros((len(ids), len(ids)))
    for buyer, seller in pairs:
        for a, b in ((buyer, seller), (seller, buyer)):
            weights[ids.index(a), ids.index(b)] += 1
    listed = np.array([c in bad for c in ids])
    equations = np.where(listed[:, None], 0, weights / weights.sum(axis=1, keepdims=True) / 2)
    exact = np.linalg.solve(np.eye(len(ids)) - equations, listed.astype(float))
    found = {r.company_id: r for r in risk_spread.risk_spread(tx, companies).collect()}
    assert sorted(found) == ids
    for i, company in enumerate(ids):
        assert abs(found[company].risk - exact[i]) <= 1e-6
        assert (found[company].is_blacklisted, found[company].partners) == (listed[i], (weights[i] > 0).sum())
    assert found[901].risk == found[902].risk == 0


def test_area_under_roc_counts_pairs(spark):
    rng = random.Random(6)
    rows = [(rng.choice(["a", "b", None]), rng.randrange(8) / 8, rng.randrange(2)) for _ in range(300)] + [("one kind", 0.5, 1)]
    found = dict(spark_rows(roc.area_under_roc(spark.createDataFrame(rows, "month string, p double, fraud int"), "month", "p", "fraud")))
    assert found.pop("one kind") is None and len(found) == 3
    for month, area in found.items():
        of_kind = [[p for m, p, fraud in rows if m == month and fraud == kind] for kind in (0, 1)]
        wins = [(p > q) + (p == q) / 2 for p in of_kind[1] for q in of_kind[0]]
        assert area == pytest.approx(sum(wins) / len(wins))


def test_scores_do_not_depend_on_labels_of_test_months(spark, data_root):
    tx = read_payments(spark, f"{data_root}/sf0.01")
    scored = backtest.scored_test_months(tx)
    in_test = F.col("transaction_created_datetime") >= F.lit(scored.agg(F.min("test_month")).first()[0])
    flipped = tx.withColumn("anomaly", F.when(in_test & F.col("anomaly").isNotNull(), F.when(F.col("anomaly") > 0, 0).otherwise(1)).otherwise(F.col("anomaly")))
    again = backtest.scored_test_months(flipped)
    assert_same_rows(spark_rows(again.select("test_month", "score")), spark_rows(scored.select("test_month", "score")))
    assert roc.area_under_roc(scored.withColumn("all", F.lit(1)), "all", "score", "fraud").first()[1] > 0.5


def test_backtest_without_earlier_fraud_scores_the_earlier_rate(spark):
    tx, _, _ = invented(spark, 5, days=40)
    months = backtest.monthly_results(backtest.scored_test_months(tx, months=1)).collect()
    assert len(months) == 1 and 0 <= months[0].mean_probability <= 1


def clean_rows(spark, data_dir, store):
    duck = duck_for(data_dir)
    version = payment_store.published(spark, store)[1]
    duck.register("feed", spark.read.parquet(f"{store}/{version}/feed/lines").where("outcome = 'payments'").toArrow())
    return duck.sql(screening_sql.CLEAN_PAYMENTS_SQL).fetchall(), version


def test_payment_store_can_be_built_again(spark, data_root, monkeypatch):
    odd, store = f"{data_root}/odd", new_run_dir(spark, "store")

    def fails(*args):
        raise RuntimeError("stopped on the way")

    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr(payment_store, "without_conflicts", fails)
        payment_store.payments_store_job(spark, odd, store)
    assert payment_store.published(spark, store) is None
    built = spark_rows(payment_store.payments_store_job(spark, odd, store))
    expected, version = clean_rows(spark, odd, store)
    assert_same_rows(built, expected)
    again = payment_store.payments_store_job(spark, odd, store)
    assert payment_store.published(spark, store)[:2] == (1, version)
    assert_same_rows(spark_rows(again), built)
    conflicts = spark.read.parquet(f"{store}/{version}/conflicts")
    rows = read_payments(spark, odd).count() + spark.read.parquet(f"{store}/{version}/feed/lines").where("outcome = 'payments'").count()
    assert sum(r[-1] for r in built) + conflicts.agg(F.sum("copies")).first()[0] == rows
    # Other inputs make a new version; the old one stays as it is.
    payment_store.payments_store_job(spark, f"{data_root}/sf0.001", store)
    assert payment_store.published(spark, store)[0] == 2
    assert spark.read.parquet(f"{store}/{version}/payments").count() == len(built)


def test_failing_payments_are_whole_rows(spark, data_root):
    odd = f"{data_root}/odd"
    tx = read_payments(spark, odd)
    failing = payment_checks.failing_payments(tx, read_companies(spark, odd))
    assert failing.select(tx.columns).exceptAll(tx).isEmpty()
    assert failing.where("array_contains(failed_checks, 'missing_id')").count() == tx.where("dpt_id IS NULL").count()
