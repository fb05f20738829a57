"""Operators on the hand-built fixture, against answers worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from paylens.functions import flags
from paylens.operators import cohorts, graph, network, pairs, promotions
from tests.compare import assert_same_rows, spark_rows
from tests.fixture import A, B, C, D, E, X, Y, Z, companies, payments


def T(s):
    return dt.datetime.fromisoformat(s)


def M(s):
    return dt.date.fromisoformat(s + "-01")


@pytest.fixture(scope="module")
def tx(spark):
    return payments(spark)


@pytest.fixture(scope="module")
def users(spark):
    return companies(spark)


def test_first_transactions(tx):
    expected = [
        (A, T("2023-01-15 10:00")), (B, T("2023-01-31 23:00")), (C, T("2023-05-31 12:00")), (D, None),
        (E, T("2023-01-20 00:00")), (X, T("2023-11-20 00:00")), (None, T("2023-02-01 00:00")),
    ]
    assert_same_rows(spark_rows(cohorts.first_transactions(tx)), expected)


def test_buyer_activity(tx):
    got = [(r[0], r[2], r[3], r[4]) for r in spark_rows(cohorts.buyer_activity(tx))]
    expected = [(A, 4, 0, 4), (B, 3, 0, 2), (C, 2, 0, 5), (D, 1, None, None), (E, 1, 0, 1), (X, 2, 1, -9)]
    assert_same_rows(got, expected)


def test_buyer_monthly_activity(tx):
    got = [(r[0], r[2], r[3], r[4]) for r in spark_rows(cohorts.buyer_monthly_activity(tx))]
    expected = [
        (A, 0, 0, 2), (A, 0, 4, 2), (B, 0, 0, 1), (B, 0, 1, 1), (B, 0, 2, 1), (C, 0, 0, 1), (C, 0, 5, 1),
        (E, 0, 0, 0), (E, 0, 1, 1), (X, 0, 0, 1), (X, 1, -9, 1),
    ]
    assert_same_rows(got, expected)


def test_late_flagged_activity(tx):
    assert_same_rows(spark_rows(cohorts.late_flagged_activity(tx)), [(A, 1, 1), (C, 1, 0)])


def test_repeat_pairs(tx):
    assert_same_rows(spark_rows(pairs.repeat_pairs(tx)), [(A, X, 3), (B, X, 2), (C, Y, 2)])


def test_cohort_metrics_and_summary(tx):
    metrics = cohorts.cohort_metrics(tx)
    expected = [
        (M("2023-01"), 0, Decimal("605.00"), 151.25, 3), (M("2023-01"), 1, Decimal("40.00"), 20.0, 2),
        (M("2023-01"), 2, Decimal("0.00"), None, 1), (M("2023-01"), 4, Decimal("120.00"), 60.0, 1),
        (M("2023-05"), 0, Decimal("10.00"), 10.0, 1), (M("2023-05"), 5, Decimal("20.00"), 20.0, 1),
        (M("2023-11"), 0, Decimal("40.00"), 40.0, 1), (M("2023-11"), 3, Decimal("60.00"), 60.0, 1),
    ]
    assert_same_rows(spark_rows(metrics), expected)
    summary = [
        (M("2023-01"), Decimal("765.00"), 231.25 / 3, 7),
        (M("2023-05"), Decimal("30.00"), 15.0, 2),
        (M("2023-11"), Decimal("100.00"), 50.0, 2),
    ]
    assert_same_rows(spark_rows(cohorts.cohort_summary(metrics)), summary)


def test_cohort_matrix_is_sparse(tx):
    matrix = cohorts.cohort_matrix(cohorts.cohort_metrics(tx), offsets=range(6))
    row = {r["cohort_month"]: r for r in matrix.collect()}[M("2023-01")]
    assert [row[f"m{k}"] for k in range(6)] == [Decimal("605.00"), Decimal("40.00"), Decimal("0.00"), None, Decimal("120.00"), None]


def test_pair_profile_and_fraud_flag(tx):
    expected = [
        (A, X, 3, 1, 119, 1), (A, Y, 1, 1, 0, 0), (B, X, 1, 1, 30, 0), (C, Y, 2, 2, 122, 1),
        (D, Z, 1, 0, None, 0), (E, Z, 2, 0, 12, 0), (X, A, 1, 1, 0, 0), (X, X, 1, 0, 0, 0),
    ]
    got = [(r[0], r[1], r[2], r[3], r[5], r[6]) for r in spark_rows(pairs.pair_fraud_flags(tx))]
    assert_same_rows(got, expected)


def test_fraud_summary(tx):
    summary = pairs.fraud_summary(pairs.clean_fraud_pairs(pairs.fraudulent_pairs(tx)))
    assert spark_rows(summary) == [(3.0, 120.5, 2)]


def test_fraud_summary_of_nothing(tx):
    empty = pairs.clean_fraud_pairs(pairs.fraudulent_pairs(tx.limit(0)))
    assert spark_rows(pairs.fraud_summary(empty)) == [(0.0, None, 0)]


def test_cohort_promotion_fraud(tx):
    expected = [
        (M("2023-01"), 0, 5, 1, 1 / 6), (M("2023-01"), 1, 3, 2, 2 / 3), (M("2023-05"), 0, 1, 0, 0.0),
        (M("2023-05"), 1, 1, 1, 1.0), (M("2023-11"), 0, 2, 1, 0.5),
    ]
    assert_same_rows(spark_rows(promotions.cohort_promotion_fraud(tx)), expected)
    promo = [(M("2023-01"), 3, 2, 2 / 3), (M("2023-05"), 1, 1, 1.0)]
    assert_same_rows(spark_rows(promotions.promotion_fraud(tx)), promo)


def test_suspicious_relationships(tx, users):
    expected = [
        (A, X, 3, 2, 1, 0), (B, X, 2, 1, 0, 0), (None, Y, 1, 1, 0, 1), (A, Y, 1, 1, 0, 1),
        (X, A, 1, 1, 0, 0), (X, X, 1, 1, 0, 0), (C, Y, 2, 0, 0, 1), (D, Z, 1, 0, 0, 1),
    ]
    assert_same_rows(spark_rows(network.suspicious_relationships(tx, users)), expected)


def test_blacklist_flag_never_drops_or_repeats(tx, users):
    marked = network.with_blacklist_flag(tx, users)
    assert marked.count() == tx.count()
    got = {r["dpt_id"]: r["involves_blacklisted_user"] for r in marked.collect() if r["dpt_id"]}
    assert got["t04"] == 1 and got["t12"] == 1 and got["t11"] == 1 and got["t01"] == 0


def test_user_connections(tx):
    expected = [
        (X, 5, 6), (A, 3, 4), (Y, 2, 2), (None, 2, 1), (B, 1, 1), (Z, 2, 0), (C, 1, 0), (D, 1, 0), (E, 1, 0),
    ]
    assert_same_rows(spark_rows(network.user_connections(tx)), expected)


def test_graph(tx, users):
    top = graph.top_relationships(network.suspicious_relationships(tx, users))
    edges = graph.graph_edges(top)
    assert_same_rows(spark_rows(edges), [(A, X, 1), (A, Y, 1), (B, X, 1), (X, X, 1), (C, Y, 0), (D, Z, 0)])
    centrality = graph.degree_centrality(edges)
    styles = graph.node_styles(graph.graph_nodes(top), centrality)
    got = [(r["user_id"], r["is_blacklisted"], r["size"]) for r in styles.collect()]
    expected = [(X, 0, 2500.0), (A, 1, 1500.0), (Y, 1, 1500.0), (B, 0, 1000.0), (C, 1, 1000.0), (D, 1, 1000.0), (Z, 1, 1000.0)]
    assert_same_rows(got, expected)
    degrees = {r["user_id"]: (r["degree"], r["centrality"]) for r in centrality.collect()}
    assert degrees[X] == (4, 4 / 6)
    ranking = graph.top_central_users(top)
    assert [r["user_id"] for r in ranking.orderBy("rank").collect()] == [X, A, Y, B, C]


def test_one_self_payment_graph(spark):
    tx = payments(spark, [("s1", A, A, "10", "2023-01-01 00:00:00", None, 1, 0, 0)])
    top = graph.top_relationships(network.suspicious_relationships(tx, companies(spark, [(B, 0)])))
    assert spark_rows(graph.degree_centrality(graph.graph_edges(top))) == [(A, 2, 1.0)]


def test_insertion_order_breaks_ties(spark):
    tx = payments(spark, [("z1", Z, A, "10", "2023-01-01 00:00:00", None, 1, 0, 0)])
    top = graph.top_relationships(network.suspicious_relationships(tx, companies(spark, [(B, 0)])))
    assert [r["user_id"] for r in graph.top_central_users(top).orderBy("rank").collect()] == [Z, A]


def test_empty_graph_gives_no_rows(tx, users):
    top = graph.top_relationships(network.suspicious_relationships(tx.limit(0), users))
    assert graph.degree_centrality(graph.graph_edges(top)).count() == 0


def test_flags_disagree_on_anomaly_two(tx):
    row = flags.with_is_fraud(flags.with_is_flagged(tx)).where("dpt_id = 't08'").collect()[0]
    assert (row["is_flagged"], row["is_fraud"]) == (0, 1)
