"""Laws the reports must satisfy, approximate results against exact ones, and plan shape."""

import random

import pytest
from pyspark.sql import functions as F

from paylens.functions.flags import is_flagged
from paylens.operators import blacklist_history, classifier, cohorts, graph, network, payment_checks, promotions
from paylens.plans import cohort_plans as cp
from paylens.plans import network_plans as np_
from paylens.sources.tables import read_companies, read_payments
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import duck_for


@pytest.fixture(scope="module")
def tx(spark, sf001):
    return read_payments(spark, sf001)


def test_cohort_cells_add_up(tx):
    cells = cohorts.cohort_metrics(tx)
    counted = tx.where(F.col("buyer_id").isNotNull() & F.col("transaction_created_datetime").isNotNull())
    total = counted.agg(F.sum("transaction_amount")).collect()[0][0]
    assert cells.agg(F.sum("total_transactions")).collect()[0][0] == total
    buyers = counted.select("buyer_id").distinct().count()
    assert cells.where("months_since_first_transaction = 0").agg(F.sum("unique_buyers")).collect()[0][0] == buyers


def test_promotion_fraud_is_the_promoted_half(tx):
    both = promotions.cohort_promotion_fraud(tx).where("used_promotion = 1").drop("used_promotion")
    assert_same_rows(spark_rows(promotions.promotion_fraud(tx)), spark_rows(both))


def test_flagged_counts_twice_over_both_roles(tx):
    flagged = tx.select(F.sum(is_flagged())).collect()[0][0]
    assert network.user_connections(tx).agg(F.sum("total_flagged")).collect()[0][0] == 2 * flagged


def test_degrees_add_up_to_twice_the_edges(tx, spark, sf001):
    rel = network.suspicious_relationships(tx, read_companies(spark, sf001))
    edges = graph.graph_edges(rel)
    degrees = graph.degree_centrality(edges)
    assert degrees.agg(F.sum("degree")).collect()[0][0] == 2 * edges.count()


def test_results_do_not_depend_on_partitioning(tx):
    shuffled = tx.repartition(13, F.rand(3))
    for op in (cohorts.cohort_metrics, cohorts.buyer_activity, network.user_connections):
        assert_same_rows(spark_rows(op(shuffled)), spark_rows(op(tx)), op.__name__)


def test_approximate_partner_counts(spark, sf001):
    exact = {r[0]: r for r in np_.user_connections(spark, sf001).collect()}
    approx = {r[0]: r for r in np_.approx_user_connections(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    close = 0
    for key, (_, partners, flagged) in exact.items():
        _, estimate, approx_flagged = approx[key]
        assert approx_flagged == flagged
        if partners < 20:
            assert estimate == partners
        close += abs(estimate - partners) <= 0.05 * partners
    assert close >= 0.95 * len(exact)


def test_approximate_cohort_buyers(spark, sf001):
    exact = {(r[0], r[1]): r for r in cp.cohort_metrics(spark, sf001).collect()}
    approx = {(r[0], r[1]): r for r in cp.approx_cohort_metrics(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for key, row in exact.items():
        assert approx[key][2:4] == row[2:4]
        if row[4] < 20:
            assert approx[key][4] == row[4]
        assert abs(approx[key][4] - row[4]) <= 0.05 * row[4]


def test_components_match_union_find(spark):
    rnd = random.Random(11)
    # Made-up links for the test: chains, a star, self-pairs and repeats.
    links = [(rnd.randint(1, 60), rnd.randint(1, 60)) for _ in range(70)] + [(100, 100), (101, 102), (102, 101)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for node in {x for link in links for x in link}:
        members.setdefault(find(node), []).append(node)
    expected = [(n, min(m), ) for m in members.values() for n in m]
    df = spark.createDataFrame(links, "src bigint, dst bigint")
    assert_same_rows(spark_rows(graph.connected_components(df)), expected)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [cp.cohort_metrics, cp.with_cohort_month, cp.late_flagged_activity, cp.pair_longest_gap, cp.cohort_promotion_fraud,
     cp.burst_labels, np_.pair_relationships, np_.user_connections, np_.blacklist_exposure, np_.full_network_degree_centrality],
    ids=lambda f: f.__name__,
)
def test_plans_stay_in_the_jvm_and_windows_are_partitioned(spark, sf001, query):
    df = query(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    for line in plan.splitlines():
        if "Window [" in line or line.strip().startswith("+- Window") or " Window " in line:
            assert "windowspecdefinition(" in line and "windowspecdefinition(specifiedwindowframe" not in line, line


def test_scan_reads_only_needed_columns(spark, sf001):
    df = cp.cohort_metrics(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<buyer_id:bigint,transaction_amount:decimal(18,2),transaction_created_datetime:timestamp_ntz>" in scan
    assert "IsNotNull(buyer_id)" in scan


HOT_KEYS = {
    "with_first_transaction": lambda tx, _: cohorts.with_first_transaction(tx),
    "with_cohort_month": lambda tx, _: cohorts.with_cohort_month(tx),
    "late_transactions": lambda tx, _: cohorts.late_transactions(tx),
    "promoted_transactions": lambda tx, _: promotions.promoted_transactions(tx),
    "with_blacklist_flag": network.with_blacklist_flag,
    "payment_features": classifier.payment_features,
    "failing_payments": payment_checks.failing_payments,
}


@pytest.fixture
def low_thresholds(spark):
    """Joins without broadcasts in which Spark takes small partitions for skewed ones."""
    low = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.01",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "64k",
    }
    before = {k: spark.conf.get(k, None) for k in low}
    for k, v in low.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.mark.parametrize("name", HOT_KEYS)
def test_hot_key_is_split(spark, sf001, low_thresholds, name):
    """A join of payments to what is known of a company splits the payments of a busy one."""
    tx, companies = read_payments(spark, sf001), read_companies(spark, sf001)
    # Every third payment goes from one company to another one.
    hot = F.pmod(F.xxhash64("dpt_id"), F.lit(3)) == 0
    busy = {role: F.when(hot, F.lit(i).cast("long")).otherwise(F.col(role)) for i, role in enumerate(("buyer_id", "seller_id"), 10**9)}
    # A partition is split by the tasks that wrote it, so the payments come from several.
    joined = HOT_KEYS[name](tx.withColumns(busy).repartition(16), companies)
    joined.collect()
    assert "skew=true" in _plan(joined)


def test_breaches_of_a_company_meet_month_by_month(spark, sf001, low_thresholds):
    history = blacklist_history.status_history(read_companies(spark, sf001))
    breaches = blacklist_history.blacklist_breaches(read_payments(spark, sf001), history)
    joins = [line for line in _plan(breaches).splitlines() if "Join [" in line]
    assert len(joins) == 2 and all("_id#" in line and "_month#" in line.split("], [")[0] for line in joins)


def test_late_payments_are_counted_before_they_meet(spark, sf001, low_thresholds):
    counted = cohorts.late_flagged_activity(read_payments(spark, sf001).repartition(16))
    counted.collect()
    assert "Join" not in _plan(counted) and "partial_sum" in _plan(counted)
