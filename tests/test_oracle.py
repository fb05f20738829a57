"""Each query against its reference SQL, on the sf0.01 tables and on the odd copy
(nulls, repeated rows, repeated keys)."""

import pytest

from paylens.operators import activity_sql, cohorts_sql, network_sql, pairs_sql, promotions_sql
from paylens.plans import cohort_plans as cp
from paylens.plans import network_plans as np_
from tests.compare import assert_same_rows, spark_rows
from tests.relationships import counted, duck_with_relationships

CASES = [
    (cp.with_is_flagged, cohorts_sql.WITH_IS_FLAGGED_SQL),
    (cp.with_is_fraud, cohorts_sql.WITH_IS_FRAUD_SQL),
    (cp.with_used_promotion, cohorts_sql.WITH_USED_PROMOTION_SQL),
    (cp.month_bucket, cohorts_sql.MONTH_BUCKET_SQL),
    (cp.first_transactions, cohorts_sql.FIRST_TRANSACTIONS_SQL),
    (cp.with_first_transaction, cohorts_sql.WITH_FIRST_TRANSACTION_SQL),
    (cp.with_cohort_month, cohorts_sql.WITH_COHORT_MONTH_SQL),
    (cp.payment_month_offsets, cohorts_sql.PAYMENT_MONTH_OFFSETS_SQL),
    (cp.year_month_diff, cohorts_sql.YEAR_MONTH_DIFF_SQL),
    (cp.complete_months_between, cohorts_sql.COMPLETE_MONTHS_BETWEEN_SQL),
    (cp.late_transactions, cohorts_sql.LATE_TRANSACTIONS_SQL),
    (cp.late_flagged_activity, cohorts_sql.LATE_FLAGGED_ACTIVITY_SQL),
    (cp.buyer_activity, cohorts_sql.BUYER_ACTIVITY_SQL),
    (cp.buyer_monthly_activity, cohorts_sql.BUYER_MONTHLY_ACTIVITY_SQL),
    (cp.cohort_metrics, cohorts_sql.COHORT_METRICS_SQL),
    (cp.cohort_summary, cohorts_sql.COHORT_SUMMARY_SQL),
    (cp.cohort_true_summary, cohorts_sql.COHORT_TRUE_SUMMARY_SQL),
    (cp.cohort_retention, cohorts_sql.COHORT_RETENTION_SQL),
    (cp.cohort_fraud_rates, cohorts_sql.COHORT_FRAUD_RATES_SQL),
    (cp.cohort_matrix, cohorts_sql.COHORT_MATRIX_SQL),
    (cp.cohort_matrix_millions, cohorts_sql.COHORT_MATRIX_MILLIONS_SQL),
    (cp.monthly_flag_counts, cohorts_sql.MONTHLY_FLAG_COUNTS_SQL),
    (cp.repeat_pairs, pairs_sql.REPEAT_PAIRS_SQL),
    (cp.pair_profile, pairs_sql.PAIR_PROFILE_SQL),
    (cp.pair_fraud_flags, pairs_sql.PAIR_FRAUD_FLAGS_SQL),
    (cp.fraudulent_pairs, pairs_sql.FRAUDULENT_PAIRS_SQL),
    (cp.clean_fraud_pairs, pairs_sql.CLEAN_FRAUD_PAIRS_SQL),
    (cp.fraud_summary, pairs_sql.FRAUD_SUMMARY_SQL),
    (cp.pair_longest_gap, pairs_sql.PAIR_LONGEST_GAP_SQL),
    (cp.payment_velocity, activity_sql.PAYMENT_VELOCITY_SQL),
    (np_.seller_concentration, activity_sql.SELLER_CONCENTRATION_SQL),
    (cp.promoted_transactions, promotions_sql.PROMOTED_TRANSACTIONS_SQL),
    (cp.cohort_promotion_fraud, promotions_sql.COHORT_PROMOTION_FRAUD_SQL),
    (cp.promotion_fraud, promotions_sql.PROMOTION_FRAUD_SQL),
    (cp.promotion_usage, promotions_sql.PROMOTION_USAGE_SQL),
    (cp.fraud_after_promotion, promotions_sql.FRAUD_AFTER_PROMOTION_SQL),
    (cp.fraud_rate_matrix, promotions_sql.FRAUD_RATE_MATRIX_SQL),
    (cp.fraud_rate_matrix_percent, promotions_sql.FRAUD_RATE_MATRIX_PERCENT_SQL),
    (cp.promotion_fraud_series, promotions_sql.PROMOTION_FRAUD_SERIES_SQL),
    (np_.with_blacklist_flag, network_sql.WITH_BLACKLIST_FLAG_SQL),
    (np_.blacklist_exposure, network_sql.BLACKLIST_EXPOSURE_SQL),
    (np_.top_relationships, network_sql.TOP_RELATIONSHIPS_SQL),
    (np_.preview_relationships, network_sql.PREVIEW_RELATIONSHIPS_SQL),
    (np_.graph_edges, network_sql.GRAPH_EDGES_SQL),
    (np_.graph_nodes, network_sql.GRAPH_NODES_SQL),
    (np_.degree_centrality, network_sql.DEGREE_CENTRALITY_SQL),
    (np_.top_central_users, network_sql.TOP_CENTRAL_USERS_SQL),
    (np_.node_styles, network_sql.NODE_STYLES_SQL),
    (np_.graph_nodes_direct_blacklist, network_sql.GRAPH_NODES_DIRECT_BLACKLIST_SQL),
    (np_.full_network_degree_centrality, network_sql.FULL_NETWORK_DEGREE_CENTRALITY_SQL),
    (np_.full_network_top_central_users, network_sql.FULL_NETWORK_TOP_CENTRAL_USERS_SQL),
    (np_.suspicious_network_components, network_sql.SUSPICIOUS_NETWORK_COMPONENTS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_query_matches_reference_sql(spark, data_root, tables, query, sql):
    data_dir = f"{data_root}/{tables}"
    df = query(spark, data_dir)
    duck = duck_with_relationships(data_dir)
    rel = duck.sql(sql)
    assert df.columns == list(rel.columns), f"columns {df.columns} vs {rel.columns}"
    assert_same_rows(spark_rows(df), rel.fetchall(), query.__name__)


RELATIONSHIPS = [
    np_.pair_relationships, np_.suspicious_relationships, np_.buyer_connections,
    np_.seller_connections, np_.role_connections, np_.user_connections,
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("query", RELATIONSHIPS, ids=[f.__name__ for f in RELATIONSHIPS])
def test_relationships_match_a_plain_count(spark, data_root, tables, query):
    data_dir = f"{data_root}/{tables}"
    assert_same_rows(spark_rows(query(spark, data_dir)), counted(data_dir)[query.__name__], query.__name__)
