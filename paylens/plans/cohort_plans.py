"""Cohort, buyer-activity, pair-fraud and promotion queries over stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.functions import flags
from paylens.operators import activity, cohorts, labels, pairs, promotions
from paylens.sources.tables import read_payments


def _tx(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_payments(spark, data_dir)


def with_is_flagged(spark, data_dir):
    return flags.with_is_flagged(_tx(spark, data_dir))


def with_is_fraud(spark, data_dir):
    return flags.with_is_fraud(_tx(spark, data_dir))


def with_used_promotion(spark, data_dir):
    return flags.with_used_promotion(_tx(spark, data_dir))


def month_bucket(spark, data_dir):
    return cohorts.month_bucket(_tx(spark, data_dir))


def first_transactions(spark, data_dir):
    return cohorts.first_transactions(_tx(spark, data_dir))


def with_first_transaction(spark, data_dir):
    return cohorts.with_first_transaction(_tx(spark, data_dir))


def with_cohort_month(spark, data_dir):
    return cohorts.with_cohort_month(_tx(spark, data_dir))


def payment_month_offsets(spark, data_dir):
    return cohorts.payment_month_offsets(_tx(spark, data_dir))


def year_month_diff(spark, data_dir):
    return cohorts.year_month_diff(_tx(spark, data_dir))


def complete_months_between(spark, data_dir):
    return cohorts.complete_months_between(_tx(spark, data_dir))


def late_transactions(spark, data_dir):
    return cohorts.late_transactions(_tx(spark, data_dir))


def late_flagged_activity(spark, data_dir):
    return cohorts.late_flagged_activity(_tx(spark, data_dir))


def buyer_activity(spark, data_dir):
    return cohorts.buyer_activity(_tx(spark, data_dir))


def buyer_monthly_activity(spark, data_dir):
    return cohorts.buyer_monthly_activity(_tx(spark, data_dir))


def cohort_metrics(spark, data_dir):
    return cohorts.cohort_metrics(_tx(spark, data_dir))


def approx_cohort_metrics(spark, data_dir):
    return cohorts.approx_cohort_metrics(_tx(spark, data_dir))


def cohort_summary(spark, data_dir):
    return cohorts.cohort_summary(cohorts.cohort_metrics(_tx(spark, data_dir)))


def cohort_true_summary(spark, data_dir):
    return cohorts.cohort_true_summary(_tx(spark, data_dir))


def cohort_retention(spark, data_dir):
    return cohorts.cohort_retention(_tx(spark, data_dir))


def cohort_fraud_rates(spark, data_dir):
    return cohorts.cohort_fraud_rates(_tx(spark, data_dir))


def cohort_matrix(spark, data_dir):
    return cohorts.cohort_matrix(cohorts.cohort_metrics(_tx(spark, data_dir)))


def cohort_matrix_millions(spark, data_dir):
    return cohorts.cohort_matrix_millions(cohort_matrix(spark, data_dir))


def repeat_pairs(spark, data_dir):
    return pairs.repeat_pairs(_tx(spark, data_dir))


def pair_profile(spark, data_dir):
    return pairs.pair_profile(_tx(spark, data_dir))


def pair_fraud_flags(spark, data_dir):
    return pairs.pair_fraud_flags(_tx(spark, data_dir))


def fraudulent_pairs(spark, data_dir):
    return pairs.fraudulent_pairs(_tx(spark, data_dir))


def clean_fraud_pairs(spark, data_dir):
    return pairs.clean_fraud_pairs(pairs.fraudulent_pairs(_tx(spark, data_dir)))


def fraud_summary(spark, data_dir):
    return pairs.fraud_summary(clean_fraud_pairs(spark, data_dir))


def pair_longest_gap(spark, data_dir):
    return pairs.pair_longest_gap(_tx(spark, data_dir))


def promoted_transactions(spark, data_dir):
    return promotions.promoted_transactions(_tx(spark, data_dir))


def cohort_promotion_fraud(spark, data_dir):
    return promotions.cohort_promotion_fraud(_tx(spark, data_dir))


def promotion_fraud(spark, data_dir):
    return promotions.promotion_fraud(_tx(spark, data_dir))


def promotion_usage(spark, data_dir):
    return promotions.promotion_usage(_tx(spark, data_dir))


def fraud_rate_matrix(spark, data_dir):
    return promotions.fraud_rate_matrix(cohort_promotion_fraud(spark, data_dir))


def fraud_rate_matrix_percent(spark, data_dir):
    return promotions.fraud_rate_matrix_percent(fraud_rate_matrix(spark, data_dir))


def promotion_fraud_series(spark, data_dir):
    return promotions.promotion_fraud_series(promotion_fraud(spark, data_dir))


def monthly_flag_counts(spark, data_dir):
    return cohorts.monthly_flag_counts(_tx(spark, data_dir))


def iqr_outlier_labels(spark, data_dir):
    return labels.iqr_outlier_labels(_tx(spark, data_dir))


def burst_labels(spark, data_dir):
    return labels.burst_labels(_tx(spark, data_dir))


def payment_velocity(spark, data_dir):
    return activity.payment_velocity(_tx(spark, data_dir))


def fraud_after_promotion(spark, data_dir):
    return promotions.fraud_after_promotion(_tx(spark, data_dir))
