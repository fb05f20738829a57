"""Queries and jobs that screen companies and payments for abuse, over stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.operators import backtest, blacklist_history, namesakes, payment_checks, risk_spread
from paylens.operators import promotion_rushes as rushes
from paylens.operators import round_trips as rings
from paylens.plans.output import new_run_dir, written
from paylens.sources.tables import read_companies, read_payments


def blacklist_breach_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the blacklist status history of all companies, and the payments made against it."""
    out = output_dir or new_run_dir(spark, "blacklist_breaches")
    history = written(blacklist_history.status_history(read_companies(spark, data_dir)), f"{out}/status_history")
    return written(blacklist_history.blacklist_breaches(read_payments(spark, data_dir), history), f"{out}/breaches")


def blacklist_risk_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely payments tie each company to blacklisted ones, directly or through others."""
    return risk_spread.risk_spread(read_payments(spark, data_dir), read_companies(spark, data_dir))


def round_trip_payments_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the rings of two or three companies whose money returns to its payer within 30 days."""
    out = output_dir or new_run_dir(spark, "round_trips")
    return written(rings.round_trips(read_payments(spark, data_dir)), f"{out}/rings")


def company_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many other companies, and blacklisted ones, share a name with each company."""
    return namesakes.company_namesakes(read_companies(spark, data_dir))


def fraud_model_backtest_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the payments of the last six months with scores of a model that never saw them, and its results per month."""
    out = output_dir or new_run_dir(spark, "fraud_backtest")
    scored = written(backtest.scored_test_months(read_payments(spark, data_dir)), f"{out}/scored_payments")
    return written(backtest.monthly_results(scored), f"{out}/months")


def payments_quality_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the payments that fail a check with the names of the checks, and count failures per load month."""
    out = output_dir or new_run_dir(spark, "payments_quality")
    payments = read_payments(spark, data_dir)
    failing = written(payment_checks.failing_payments(payments, read_companies(spark, data_dir)), f"{out}/failing_payments")
    return written(payment_checks.check_counts(payments, failing), f"{out}/checks")


def promotion_rushes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many different buyers redeem each promotion at one seller, in all and within a day."""
    return rushes.promotion_rushes(read_payments(spark, data_dir))
