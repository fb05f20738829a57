"""The three risk definitions used by the reports.

They are deliberately different and must not be merged: a non-outlier payment
with anomaly = 2 is not flagged, is fraud, and adds 2 to a pair's summed
anomaly. A null label never counts as set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_flagged() -> Column:
    """1 when the payment is an amount outlier or has anomaly exactly 1."""
    return F.when((F.col("is_outlier_iqr") == 1) | (F.col("anomaly") == 1), 1).otherwise(0)


def is_fraud() -> Column:
    """1 when the anomaly value is positive (2 counts once)."""
    return F.when(F.col("anomaly") > 0, 1).otherwise(0)


def used_promotion() -> Column:
    """1 when a promotion id is present; empty or odd text still counts."""
    return F.when(F.col("dpt_promotion_id").isNotNull(), 1).otherwise(0)


def is_burst() -> Column:
    return F.when(F.col("is_burst") == 1, 1).otherwise(0)


def with_is_flagged(tx: DataFrame) -> DataFrame:
    """Every payment plus is_flagged."""
    return tx.withColumn("is_flagged", is_flagged())


def with_is_fraud(tx: DataFrame) -> DataFrame:
    """Every payment plus is_fraud."""
    return tx.withColumn("is_fraud", is_fraud())


def with_used_promotion(tx: DataFrame) -> DataFrame:
    """Every payment plus used_promotion."""
    return tx.withColumn("used_promotion", used_promotion())
