"""Load the stored payment tables with their declared types."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens import schema


def conform(df: DataFrame, struct: T.StructType) -> DataFrame:
    """Select the declared columns by name and cast each to its declared type.

    Extra columns are dropped; the cast is a no-op when the stored type already
    matches, so Parquet column pruning and filter pushdown are unaffected.
    """
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in struct.fields])


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payments fact table stored as Parquet under data_dir."""
    return conform(spark.read.parquet(table_path(data_dir, "payments")), schema.PAYMENTS)


def read_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company dimension stored as Parquet under data_dir."""
    return conform(spark.read.parquet(table_path(data_dir, "companies")), schema.COMPANIES)


def read_payment_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of the CSV export files, one row per line."""
    return spark.read.parquet(table_path(data_dir, "payment_feed")).select(
        F.col("source_file").cast("string"),
        F.col("line_number").cast("bigint"),
        F.col("line").cast("string"),
    )
