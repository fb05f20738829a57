"""A store of clean payments that can be built again at any time with the same result.

Every build writes a version into a folder of its own and then publishes it by adding one
row to the store's manifest, which names the version and a fingerprint of its inputs. Readers
follow the latest row, so they never see a build that is under way or failed. A build from
inputs that the published version already holds writes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.dates import month_bucket
from paylens.operators.clean_payments import distinct_payments, without_conflicts
from paylens.plans.jobs import payment_feed_ingest_job
from paylens.plans.output import new_run_dir, stored
from paylens.schema import FEED_PAYMENT_COLUMNS
from paylens.sources.tables import read_payment_feed, read_payments

MANIFEST = "number long, version string, inputs string"
STORED = [*FEED_PAYMENT_COLUMNS, "copies"]


def fingerprint(*tables: DataFrame) -> str:
    """A value that changes with the rows of the tables, not with their order."""
    parts = []
    for table in tables:
        hashes = [F.xxhash64(F.lit(seed), *table.columns).cast("decimal(38,0)") for seed in (1, 2)]
        parts += table.agg(F.count(F.lit(1)), *map(F.sum, hashes)).first()
    return "/".join(map(str, parts))


def published(spark: SparkSession, store: str) -> tuple[int, str, str] | None:
    """(number, version, inputs) of the version that readers of the store see, if there is one."""
    try:
        rows = spark.read.schema(MANIFEST).parquet(f"{store}/manifest")
        latest = rows.agg(F.max(F.struct("number", "version", "inputs"))).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return tuple(latest) if latest else None


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The clean payments of the published version, with the copies each had in the inputs."""
    _, version, _ = published(spark, store)
    return spark.read.parquet(f"{store}/{version}/payments").select(*STORED)


def payments_store_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Combine the stored payments and the landed export files into one store of clean payments.

    A version holds `payments` by calendar month, `conflicts` with the payments of contradictory
    ids, and `feed/lines` with the parsed export lines and those that do not parse, with the reason.
    """
    store = store or new_run_dir(spark, "payments_store")
    payments = read_payments(spark, data_dir)
    inputs = fingerprint(payments, read_payment_feed(spark, data_dir))
    latest = published(spark, store)
    if latest is None or latest[2] != inputs:
        version = f"version-{uuid.uuid4().hex}"
        feed = payment_feed_ingest_job(spark, data_dir, f"{store}/{version}/feed")
        clean, conflicts = without_conflicts(stored(distinct_payments(payments, feed), "combined-payments"))
        by_month = clean.withColumn("month", month_bucket("transaction_created_datetime")).hint("rebalance", "month")
        by_month.write.partitionBy("month").parquet(f"{store}/{version}/payments")
        conflicts.write.parquet(f"{store}/{version}/conflicts")
        row = ((latest[0] if latest else 0) + 1, version, inputs)
        spark.createDataFrame([row], MANIFEST).coalesce(1).write.mode("append").parquet(f"{store}/manifest")
    return read_store(spark, store)
