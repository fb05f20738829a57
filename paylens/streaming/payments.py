"""Keep the keyed payment reports current as payments arrive.

Payments arrive as files in a landing folder, in arrival (ingested_at) order;
rows can be days or months late relative to their creation time, and can
repeat. Each stream aggregates a batch of payments by key and merges the result into a
KeyedTable, which is all the state it needs. The reports are then derived from the
current aggregate with the same operators as the batch reports, so the final
result equals the batch result whatever the arrival order: every aggregate here
(count, sum, min, max) is order-insensitive, and a late row that moves a buyer
into an earlier cohort simply updates that buyer's month rows, from which the
cohort cells are rebuilt.

Exact distinct counts are not supported by streaming aggregation, so partner
counts are derived from the pair aggregate, whose keys are the distinct pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens import schema
from paylens.functions import dates
from paylens.functions.flags import is_burst, is_flagged
from paylens.operators import cohorts, network
from paylens.streaming.keyed_table import KeyedTable

TS = "transaction_created_datetime"
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Counting the keys of the state would cost a lookup for each key that a batch changes.
COUNT_KEYS_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def payment_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Payments read as a stream of Parquet files landing in landing_dir.

    All files that have landed form one micro-batch unless files_per_trigger says otherwise. Each
    micro-batch updates the result table, so many small ones cost far more than one.
    """
    reader = spark.readStream.schema(schema.PAYMENTS)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


@dataclass(frozen=True)
class KeyedAggregate:
    """A streaming aggregate: which rows, keyed how, aggregated how, and how the aggregates of two batches make one."""

    name: str
    key: tuple[str, ...]
    rows: Callable[[DataFrame], DataFrame]
    key_columns: Callable[[], list]
    measures: Callable[[], list]
    merge: Mapping[str, Callable[[str], Column]]

    def state_struct(self, spark: SparkSession) -> T.StructType:
        empty = spark.createDataFrame([], schema.PAYMENTS)
        return self.aggregate(empty).schema

    def aggregate(self, df: DataFrame) -> DataFrame:
        return self.by_key(self.rows(df))

    def by_key(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.key_columns()).agg(*self.measures())


def _all(df: DataFrame) -> DataFrame:
    return df


FIRST_TIMES = KeyedAggregate(
    "first_transactions",
    ("buyer_id",),
    _all,
    lambda: [F.col("buyer_id")],
    lambda: [F.min(TS).alias("first_transaction_date")],
    {"first_transaction_date": F.min},
)

PAIR_TIMES = KeyedAggregate(
    "pair_times",
    ("buyer_id", "seller_id"),
    lambda df: df.where(F.col("buyer_id").isNotNull() & F.col("seller_id").isNotNull()),
    lambda: [F.col("buyer_id"), F.col("seller_id")],
    lambda: [
        F.count("transaction_amount").alias("total_transactions"),
        F.sum("anomaly").alias("anomaly_sum"),
        F.min(TS).alias("first_time"),
        F.max(TS).alias("last_transaction"),
    ],
    {"total_transactions": F.sum, "anomaly_sum": F.sum, "first_time": F.min, "last_transaction": F.max},
)

PAIR_FLAGS = KeyedAggregate(
    "pair_flags",
    ("buyer_id", "seller_id"),
    _all,
    lambda: [F.col("buyer_id"), F.col("seller_id")],
    lambda: [
        F.count("dpt_id").alias("transaction_count"),
        F.sum(is_flagged()).alias("flagged_transaction_count"),
        F.max(is_burst()).alias("burst_flag"),
    ],
    {"transaction_count": F.sum, "flagged_transaction_count": F.sum, "burst_flag": F.max},
)

BUYER_MONTHS = KeyedAggregate(
    "buyer_months",
    ("buyer_id", "activity_month"),
    lambda df: df.where(F.col("buyer_id").isNotNull() & F.col(TS).isNotNull()),
    lambda: [F.col("buyer_id"), dates.month_bucket(TS).alias("activity_month")],
    lambda: [
        F.sum("transaction_amount").alias("amount_sum"),
        F.count("transaction_amount").alias("amount_count"),
        F.count("dpt_id").alias("id_count"),
        F.count(F.lit(1)).alias("row_count"),
        F.min(TS).alias("month_first"),
    ],
    {"amount_sum": F.sum, "amount_count": F.sum, "id_count": F.sum, "row_count": F.sum, "month_first": F.min},
)


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk instead of in the executors' heap, unless
    the session names a state store itself."""
    if spark.conf.get(STATE_STORE_KEY, None):
        yield
        return
    wanted = {STATE_STORE_KEY: DISK_STATE_STORE, COUNT_KEYS_KEY: "false"}
    unset = [key for key in wanted if spark.conf.get(key, None) is None]
    for key in unset:
        spark.conf.set(key, wanted[key])
    try:
        yield
    finally:
        for key in unset:
            spark.conf.unset(key)


def keep_current(
    spark: SparkSession, spec: KeyedAggregate, landing_dir: str, table_dir: str, checkpoint_dir: str
) -> KeyedTable:
    """Run the stream over every file that has landed so far, then stop.

    Progress lives in checkpoint_dir; calling again later continues from there, counting each
    landed row exactly once. The table is the state of the aggregate. Only what `spec.rows` itself
    remembers, such as ids already seen, goes to the state store.
    """
    table = KeyedTable(table_dir, spec.key, spec.state_struct(spark))
    stream = (
        spec.rows(payment_stream(spark, landing_dir))
        .writeStream.foreachBatch(lambda rows, batch_id: table.add(spec.by_key(rows), spec.merge, batch_id))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    with _state_on_disk(spark):
        query = stream.start()
    query.awaitTermination()
    return table


def first_transactions(current: DataFrame) -> DataFrame:
    return current.select("buyer_id", "first_transaction_date")


def pair_profile(current: DataFrame) -> DataFrame:
    return current.select(
        "buyer_id",
        "seller_id",
        "total_transactions",
        F.coalesce(F.col("anomaly_sum"), F.lit(0)).cast("bigint").alias("flagged_fraud"),
        "last_transaction",
        dates.whole_days_between("first_time", "last_transaction").alias("days_inactive"),
    )


def pair_relationships(current: DataFrame, companies: DataFrame) -> DataFrame:
    pairs = current.select(
        "buyer_id",
        "seller_id",
        "transaction_count",
        F.col("flagged_transaction_count").cast("bigint").alias("flagged_transaction_count"),
        F.col("burst_flag").cast("int").alias("burst_flag"),
    )
    return network.mark_blacklisted(pairs, companies)


def user_connections(current: DataFrame) -> DataFrame:
    """Per company over both roles, from the distinct-pair aggregate."""

    def role(me: str, partner: str) -> DataFrame:
        return current.groupBy(F.col(me).alias("user_id")).agg(
            F.count(partner).alias("unique_partners"),
            F.sum("flagged_transaction_count").alias("flagged_transactions"),
        )

    both = role("buyer_id", "seller_id").unionByName(role("seller_id", "buyer_id"))
    return both.groupBy("user_id").agg(
        F.sum("unique_partners").cast("bigint").alias("total_partners"),
        F.sum("flagged_transactions").cast("bigint").alias("total_flagged"),
    )


def cohort_metrics(current: DataFrame) -> DataFrame:
    return cohorts.cohort_cells(cohorts.with_cohort_offsets(current))


