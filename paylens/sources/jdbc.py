"""Relational database reads through Spark's JDBC source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.sources.tables import conform
from pyspark.sql import types as T


def read_database(
    spark: SparkSession,
    url: str,
    table: str | None = None,
    query: str | None = None,
    *,
    struct: T.StructType | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    **options: str,
) -> DataFrame:
    """A table or query result from a database, read in parallel ranges when asked.

    With partition_column and bounds, Spark issues num_partitions range queries
    on that numeric column (rows outside the bounds still land in the edge
    ranges, so every row is read once). Times are read without a zone shift
    (preferTimestampNTZ). Credentials and driver come in `options`.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").option("url", url).option("preferTimestampNTZ", "true")
    if table is not None:
        reader = reader.option("dbtable", table)
    else:
        reader = reader.option("query", query)
    if partition_column is not None:
        if table is None:
            raise ValueError("partitioned reads need table, not query")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
        )
    for key, value in options.items():
        reader = reader.option(key, value)
    df = reader.load()
    return conform(df, struct) if struct is not None else df
