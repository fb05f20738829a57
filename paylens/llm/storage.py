"""Tables that the operators read, and tables they keep in the cluster's shared folder between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.plans.output import new_run_dir
from paylens.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write `df` once as Parquet into a new shared folder and read it back.

    Later steps then read files instead of repeating the work, survive lost
    executors, and Spark knows the table's real size when it plans a join.
    """
    folder = new_run_dir(df.sparkSession, name)
    df.write.parquet(folder, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
