"""Where jobs write: a fresh folder per run under one shared root.

The root is the session setting spark.paylens.output.dir, or else a folder
inside spark.checkpoint.dir, which on a cluster names shared storage that every
executor can reach. Each run writes into a new folder of its own, so a job never
overwrites or deletes anything it did not create.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "spark.paylens.output.dir"


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if root:
        return root.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not checkpoint:
        raise ValueError(f"set {OUTPUT_DIR_KEY} or spark.checkpoint.dir to a shared folder for job outputs")
    return checkpoint.rstrip("/") + "/paylens-output"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder path no earlier run has used, for one run of `job`."""
    return f"{output_root(spark)}/{job}-{uuid.uuid4().hex}"


def written(df: DataFrame, folder: str) -> DataFrame:
    """Write `df` as Parquet into a folder that does not exist yet and read it back."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` into a new shared folder and read it back.

    A join to the result meets a plain scan instead of an aggregate, so adaptive execution
    knows its size and can split the other side's hot keys across tasks.
    """
    return written(df, new_run_dir(df.sparkSession, name))
