"""Parse export files as they land, appending typed payment rows and quarantined lines.

Each landed file holds all lines of one export file, so a micro-batch always
sees a file's header together with its data lines. Rows are appended under
their micro-batch id; a batch replayed after a failure appends the same lines
again, and readers keep one row per (source_file, line_number), so every line
is stored once however often the job is stopped and restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paylens.sources.feed import check_feed, split_checked

FEED = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
LINE_KEY = ["source_file", "line_number"]


def feed_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Export lines read as a stream of landed files, all that wait in one micro-batch unless
    files_per_trigger says otherwise."""
    reader = spark.readStream.schema(FEED)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def ingest_landed_files(
    spark: SparkSession, landing_dir: str, rows_dir: str, quarantine_dir: str, checkpoint_dir: str
) -> None:
    """Parse every file landed so far, then stop; progress lives in checkpoint_dir."""

    def each(batch: DataFrame, batch_id: int) -> None:
        # The batch is parsed once; both writes read the kept result.
        checked = check_feed(batch).persist()
        parsed = split_checked(checked)
        parsed.rows.write.mode("append").parquet(f"{rows_dir}/batch_id={batch_id}")
        parsed.quarantine.write.mode("append").parquet(f"{quarantine_dir}/batch_id={batch_id}")
        checked.unpersist()

    query = (
        feed_stream(spark, landing_dir)
        .writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stored_lines(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """What a feed sink holds: one row per (source_file, line_number)."""
    return spark.read.parquet(path).dropDuplicates(LINE_KEY).select(*columns)
