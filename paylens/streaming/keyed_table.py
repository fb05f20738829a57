"""A result table that a streaming query updates in place by its key.

Rows lie in a fixed number of buckets by the hash of their key. An update rewrites only the
buckets that hold changed keys, each into a new file, and then publishes a manifest: one
small file that names the current file of every bucket. A reader opens the files of the latest
manifest, so it reads each key once, however many updates came before, and never sees an
update that is under way or failed. Applying an update twice gives the same table. A batch
can also be added to the table's rows instead of replacing them; its number stands in the name of
its manifest, so that a batch that comes again starts from the table as the batch before it left it. Nothing
is overwritten; files that no manifest of interest names may be removed by the table's owner.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "_bucket"


class KeyedTable:
    def __init__(self, path: str, key: Sequence[str], struct: T.StructType, buckets: int = 32):
        """`buckets` is fixed when the table gets its first rows; a large table needs more of them."""
        self.path = path.rstrip("/")
        self.key = list(key)
        self.struct = struct
        self.buckets = buckets

    def _latest(self, spark: SparkSession, before: int | None = None) -> tuple[int, dict[int, str] | None]:
        """The number of the latest manifest, 0 if there is none, and the folder of each filled bucket.

        With `before`, the folders are those that the latest batch of a lower number left, None if there was none.
        """
        manifests = f"{self.path}/manifests"
        name = F.regexp_extract("path", r"/manifests/([\w-]+)/", 1)
        manifest = F.struct(F.substring_index(name, "-", 1).cast("int"), name)
        batch = F.regexp_extract(name, r"^\d+-(\d+)-", 1).try_cast("long")
        wanted = manifest if before is None else F.when(batch < before, manifest)
        try:
            # Only the names of the files are read.
            files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(manifests)
            latest, found = files.agg(F.max(manifest), F.max(wanted)).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            latest = found = None
        number = latest[0] if latest else 0
        if found is None:
            return number, {} if before is None else None
        rows = spark.read.schema("bucket int, folder string").parquet(f"{manifests}/{found[1]}").collect()
        return number, {r.bucket: r.folder for r in rows}

    def _rows(self, spark: SparkSession, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], self.struct)
        return spark.read.schema(self.struct).parquet(*[f"{self.path}/{folder}" for folder in folders])

    def current(self, spark: SparkSession) -> DataFrame:
        """The rows of the table, one per key."""
        return self._rows(spark, sorted(self._latest(spark)[1].values()))

    def update(self, changed: DataFrame, batch_id: int | None = None) -> None:
        """Put each row of `changed` in the place of the row with its key, or add it. Keys may be null.

        Can serve as the function of foreachBatch: a batch that is written again after a failure
        puts the same rows in the same places.
        """
        number, folders = self._latest(changed.sparkSession)
        values = [name for name in self.struct.names if name not in self.key]
        newest = [F.max_by(F.struct(*values), "_new").alias("_values")]
        folders, touched = self._merged(changed, folders, newest, [F.col(f"_values.{v}").alias(v) for v in values])
        if touched:
            self._publish(changed.sparkSession, f"{number + 1}", folders)

    def add(self, changes: DataFrame, merge: Mapping[str, Callable[[str], Column]], batch_id: int) -> None:
        """Merge each row of `changes` with the row of its key, every other column by its aggregate function in `merge`.

        Batches are numbered from 0. A batch that comes again, as after a failure, counts once, and
        batch 0 begins the table anew. A table is kept either by `add` or by `update`.
        """
        number, folders = self._latest(changes.sparkSession, before=batch_id)
        if folders is None and batch_id > 0:
            raise ValueError(f"{self.path} lacks the batches before {batch_id}: start again with a new checkpoint")
        types = {f.name: f.dataType for f in self.struct.fields}
        merged = [merge[v](v).cast(types[v]).alias(v) for v in self.struct.names if v not in self.key]
        folders, _ = self._merged(changes, folders or {}, merged, [v for v in self.struct.names if v not in self.key])
        # A batch without rows leaves a manifest too, since the next one starts from it.
        self._publish(changes.sparkSession, f"{number + 1}-{batch_id}", folders)

    def _merged(
        self, changed: DataFrame, folders: dict[int, str], aggregates: list[Column], values: list
    ) -> tuple[dict[int, str], bool]:
        """Write the buckets of `changed` anew, with the rows that `folders` hold of them: the folders then, and whether any changed."""
        spark = changed.sparkSession
        bucket = F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")
        changed = changed.select(self.struct.names).persist()
        touched = [r[0] for r in changed.select(bucket).distinct().collect()]
        if touched:
            before = self._rows(spark, [folders[b] for b in touched if b in folders])
            both = changed.withColumn("_new", F.lit(1)).unionByName(before.withColumn("_new", F.lit(0)))
            # Dealt by bucket once, rows are both merged and written where they lie.
            dealt = both.withColumn(BUCKET, bucket).repartition(BUCKET)
            rows = dealt.groupBy(BUCKET, *self.key).agg(*aggregates).select(BUCKET, *self.key, *values)
            version = f"rows/{uuid.uuid4().hex}"
            rows.select(BUCKET, *self.struct.names).write.partitionBy(BUCKET).parquet(f"{self.path}/{version}")
            folders = folders | {b: f"{version}/{BUCKET}={b}" for b in touched}
        changed.unpersist()
        return folders, bool(touched)

    def _publish(self, spark: SparkSession, name: str, folders: dict[int, str]) -> None:
        manifest = spark.createDataFrame(list(folders.items()), "bucket int, folder string")
        manifest.coalesce(1).write.parquet(f"{self.path}/manifests/{name}-{uuid.uuid4().hex}")
