"""Streaming sources and exactly-once sinks over parquet folders.

* ``stream_table`` reads a parquet table (a file or a folder) as a stream.
* ``UpsertLog`` is a ``foreachBatch`` sink for update-mode aggregates: each
  micro-batch is written to its own folder (a retried batch overwrites its
  folder, so retries are harmless) and the current table is the latest row
  per key across batches.
* ``Snapshots`` is the sink for complete-mode results: each batch writes the
  whole result and the newest batch folder is the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_glob(path: str) -> str:
    """The same path written as a glob, so a single file can feed a file stream."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Stream the parquet files at ``path`` (one file or a folder of files) with a fixed schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(_as_glob(path))


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_to_end(writer, checkpoint: str, state_on_disk: SparkSession | None = None) -> None:
    """Process everything available now, then stop; resumes from ``checkpoint`` when rerun.

    ``state_on_disk`` is the stream's session if its state may outgrow the
    executors' memory; a stream keeps the store that it began with.
    """
    ready = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if state_on_disk is None:
        query = ready.start()
    else:
        before = state_on_disk.conf.get(STATE_STORE)
        state_on_disk.conf.set(STATE_STORE, ON_DISK)
        try:
            query = ready.start()
        finally:
            state_on_disk.conf.set(STATE_STORE, before)
    query.awaitTermination()


class UpsertLog:
    """Latest row per key, kept as one folder per micro-batch."""

    def __init__(self, path: str, keys: list[str]):
        self.path = path.rstrip("/")
        self.keys = keys

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{self.path}/batch={batch_id:012d}"
        )

    def read(self, spark: SparkSession, columns: list[str]) -> DataFrame:
        try:
            rows = spark.read.parquet(self.path)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise
        others = [c for c in columns if c not in self.keys]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*others), F.col("_batch")).alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in others]).select(*columns)


class Snapshots:
    """The whole result of a complete-mode query, newest batch wins."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{self.path}/batch={batch_id:012d}"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        rows = spark.read.parquet(self.path)
        newest = rows.agg(F.max("batch")).scalar()
        return rows.where(F.col("batch") == newest).drop("batch", "_batch")
