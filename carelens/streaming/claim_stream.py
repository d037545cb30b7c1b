"""Continuous collapse of inpatient claim lines into claims.

Lines are read as a file stream. A stateful streaming aggregation keeps
each claim's running maxima and line count in the state store, and every
micro-batch writes the claims it changed to an idempotent batch folder.
The claim table is the newest version of each claim across batches.

No watermark is set: a line of a claim may arrive years late and still
counts. State therefore holds one row per claim; on large histories use
the RocksDB state store provider (set when the session has none).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from carelens.operators.collapse import CLAIM_COLUMNS, CLAIM_KEY, claim_aggregates, claim_lines
from carelens.streaming import batch_folders

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to disk) unless a provider is set."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def start_claim_collapse(spark: SparkSession, source_dir: str, raw_schema: StructType,
                         checkpoint_dir: str, table_dir: str, setting: str = "inpatient",
                         max_files_per_trigger: int | None = None,
                         processing_time: str | None = None) -> StreamingQuery:
    """Start the stream.

    By default it processes every file that has landed and stops (a batch
    run that resumes from its checkpoint); with ``processing_time`` such as
    ``"1 minute"`` it keeps running on that interval.
    """
    use_rocksdb_state(spark)
    reader = spark.readStream.schema(raw_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source_dir)
    claims = claim_lines(lines, setting).groupBy(*CLAIM_KEY).agg(*claim_aggregates(setting))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch_folders.write_batch(batch, table_dir, batch_id)

    writer = (claims.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint_dir))
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    return writer.start()


def current_claims(spark: SparkSession, table_dir: str, setting: str = "inpatient") -> DataFrame:
    """Newest version of every claim written by the stream.

    Reads the newest compacted snapshot (if any) and the batch folders
    written after it, and keeps each claim's version from the latest batch.
    """
    columns = [name for name, _ in CLAIM_COLUMNS[setting]] + ["line_item_count"]
    versions = batch_folders.read_batches(spark, table_dir)
    snapshot = batch_folders.latest_snapshot(spark, table_dir)
    if snapshot is not None:
        snap_id, path = snapshot
        base = spark.read.parquet(path).withColumn("batch_id", F.lit(snap_id).cast("long"))
        later = versions.filter(F.col("batch_id") > snap_id) if versions is not None else None
        versions = base if later is None else base.unionByName(later.select(*base.columns))
    if versions is None:
        raise FileNotFoundError(f"no committed batches under {table_dir}")
    latest = versions.groupBy(*CLAIM_KEY).agg(
        F.max_by(F.struct(*columns), "batch_id").alias("v"))
    return latest.select(*CLAIM_KEY, *[F.col(f"v.{c}").alias(c) for c in columns])


def compact_claims(spark: SparkSession, table_dir: str, setting: str = "inpatient") -> int | None:
    """Write the current claim table as a snapshot, so later reads skip older batch folders.

    The snapshot is named after the newest batch it contains; readers use
    it only once its ``_SUCCESS`` marker exists. Nothing is deleted: older
    batch folders stay until an operator removes them. Returns the batch id
    of the snapshot, or ``None`` when there is nothing to compact.
    """
    batches = batch_folders.committed_paths(spark, table_dir)
    if not batches:
        return None
    last = max(int(p.rstrip("/").split("/")[-2][len("batch_id="):]) for p in batches)
    snapshot = batch_folders.latest_snapshot(spark, table_dir)
    if snapshot is not None and snapshot[0] >= last:
        return snapshot[0]
    target = f"{table_dir.rstrip('/')}/snapshot_batch={last}-{uuid.uuid4().hex[:8]}"
    current = current_claims(spark, table_dir, setting)
    current.write.mode("errorifexists").parquet(target)
    return last
