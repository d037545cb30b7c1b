"""Spark session defaults for claims jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast
# decisions backed by measured sizes, skew-join splitting, partition
# coalescing), UTC session time, no web UI, and checkpoints that go when
# nothing refers to them any more.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "carelens",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library defaults.

    ``shuffle_partitions`` should be sized so one shuffle partition holds
    roughly 128-256 MB at the target scale; AQE coalesces small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ship_with_tasks(module) -> None:
    """Serialize a module's functions by value into Python tasks.

    Executors then run this library's Arrow-batch code without the package
    being installed on them.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)


def materialize(df):
    """Cut the lineage of a result that several later jobs read.

    With a checkpoint folder configured (``spark.checkpoint.dir``, a shared
    location on a cluster) the rows are written there, so a lost executor
    costs a re-read, not a recomputation. Without one the rows are cached;
    the lineage stays valid because every input is deterministic.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    cached = df.persist()
    cached.count()
    return cached


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a new folder where the cluster keeps checkpoints, for tables that several jobs read.

    A session without such a place gets a local temporary one, which only local runs can use.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="carelens-")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def release(*frames) -> None:
    """Free cached copies made by :func:`materialize` once nothing lazy reads them."""
    for df in frames:
        if df.is_cached:
            df.unpersist()
