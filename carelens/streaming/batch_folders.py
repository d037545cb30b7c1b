"""Idempotent per-batch output folders for ``foreachBatch`` sinks.

A micro-batch writes its rows to ``<table>/batch_id=<id>/attempt=<uuid>``.
A batch replayed after a failure finds a committed attempt (one holding
``_SUCCESS``) and writes nothing; an attempt left half-written by a crash
is never read. Readers take one committed attempt per batch id, so every
batch counts exactly once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from carelens.streaming import fs


def _committed_attempt(spark: SparkSession, batch_dir: str) -> str | None:
    for name in fs.list_names(spark, batch_dir):
        if name.startswith("attempt=") and fs.exists(spark, f"{batch_dir}/{name}/_SUCCESS"):
            return f"{batch_dir}/{name}"
    return None


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch unless that batch is already committed."""
    spark = df.sparkSession
    batch_dir = f"{table_dir.rstrip('/')}/batch_id={batch_id}"
    if _committed_attempt(spark, batch_dir) is not None:
        return
    df.write.mode("errorifexists").parquet(f"{batch_dir}/attempt={uuid.uuid4().hex}")


def committed_paths(spark: SparkSession, table_dir: str) -> list[str]:
    """One committed attempt folder per batch id, in batch order."""
    base = table_dir.rstrip("/")
    found = []
    for name in fs.list_names(spark, base):
        if name.startswith("batch_id="):
            path = _committed_attempt(spark, f"{base}/{name}")
            if path is not None:
                found.append((int(name[len("batch_id="):]), path))
    return [p for _, p in sorted(found)]


def read_batches(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """All committed batch rows with their ``batch_id`` column, or ``None`` before any commit."""
    paths = committed_paths(spark, table_dir)
    if not paths:
        return None
    return spark.read.option("basePath", table_dir.rstrip("/")).parquet(*paths).drop("attempt")


def latest_snapshot(spark: SparkSession, table_dir: str) -> tuple[int, str] | None:
    """Last batch and path of the newest complete ``snapshot_batch=`` folder, which stands for all batches up to it."""
    base = table_dir.rstrip("/")
    done = []
    for name in fs.list_names(spark, base):
        if name.startswith("snapshot_batch=") and fs.exists(spark, f"{base}/{name}/_SUCCESS"):
            done.append((int(name.split("=", 1)[1].split("-")[0]), f"{base}/{name}"))
    return max(done) if done else None
