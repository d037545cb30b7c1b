"""Incremental merge of claim-line batches into a stored claim table.

Each batch is collapsed to partial claims and written to a folder of its own,
so it costs as much as the batch, not the table. Reading merges the partial
claims on (bene_id, clm_id): line counts add up, every other column takes the
largest value (NULLs ignored). Both rules are associative, so
:func:`compact_claims` can fold the batches so far into one folder at any time.

A commit marker ``_commits/<batch id>`` names the batch's folder and is
written after it, so a batch is applied once: a restart resumes after the
newest committed batch, and a folder without its marker is never read.
``_compacted/<batch id>`` does the same for everything up to that batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators.collapse import CLAIM_KEY, claim_aggregates, claim_lines
from carelens.streaming import fs


def _commit_dir(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/_commits"


def _compacted_dir(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/_compacted"


def _numbers(spark: SparkSession, folder: str) -> list[int]:
    return sorted(int(n) for n in fs.list_written(spark, folder) if n.isdigit())


def last_committed_batch(spark: SparkSession, table_dir: str) -> int | None:
    done = _numbers(spark, _commit_dir(table_dir))
    return done[-1] if done else None


def current_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The claim table as of the newest committed batch, or ``None`` before the first."""
    commits, compacted = _numbers(spark, _commit_dir(table_dir)), _numbers(spark, _compacted_dir(table_dir))
    if not commits:
        return None
    markers = [f"{_compacted_dir(table_dir)}/{n}" for n in compacted[-1:]]
    markers += [f"{_commit_dir(table_dir)}/{n}" for n in commits if not compacted or n > compacted[-1]]
    parts = spark.read.parquet(*(fs.read_text(spark, marker).strip() for marker in markers))
    others = [c for c in parts.columns if c not in (*CLAIM_KEY, "line_item_count")]
    return parts.groupBy(*CLAIM_KEY).agg(*[F.max(c).alias(c) for c in others], F.sum("line_item_count").cast("bigint").alias("line_item_count"))


def merge_claim_batch(spark: SparkSession, table_dir: str, batch_id: int, lines: DataFrame,
                      setting: str = "inpatient") -> bool:
    """Merge one batch of raw lines; returns ``False`` when the batch was already applied."""
    last = last_committed_batch(spark, table_dir)
    if last is not None and batch_id <= last:
        return False
    folder = f"{table_dir.rstrip('/')}/batch={batch_id}-{uuid.uuid4().hex[:8]}"
    claim_lines(lines, setting).groupBy(*CLAIM_KEY).agg(*claim_aggregates(setting)).write.parquet(folder)
    fs.write_text(spark, f"{_commit_dir(table_dir)}/{batch_id}", folder)
    return True


def compact_claims(spark: SparkSession, table_dir: str) -> bool:
    """Fold all committed batches into one folder; returns ``False`` when there is nothing new to fold."""
    last = last_committed_batch(spark, table_dir)
    if last is None or last in _numbers(spark, _compacted_dir(table_dir)):
        return False
    folder = f"{table_dir.rstrip('/')}/compacted={last}-{uuid.uuid4().hex[:8]}"
    current_table(spark, table_dir).write.parquet(folder)
    fs.write_text(spark, f"{_compacted_dir(table_dir)}/{last}", folder)
    return True


def merge_batches(spark: SparkSession, table_dir: str, batches, setting: str = "inpatient") -> int:
    """Merge ``(batch_id, lines)`` pairs in order, skipping those already applied.

    Returns the number of batches merged in this call.
    """
    merged = 0
    for batch_id, lines in batches:
        merged += merge_claim_batch(spark, table_dir, batch_id, lines, setting)
    return merged
