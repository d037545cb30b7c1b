"""Helpers that several corpus operators use."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word, and a run of white space, for Java's and Python's regular expressions.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"

#: Most rows of narrow columns that are sent to every executor; beyond it a join shuffles.
BROADCAST_ROWS = 500_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def shared_folder(spark: SparkSession, name: str) -> str:
    """Path of a new folder where the cluster keeps checkpoints; a session without such a place gets a local one."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="checkpoints-"))
    return f"{context.getCheckpointDir()}/{name}-{uuid.uuid4().hex}"


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS, weight: Column | None = None) -> DataFrame:
    """``df`` marked for a broadcast join if it was counted to hold at most ``rows``.

    ``weight`` counts a row of varying length as so many. ``df`` should be
    materialized, because it is counted here.
    """
    n = df.agg(F.sum(F.lit(1) if weight is None else weight)).first()[0] or 0
    return F.broadcast(df) if n <= rows else df


def text_mark(text_col: str) -> Column:
    """Tells rows that repeat an id, or have none, apart by their text; null counts as empty."""
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def slices_by_size(batches: Iterable[pa.RecordBatch], column: str, limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts of a slice have ``limit`` bytes at most; a longer text stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end


def text_bytes(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The UTF-8 texts of a batch, null as empty."""
    return [text or b"" for text in batch.column(column).cast(pa.binary()).to_pylist()]
