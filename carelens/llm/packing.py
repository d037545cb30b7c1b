"""Packing tokenized documents into training sequences of a fixed length.

How many pieces there are of each length is a small table, however many
documents there are. It decides what goes together: a sequence starts with the
longest piece left, and its gap is filled exactly by one, two or three lengths
that are still available; where none fit exactly, the longest piece that fits
goes in. Pieces then take the places of their length by rank.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.llm.shared import slices_by_size, text_bytes
from carelens.llm.tokens import WordTokens, read_tokenizer
from carelens.session import materialize

#: Each length's pieces are ranked in so many groups side by side.
RANK_GROUPS = 256


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of each document's ids and end token, cut after every ``capacity`` tokens."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokens(tokenizer)
        for batch in slices_by_size(batches, "text"):
            rows, starts, lengths, sums = [], [], [], []
            for i, ids in enumerate(words.encode(text_bytes(batch, "text"))):
                ids += end
                for start in range(0, len(ids), 4 * capacity):
                    part = ids[start:start + 4 * capacity]
                    rows.append(i)
                    starts.append(start // 4)
                    lengths.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array([s // capacity for s in starts], pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"doc_id {docs.schema[id_col].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long")


def exact_fill(left: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three available lengths that add up to ``gap``; the longest first."""
    if left[gap]:
        return [gap]

    def pair(total: int) -> list[int] | None:
        there = left[:total + 1] > 0
        both = np.flatnonzero(there & there[::-1])
        if len(both) and (2 * both[-1] != total or left[both[-1]] > 1):
            return [int(both[-1]), int(total - both[-1])]
        return None

    if two := pair(gap):
        return two
    for first in np.flatnonzero(left[:gap - 1])[::-1]:
        if 3 * first < gap:
            break
        left[first] -= 1
        two = pair(int(gap - first))
        left[first] += 1
        if two:
            return [int(first), *two]
    return None


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Lengths that share a sequence, longest first, and how many such sequences there are.

    Every entry uses up a length, or all but one piece of it, so the plan's
    size depends on ``capacity`` alone.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    for length in range(capacity, 0, -1):
        while left[length]:
            lengths, gap = [length], capacity - length
            left[length] -= 1
            while gap and (more := exact_fill(left, gap) or [int(x) for x in np.flatnonzero(left[:gap + 1])[-1:]]):
                np.subtract.at(left, more, 1)
                lengths += more
                gap -= sum(more)
            uses = Counter(lengths)
            again = min(int(left[x]) // n for x, n in uses.items())
            for x, n in uses.items():
                left[x] -= again * n
            plan.append((lengths, 1 + again))
    return plan


def _places(plan: list[tuple[list[int], int]]) -> tuple[np.ndarray, ...]:
    """Where the pieces of each length go, by rank: length and first rank as one sorted key, first sequence, offset."""
    used, rows, sequence = Counter(), [], 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rows.append((length << 44 | used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    keys, sequences, offsets = np.array(sorted(rows), dtype=np.int64).reshape(-1, 3).T
    return keys, sequences, offsets


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Materialized ``pieces`` with sequence_id and offset; column length must lie between 1 and ``capacity``."""
    counts = dict(pieces.groupBy("length").count().collect())  # at most ``capacity`` rows
    keys, sequences, offsets = _places(packing_plan(counts, capacity))
    rows = pieces.withColumn("row_id", F.monotonically_increasing_id()).withColumn("rank_group", F.col("row_id") % RANK_GROUPS)
    sizes = rows.groupBy("length", "rank_group").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("rank_group")) - F.col("n")
    ranked = (rows.withColumn("rank", F.row_number().over(Window.partitionBy("length", "rank_group").orderBy("row_id")) - 1)
              .join(sizes.select("length", "rank_group", before.alias("before")), ["length", "rank_group"])
              .select(*pieces.columns, (F.col("before") + F.col("rank")).alias("rank")))

    names = pieces.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.column("length").to_numpy() << 44 | batch.column("rank").to_numpy()
            at = np.searchsorted(keys, key, side="right") - 1
            columns = [batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequences[at] + key - keys[at]), pa.array(offsets[at])],
                                             names=[*names, "sequence_id", "offset"])

    return ranked.mapInArrow(run, type(pieces.schema)(list(pieces.schema.fields)).add("sequence_id", "long").add("offset", "long"))


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 4096, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The place of every document in sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``id_col``, piece, start, length, ids_crc32,
    sequence_id and offset. A document is its ids and ``end_id``; only one
    longer than a sequence is cut. A null or empty text is its end token
    alone. Rows that repeat an id are packed as documents of their own.
    """
    pieces = materialize(token_pieces(docs, read_tokenizer(docs.sparkSession, tokenizer_path), capacity, end_id, id_col, text_col))
    return pack_pieces(pieces, capacity).withColumnRenamed("doc_id", id_col)
