"""Placing documents in shards with a permutation-filled lookup table.

Every shard has its own order of preference for the slots of a table of prime
size. Shards take turns claiming the next free slot in that order, so all get
nearly the same number, and adding or removing a shard moves few documents
besides its own.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A prime far above the number of shards.
SLOTS = 65_537


def fill_slots(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """The shard (its position in ``shards``) of each slot."""
    if not 0 < len(shards) <= slots:
        raise ValueError(f"{len(shards)} shards for {slots} slots")
    at = [xxhash.xxh64_intdigest(name, 1) % slots for name in shards]
    step = [xxhash.xxh64_intdigest(name, 2) % (slots - 1) + 1 for name in shards]
    owner = np.full(slots, -1, dtype=np.int32)
    for turn in range(slots):
        shard = turn % len(shards)
        while owner[at[shard]] >= 0:
            at[shard] = (at[shard] + step[shard]) % slots
        owner[at[shard]] = shard
    return owner


def place_documents(docs: DataFrame, shards: list[str], id_col: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """``docs`` in their order with two more columns, slot and shard.

    The slot is a hash of the id, so rows that repeat an id stay together, and
    so do rows without one. Columns of these names are replaced.
    """
    owner = fill_slots(shards, slots)
    table = docs.sparkSession.createDataFrame([(i, shards[s]) for i, s in enumerate(owner.tolist())], "slot int, shard string")
    placed = docs.drop(*(c for c in ("slot", "shard") if c != id_col)).withColumn("slot", F.pmod(F.xxhash64(id_col), F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(table), "slot").select(*placed.columns, "shard")


def write_shards(docs: DataFrame, shards: list[str], folder: str, id_col: str = "doc_id", rows_per_file: int = 1_000_000) -> None:
    """Write ``docs`` to a new Parquet folder with a subfolder for each shard."""
    (place_documents(docs, shards, id_col).repartition("shard", F.pmod(F.xxhash64(id_col, F.lit(1)), F.lit(8)))
     .write.partitionBy("shard").option("maxRecordsPerFile", rows_per_file).parquet(folder))
