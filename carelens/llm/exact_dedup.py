"""Exact de-duplication by composable polynomial fingerprints.

The fingerprint of a text is a polynomial of its bytes, taken modulo two
primes. The hash of a part, shifted by the number of bytes before it, is that
part's share of the whole fingerprint, so parts of a very long text are hashed
in different tasks and added up. Texts with equal fingerprints are then
compared part by part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.llm.shared import SPACES, broadcast_if_small, slices_by_size, text_bytes, text_mark
from carelens.session import materialize

#: (prime, base) of each polynomial.
POLYNOMIALS = ((2_147_483_647, 1_103_515_245), (2_147_483_629, 747_796_405))
#: Characters of a text that one task hashes or compares at a time.
PART_CHARS = 1 << 20
#: Bytes that are multiplied at once; their sum stays below 2**63.
BLOCK = 1 << 16


def powers(prime: int, base: int, n: int) -> np.ndarray:
    """``base ** i % prime`` for i below ``n``, by doubling."""
    out = np.ones(1, dtype=np.int64)
    while len(out) < n:
        out = np.concatenate([out, out * pow(base, len(out), prime) % prime])
    return out[:n]


def polynomial_hash(data: bytes, prime: int, base: int, table: np.ndarray) -> int:
    values, total = np.frombuffer(data, dtype=np.uint8), 0
    for start in range(0, len(values), len(table)):
        block = values[start:start + len(table)].astype(np.int64) + 1
        total += int(block @ table[:len(block)]) % prime * pow(base, start, prime)
    return total % prime


def join_hashes(parts: Iterable[tuple[int, int]], prime: int, base: int) -> int:
    """The hash of a text from the lengths and hashes of its parts in order; each is shifted by the bytes before it."""
    before = total = 0
    for n_bytes, part in parts:
        total += part * pow(base, before, prime)
        before += n_bytes
    return total % prime


def _hash_parts(polynomials) -> callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [(p, b, powers(p, b, BLOCK)) for p, b in polynomials]
        for batch in slices_by_size(batches, "part"):
            texts = text_bytes(batch, "part")
            hashes = [pa.array([polynomial_hash(t, *table) for t in texts], pa.int64()) for table in tables]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("row_id", "doc_id", "mark", "sha256", "part_no")] + [pa.array(map(len, texts), pa.int64()), *hashes],
                names=["row_id", "doc_id", "mark", "sha256", "part_no", "n_bytes", "h1", "h2"])
    return run


def _join_parts(polynomials) -> callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [[(p["n_bytes"], p["h1"], p["h2"]) for p in parts] for parts in batch.column("parts").to_pylist()]
            hashes = [pa.array([join_hashes(((p[0], p[i]) for p in parts), *polynomial) for parts in texts], pa.int64())
                      for i, polynomial in enumerate(polynomials, 1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("row_id", "doc_id", "mark", "sha256")] + [pa.array([sum(p[0] for p in parts) for parts in texts], pa.int64()), *hashes],
                names=["row_id", "doc_id", "mark", "sha256", "n_bytes", "h1", "h2"])
    return run


def _parts(text: Column, part_chars: int) -> Column:
    """The parts of a text in order, cut in one pass over it; an empty text has one."""
    parts = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{part_chars}}}"), F.lit(0))
    return F.transform(F.when(F.length(text) > 0, parts).otherwise(F.array(F.lit(""))), lambda part, i: F.struct(i.alias("part_no"), part.alias("part")))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 part_chars: int = PART_CHARS, polynomials=POLYNOMIALS) -> DataFrame:
    """One row per document: row_id, doc_id, mark, sha256, n_bytes, h1, h2 of its text with white space runs as one space."""
    rows = docs.select(
        F.monotonically_increasing_id().alias("row_id"), F.col(id_col).alias("doc_id"), text_mark(text_col).alias("mark"),
        F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), SPACES, " ").alias("part"))
    rows = rows.withColumn("sha256", F.sha2("part", 256))
    head = f"row_id long, doc_id {docs.schema[id_col].dataType.simpleString()}, mark long, sha256 string"
    hashed, hash_parts = f"{head}, part_no int, n_bytes long, h1 long, h2 long", _hash_parts(polynomials)
    short = rows.filter(F.length("part") <= part_chars).withColumn("part_no", F.lit(0))
    long = (rows.filter(F.length("part") > part_chars)
            .select("row_id", "doc_id", "mark", "sha256", F.explode(_parts(F.col("part"), part_chars)).alias("p"))
            .select("row_id", "doc_id", "mark", "sha256", "p.*").repartition("row_id", "part_no"))
    whole = (long.mapInArrow(hash_parts, hashed).groupBy("row_id", "doc_id", "mark", "sha256")
             .agg(F.array_sort(F.collect_list(F.struct("part_no", "n_bytes", "h1", "h2"))).alias("parts"))
             .mapInArrow(_join_parts(polynomials), f"{head}, n_bytes long, h1 long, h2 long"))
    return short.mapInArrow(hash_parts, hashed).drop("part_no").unionByName(whole)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     part_chars: int = PART_CHARS, polynomials=POLYNOMIALS) -> DataFrame:
    """Groups of documents whose texts are equal after each run of white space became one space.

    Returns one row per document: ``id_col``, keep_id (the smallest id of its
    group), group_size, kept (true for one row of each group) and text_sha256
    of the changed text. A null text counts as empty. Of rows that repeat an id
    one stays; ids that are null come last. Other columns aren't read.
    """
    rows = materialize(fingerprints(docs, id_col, text_col, part_chars, polynomials))
    key = ["n_bytes", "h1", "h2"]
    shared = materialize(rows.groupBy(*key).count().filter("count > 1").drop("count"))

    # Equal fingerprints: at each position all texts must have the same part, else their SHA-256 tells them apart.
    members = rows.join(broadcast_if_small(shared), key).select("doc_id", "mark", *key).distinct()
    members = broadcast_if_small(materialize(members))
    texts = docs.select(F.col(id_col).alias("id"), text_mark(text_col).alias("text_mark"), F.col(text_col).alias("text"))
    clashes = materialize(
        texts.join(members, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("text_mark") == F.col("mark")))
        .withColumn("text", F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " "))
        .select(*key, F.explode(_parts(F.col("text"), part_chars)).alias("p"))
        .groupBy(*key, "p.part_no", "p.part").agg(F.count("*").alias("n"))
        .groupBy(*key, "part_no").count().filter("count > 1").select(*key).distinct().withColumn("clash", F.lit(True)))

    split = (rows.join(broadcast_if_small(shared), key).join(broadcast_if_small(clashes), key, "left")
             .select("row_id", "doc_id", *key, F.when(F.col("clash"), F.col("sha256")).alias("variant")))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")
    groups = materialize(
        split.groupBy(*key, "variant").agg(F.min(order).alias("first"), F.count("*").alias("n"))
        .select(*key, "variant", "n", F.col("first.doc_id").alias("first_id"), F.col("first.row_id").alias("first_row")))
    groups = broadcast_if_small(groups).select(*(F.col(c).alias(f"g_{c}") for c in key), "variant", "n", "first_id", "first_row")
    same = [F.col(c) == F.col(f"g_{c}") for c in key]
    alike = F.col("variant").isNull() | (F.col("variant") == F.col("sha256"))
    single = F.col("n").isNull()
    return rows.join(groups, [*same, alike], "left").select(
        F.col("doc_id").alias(id_col),
        F.when(single, F.col("doc_id")).otherwise(F.col("first_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (single | (F.col("row_id") == F.col("first_row"))).alias("kept"),
        F.col("sha256").alias("text_sha256"))
