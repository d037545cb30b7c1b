"""Near-duplicates by SimHash fingerprints, found with BK-trees.

Fingerprints are cut into ``radius + 2`` blocks of bits. Two fingerprints that
differ in at most ``radius`` bits agree in at least two blocks, so each pair of
blocks deals them into shards that hold every link. Each shard is searched
with BK-trees of bounded size: a child hangs on the edge numbered by its
Hamming distance to its parent, and a search follows only edges within the
radius of its own distance. A tree is sent, by a shuffle, to the tasks that
hold queries for it, because all fingerprints together have no size bound.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.llm.components import connected_components
from carelens.llm.shared import broadcast_if_small, slices_by_size, text_bytes, text_mark, unused_name
from carelens.session import materialize

#: Fingerprints in one BK-tree; a larger shard gets several trees, and its fingerprints visit each.
TREE_SIZE = 20_000
SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a UTF-8 text: the bits that over half of its shingles' XXH64 hashes have set; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(words, lambda at, word: at + 1 + len(word), initial=-1))
    width = min(shingle_words, len(words))
    n, counts = len(words) - width + 1, np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, 1 << 16):
        stop = min(at + (1 << 16), n)
        hashes = np.fromiter((digest(joined[a + 1:b], SEED) for a, b in zip(ends[at:stop], ends[at + width:stop + width])), np.uint64, stop - at)
        counts += np.unpackbits(hashes.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """doc_id, mark and fingerprint (as a signed long) of every whole text."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_by_size(batches, "text"):
            values = np.array([fingerprint(t, shingle_words) for t in text_bytes(batch, "text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("mark"), pa.array(values.view(np.int64))],
                                             names=["doc_id", "mark", "fingerprint"])

    return docs.select(F.col(id_col).alias("doc_id"), text_mark(text_col).alias("mark"), F.col(text_col).alias("text")).mapInArrow(
        run, f"doc_id {docs.schema[id_col].dataType.simpleString()}, mark long, fingerprint long")


class BKTree:
    """Integers by Hamming distance."""

    def __init__(self, radius: int):
        self.radius, self.values, self.children = radius, [], []

    def within(self, value: int) -> list[int]:
        """Positions of the values at most ``radius`` bits from ``value``."""
        found, ahead, radius = [], [0] if self.values else [], self.radius
        while ahead:
            at = ahead.pop()
            distance = (self.values[at] ^ value).bit_count()
            if distance <= radius:
                found.append(at)
            ahead += [child for edge, child in self.children[at].items() if -radius <= edge - distance <= radius]
        return found

    def add(self, value: int) -> int:
        """Position of the new value, which the tree must not hold yet."""
        at = 0 if self.values else None
        while at is not None:
            parent, edge = at, (self.values[at] ^ value).bit_count()
            at = self.children[parent].get(edge)
        if self.values:
            self.children[parent][edge] = len(self.values)
        self.values.append(value)
        self.children.append({})
        return len(self.values) - 1


def _shards(value: Column, radius: int) -> Column:
    """The shard numbers of a fingerprint, one for each pair of blocks."""
    blocks = radius + 2
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    block = [F.shiftrightunsigned(value, a).bitwiseAND(F.lit(2 ** (b - a) - 1)) for a, b in zip(cuts, cuts[1:])]
    return F.array(*(F.xxhash64(F.lit(n), block[i], block[j]) for n, (i, j) in enumerate(combinations(range(blocks), 2))))


def _links(radius: int) -> callable:
    """Links that connect what a shard's tree connects, at most one for each fingerprint and group it joins."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = tree = group = None

        def root(at: int) -> int:
            while group[at] != at:
                group[at] = at = group[group[at]]
            return at

        for batch in batches:
            links = []
            values = batch.column("value").to_numpy().view(np.uint64).tolist()
            for shard, number, visits, value in zip(batch.column("shard").to_pylist(), batch.column("tree").to_pylist(), batch.column("visits").to_pylist(), values):
                if (shard, number) != now:
                    now, tree, group = (shard, number), BKTree(radius), []
                near = {root(at): at for at in tree.within(value)}
                links += [(value, tree.values[at]) for at in near.values()]
                if not visits:
                    group.append(tree.add(value))
                    near[len(group) - 1] = None
                for at in near:
                    group[at] = next(iter(near))
            pairs = np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])
    return run


def fingerprint_links(values: DataFrame, radius: int, tree_size: int = TREE_SIZE) -> DataFrame:
    """Pairs a, b that join the distinct fingerprints in column ``fingerprint`` as all pairs within ``radius`` bits would."""
    dealt = values.select(F.col("fingerprint").alias("value"), F.explode(_shards(F.col("fingerprint"), radius)).alias("shard"))
    sizes = dealt.groupBy("shard").count().filter("count > 1").select("shard", F.ceil(F.col("count") / tree_size).cast("int").alias("trees"))
    visits = dealt.join(sizes, "shard").select("shard", "value", F.pmod(F.xxhash64("value"), "trees").alias("home"),
                                               F.explode(F.sequence(F.lit(0), F.col("trees") - 1)).alias("tree"))
    return (visits.select("shard", "tree", (F.col("home") != F.col("tree")).alias("visits"), "value")
            .repartition("shard", "tree").sortWithinPartitions("shard", "tree", "visits", "value")
            .mapInArrow(_links(radius), "a long, b long"))


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, radius: int, tree_size: int) -> tuple[DataFrame, DataFrame]:
    """The documents' fingerprints, and the groups: fingerprint, root, component_id of each that several documents or a link share."""
    rows = materialize(fingerprints(docs, id_col, text_col, shingle_words))
    values = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")))
    linked = connected_components(fingerprint_links(values, radius, tree_size))
    groups = (values.join(linked, F.col("fingerprint") == F.col("node"), "left").filter("n > 1 or root is not null")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    groups = materialize(groups)
    lowest = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows, materialize(groups.join(lowest, "root").select("fingerprint", "root", "component_id"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 3,
                    tree_size: int = TREE_SIZE) -> DataFrame:
    """One row per document: ``id_col``, fingerprint (16 hex digits) and component_id.

    Documents are linked if their fingerprints differ in ``radius`` bits or
    fewer; component_id is the smallest id that links lead to. Null and empty
    texts have fingerprint 0. Ids that are null don't count for component_id,
    unless the group has no other.
    """
    rows, groups = _grouped(docs, id_col, text_col, shingle_words, radius, tree_size)
    return rows.join(broadcast_if_small(groups), "fingerprint", "left").select(
        F.col("doc_id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 3,
                           tree_size: int = TREE_SIZE) -> DataFrame:
    """``docs`` with one document of each group of :func:`near_duplicates`: that with the smallest id; null ids come last."""
    rows, groups = _grouped(docs, id_col, text_col, shingle_words, radius, tree_size)
    members = rows.join(broadcast_if_small(groups), "fingerprint").select(
        "root", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "mark").alias("row"))
    first = members.groupBy("root").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    rest = materialize(members.join(broadcast_if_small(materialize(first)), "root").filter(F.col("row") != F.col("first"))
                       .select(F.col("row.doc_id").alias("gone_id"), F.col("row.mark").alias("gone_mark")).distinct())
    repeats = materialize(members.groupBy("row").count().filter("count > 1")
                          .select(F.col("row.doc_id").alias("gone_id"), F.col("row.mark").alias("gone_mark")))

    def matching(df: DataFrame, gone: DataFrame, how: str) -> DataFrame:
        return df.join(broadcast_if_small(gone), df[id_col].eqNullSafe(gone["gone_id"]) & (text_mark(text_col) == gone["gone_mark"]), how)

    kept = matching(docs, rest, "left_anti")
    if repeats.isEmpty():
        return kept
    # rows that repeat both id and text can't be told apart by them
    mark = unused_name(docs, "mark")
    again = matching(kept, repeats, "left_semi").withColumn(mark, text_mark(text_col)).dropDuplicates([id_col, mark]).drop(mark)
    return matching(kept, repeats, "left_anti").unionByName(again)
