"""An interpolated modified Kneser-Ney model of word pairs, for the perplexity of documents.

Spark counts words and pairs of the training documents; the counts are kept as
sorted hash arrays in a shared folder, and tasks that score map them into
memory. Each document ends with an end token, which is also what comes before
its first word, so every token is the context of exactly one other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.hash_tables import HashTable, cuts, save_array, summed
from carelens.llm.shared import shared_folder, slices_by_size

END = b"\n"
#: Bytes of training text for each shard of the tables.
SHARD_BYTES = 32 << 20
#: Bytes of text whose words are looked up together.
SLICE_BYTES = 8 << 20
#: Distinct entries that a counting task gathers before it passes them on.
GATHERED = 8_000_000
#: Pairs are hashed by a product with this odd number, which its inverse undoes.
SPREAD = 0x9E3779B97F4A7C15
UNSPREAD = pow(SPREAD, -1, 2**64)
#: Of each word: how many words come before it; after how many it comes once, twice, three times, four times, more often.
NEIGHBOURS = ("before", "once", "twice", "thrice", "four", "more")


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct words (the end token first), each token's place among them, and the tokens of each text."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = pc.list_flatten(split)
    real = pc.greater(pc.binary_length(words), 0)
    owner = pc.list_parent_indices(split).filter(real).to_numpy()
    coded = words.filter(real).dictionary_encode()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(END), *(digest(w) for w in coded.dictionary.cast(pa.binary()).to_pylist())], dtype=np.uint64)
    sizes = np.bincount(owner, minlength=len(texts))
    return hashes, np.insert(coded.indices.to_numpy().astype(np.int64) + 1, np.cumsum(sizes), 0), sizes + 1


def _blobs(keys: np.ndarray, values: np.ndarray, edges: np.ndarray) -> pa.RecordBatch:
    """A row for each shard that has keys; edges: where its keys begin."""
    own = [(i, keys[a:b].tobytes(), values[a:b].tobytes()) for i, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
    return pa.RecordBatch.from_arrays([pa.array([x[0] for x in own], pa.int32()), pa.array([x[1] for x in own], pa.binary()),
                                       pa.array([x[2] for x in own], pa.binary())], names=["shard", "keys", "counts"])


BLOBS = "shard int, keys binary, counts binary"


def _count(count: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], bits: int) -> Callable:
    """Sum what ``count`` finds in each slice of texts, and pass it on by shards."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in slices_by_size(batches, "text", SLICE_BYTES):
            held.append(count(batch.column("text")))
            n += len(held[-1][0])
            if n > GATHERED:
                held = [summed(*map(np.concatenate, zip(*held)))]
                n = len(held[0][0])
                if n > GATHERED // 2:
                    yield _blobs(*held[0], cuts(held[0][0], bits))
                    held, n = [], 0
        if held:
            keys, counts = summed(*map(np.concatenate, zip(*held)))
            yield _blobs(keys, counts, cuts(keys, bits))
    return run


def _by_shard(batches: Iterable[pa.RecordBatch], key_type, width: int | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each shard with the sums of its blobs, from rows in order of shards."""
    now, held = None, []

    def merged() -> tuple[int, np.ndarray, np.ndarray]:
        return now, *summed(*map(np.concatenate, zip(*held)))

    for batch in batches:
        for shard, keys, counts in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if shard != now and held:
                yield merged()
                held = []
            values = np.frombuffer(counts, np.uint32)
            now = shard
            held.append((np.frombuffer(keys, key_type), values.reshape(-1, width) if width else values.astype(np.int64)))
    if held:
        yield merged()


def _shuffled(blobs: DataFrame, bits: int) -> DataFrame:
    return blobs.repartition(2**bits, "shard").sortWithinPartitions("shard")


def _discounts(counts: list[int]) -> list[float]:
    """What modified Kneser-Ney takes off counts of 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    if not all(counts):
        return [0.5, 1.0, 1.5]
    share = counts[0] / (counts[0] + 2 * counts[1])
    return [min(max(k - (k + 1) * share * counts[k] / counts[k - 1], 0.0), float(k)) for k in (1, 2, 3)]


@dataclass(frozen=True)
class PairModel:
    """A trained model: its files, and totals of the training documents."""

    folder: str
    bits: int
    n_tokens: int
    n_words: int
    n_pairs: int
    pair_discounts: list[float]
    word_discounts: list[float]
    unseen: float  #: probability, without context, of each word that training never saw

    def open(self) -> tuple[HashTable, HashTable, HashTable]:
        return (HashTable(self.folder, "words", self.bits, counts=np.int64, neighbours=np.dtype((np.uint32, 4))),
                HashTable(self.folder, "single-pairs", self.bits),
                HashTable(self.folder, "pairs", self.bits, pair_counts=np.int64))

    def probabilities(self, tables: tuple[HashTable, ...], hashes: np.ndarray, sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The training count of each distinct word, and each token's probability after the one before it."""
        order = np.argsort(hashes)
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        ids, counts, near = (column[back] for column in tables[0].find(hashes[order]))
        before = near[:, 0].astype(float)
        alone = np.maximum(before - np.array([0.0, *self.word_discounts])[np.minimum(near[:, 0], 3)], 0) / self.n_pairs + self.unseen
        weight = np.where(ids >= 0, near[:, 1:] @ np.array(self.pair_discounts) / np.maximum(counts, 1), 1.0)

        context = np.concatenate([[0], sequence[:-1]])
        pairs = pair_hashes(ids[context], ids[sequence])
        known = np.flatnonzero((ids[context] >= 0) & (ids[sequence] >= 0))
        known = known[np.argsort(pairs[known])]
        single, (many, n) = tables[1].find(pairs[known])[0], tables[2].find(pairs[known])
        n = np.where(single >= 0, 1, n)
        taken = np.zeros(len(sequence))
        taken[known] = n - np.array([0.0, *self.pair_discounts])[np.minimum(n, 3)]
        return counts, np.maximum(taken, 0) / np.maximum(counts[context], 1) + weight[context] * alone[sequence]

    def score(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """One row per document: ``id_col``, n_tokens, n_known, base_score and score.

        score is the log10 probability of all tokens, the end token included;
        base_score that of single words with half a count added to each. A
        null text counts as empty.
        """
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tables = self.open()
            for batch in slices_by_size(batches, "text", SLICE_BYTES):
                hashes, sequence, sizes = tokens(batch.column("text"))
                counts, chance = self.probabilities(tables, hashes, sequence)
                base = np.log10((counts + 0.5) / (self.n_tokens + 0.5 * (self.n_words + 1)))[sequence]
                starts = np.cumsum(sizes) - sizes
                sums = [np.add.reduceat(x, starts) for x in ((counts > 0)[sequence].astype(np.int64), base, np.log10(chance))]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *map(pa.array, sums)],
                                                 names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

        return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
            run, f"doc_id {docs.schema[id_col].dataType.simpleString()}, n_tokens long, n_known long, base_score double, score double"
        ).withColumnRenamed("doc_id", id_col)


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first.astype(np.uint64) << np.uint64(32) | second.astype(np.uint64)) * np.uint64(SPREAD)


def train_pair_model(docs: DataFrame, text_col: str = "text", folder: str | None = None) -> PairModel:
    """Count all of ``docs`` into a model in ``folder``, by default a new one beside the cluster's checkpoints.

    The folder must be one that all executors reach. Texts are lower-cased in
    A-Z; a null text counts as empty. Without documents all words are unseen.
    """
    folder = folder or shared_folder(docs.sparkSession, "language-model")
    texts = docs.select(F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(1, (size // SHARD_BYTES).bit_length())

    def words(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        hashes, sequence, _ = tokens(text)
        return hashes, np.bincount(sequence, minlength=len(hashes)).astype(np.uint32)

    def write_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, keys, counts in _by_shard(batches, np.uint64):
            save_array(f"{folder}/words-{shard}", keys)
            save_array(f"{folder}/counts-{shard}", counts)
            yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "words": [len(keys)], "tokens": [int(counts.sum(dtype=np.int64))]})

    found = _shuffled(texts.mapInArrow(_count(words, bits), BLOBS), bits).mapInArrow(write_words, "shard int, words long, tokens long")
    found = {row.shard: row for row in found.collect()}  # a row for each SHARD_BYTES of text
    n_tokens = sum(row.tokens for row in found.values())
    starts = np.cumsum([0, *(found[i].words if i in found else 0 for i in range(2**bits))])
    if starts[-1] >= 2**32:
        raise ValueError(f"{starts[-1]} distinct words are more than pairs can number")

    def pairs(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        hashes, sequence, _ = tokens(text)
        order = np.argsort(hashes)
        ids = np.empty(len(hashes), dtype=np.int64)
        ids[order] = table().find(hashes[order])[0]
        ids = ids[sequence]
        keys = pair_hashes(np.concatenate([[ids[-1]], ids[:-1]]), ids)
        return summed(keys, np.ones(len(keys), dtype=np.uint32))

    opened = []

    def table() -> HashTable:
        if not opened:
            opened.append(HashTable(folder, "words", bits))
        return opened[0]

    def write_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, keys, counts in _by_shard(batches, np.uint64):
            save_array(f"{folder}/single-pairs-{shard}", keys[counts == 1])
            save_array(f"{folder}/pairs-{shard}", keys[counts > 1])
            save_array(f"{folder}/pair_counts-{shard}", counts[counts > 1])
            pair = keys * np.uint64(UNSPREAD)
            rows = np.zeros((2 * len(keys), len(NEIGHBOURS)), dtype=np.uint32)
            rows[:len(keys), 0] = 1
            rows[np.arange(len(keys), 2 * len(keys)), np.minimum(counts, 5)] = 1
            ids, near = summed(np.concatenate([pair & np.uint64(2**32 - 1), pair >> np.uint64(32)]).astype(np.uint32), rows)
            yield _blobs(ids, near, np.searchsorted(ids, starts))

    def write_neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, ids, near in _by_shard(batches, np.uint32, len(NEIGHBOURS)):
            save_array(f"{folder}/neighbours-{shard}", np.column_stack([near[:, :3], near[:, 3:].sum(axis=1, dtype=np.uint32)]))
            befores = np.bincount(np.minimum(near[:, 0], 5), minlength=6)[1:5]
            yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "n_pairs": [int(near[:, 0].sum(dtype=np.int64))],
                                              **{f"p{k}": [int(near[:, k].sum(dtype=np.int64))] for k in (1, 2, 3, 4)},
                                              **{f"w{k}": [int(befores[k - 1])] for k in (1, 2, 3, 4)}})

    counts = [f"{kind}{k}" for kind in "pw" for k in (1, 2, 3, 4)]
    blobs = _shuffled(texts.mapInArrow(_count(pairs, bits), BLOBS), bits).mapInArrow(write_pairs, BLOBS)
    found = _shuffled(blobs, bits).mapInArrow(write_neighbours, f"shard int, n_pairs long, {', '.join(f'{c} long' for c in counts)}").collect()
    total = {c: sum(row[c] for row in found) for c in ("n_pairs", *counts)}
    n_words, n_pairs = int(starts[-1]), max(total["n_pairs"], 1)
    word_counts = [total[f"w{k}"] for k in (1, 2, 3, 4)]
    word_discounts = _discounts(word_counts)
    taken = sum(d * n for d, n in zip(word_discounts, (*word_counts[:2], n_words - sum(word_counts[:2]))))
    return PairModel(folder, bits, n_tokens, n_words, n_pairs, _discounts([total[f"p{k}"] for k in (1, 2, 3, 4)]), word_discounts,
                     (taken / n_pairs if n_words else 1.0) / (n_words + 1))
