"""Ranking documents for given items by the terms they share, without an index of the documents.

All terms of the items form an Aho-Corasick automaton. A space on both sides of
each term, in the automaton as in the texts, keeps it from matching inside a
longer one. The automaton reads each text once and says how often it holds which
term; each term knows its items, so that documents are scored where they are
read. Two scans are needed: the first one counts documents and terms, the second
one scores. Each task hands on the best documents of each item only.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.llm.shared import slices_by_size, text_bytes

#: Characters of items that share an automaton; more items take further scans.
ITEM_CHARS = 4_000_000
#: Scores that a task holds at once.
HELD_SCORES = 2_000_000

#: Lower-cases A-Z and makes a space of every ASCII character that is no letter or digit.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


class TermCounter:
    """Counts given terms in texts."""

    def __init__(self, terms: list[bytes]):
        import ahocorasick

        self.n_terms, self.automaton = len(terms), ahocorasick.Automaton()
        for number, term in enumerate(terms):
            self.automaton.add_word(f" {term.decode('latin-1')} ", number)
        self.automaton.make_automaton()

    def count(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All terms in each text; then text, term and count for each of the given terms that a text holds."""
        joined = b" " + b" ".join(texts).translate(TERM_BYTES) + b" "
        starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        solid = np.frombuffer(joined, dtype=np.uint8) != 0x20
        sizes = np.diff(np.searchsorted(np.flatnonzero(solid[1:] & ~solid[:-1]) + 1, starts))
        found = self.automaton.iter(joined.decode("latin-1")) if self.n_terms else ()
        ends, terms = np.fromiter(chain.from_iterable(found), dtype=np.int64).reshape(-1, 2).T
        keys, counts = np.unique((np.searchsorted(starts, ends - 1, side="right") - 1) * max(self.n_terms, 1) + terms, return_counts=True)
        return sizes, *np.divmod(keys, max(self.n_terms, 1)), counts


class BestDocuments:
    """The highest-scoring documents of each item, equal scores by ascending id."""

    def __init__(self, n_items: int, most: int):
        self.most, self.least = most, np.ones(n_items, dtype=np.int64)
        self.held, self.n_held = [np.empty((3, 0), dtype=np.int64)], 0

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in ``scores``, a row for each of ``ids`` and a column for each item."""
        row, item = np.nonzero(scores >= self.least)
        self.held.append(np.stack([item, -scores[row, item], ids[row]]))
        self.n_held += len(row)
        if self.n_held > 4 * self.most * len(self.least):
            self.rows()

    def rows(self) -> np.ndarray:
        """Items, negated scores and ids."""
        all_rows = np.concatenate(self.held, axis=1)
        all_rows = all_rows[:, np.lexsort(all_rows[::-1])]
        rank = np.arange(all_rows.shape[1]) - np.searchsorted(all_rows[0], all_rows[0])
        last = all_rows[:, rank == self.most - 1]
        self.least[last[0]] = -last[1]
        self.held = [all_rows[:, rank < self.most]]
        self.n_held = self.held[0].shape[1]
        return self.held[0]


def item_terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def _corpus_counts(docs: DataFrame, terms: list[bytes]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the documents that hold each of ``terms``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TermCounter(terms)
        totals = np.zeros(len(terms) + 2, dtype=np.int64)
        for batch in slices_by_size(batches, "text"):
            sizes, _, found, _ = counter.count(text_bytes(batch, "text"))
            totals[:-2] += np.bincount(found, minlength=len(terms))
            totals[-2:] += np.count_nonzero(sizes), sizes.sum()
        there = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(totals[there])], names=["number", "n"])

    counts = np.zeros(len(terms) + 2, dtype=np.int64)
    for number, n in docs.select("text").mapInArrow(run, "number long, n long").groupBy("number").agg(F.sum("n")).collect():  # a row for each term
        counts[number] = n
    return int(counts[-2]), int(counts[-1]), counts[:-2]


def _search(docs: DataFrame, items: list[tuple], most: int) -> DataFrame:
    """item (its place in ``items``), doc_id and score of the best documents of each task."""
    held = [Counter(item_terms(text)) for _, text in items]
    terms = sorted(set().union(*held))
    numbers = {term: number for number, term in enumerate(terms)}
    entries = sorted((numbers[term], item, times) for item, found in enumerate(held) for term, times in found.items())
    entry_terms, entry_items, entry_times = np.array(entries, dtype=np.int64).reshape(-1, 3).T
    first = np.searchsorted(entry_terms, np.arange(len(terms) + 1))
    n_docs, n_words, holders = _corpus_counts(docs, terms)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in holders], dtype=np.int64)
    n_items = len(items)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, best = TermCounter(terms), BestDocuments(n_items, most)
        for batch in slices_by_size(batches, "text", 1 << 18):
            sizes, texts, found, counts = counter.count(text_bytes(batch, "text"))
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            length = 100 - 75 + 75 * sizes * n_docs // max(n_words, 1)
            parts = weights[found] * (1_000_000_000 * counts // (1000 * counts + 8 * length[texts]))
            step = max(1, HELD_SCORES // n_items)
            for start in range(0, len(ids), step):
                some = slice(*np.searchsorted(texts, [start, start + step]))
                n_entries = first[found[some] + 1] - first[found[some]]
                # The entries of each found term, one after the other.
                at = np.arange(n_entries.sum()) + np.repeat(first[found[some]] - np.cumsum(n_entries) + n_entries, n_entries)
                scores = np.zeros((min(step, len(ids) - start), n_items), dtype=np.int64)
                np.add.at(scores, (np.repeat(texts[some] - start, n_entries), entry_items[at]), np.repeat(parts[some], n_entries) * entry_times[at])
                best.add(ids[start:start + step], scores)
        item, score, doc_id = best.rows()
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(doc_id), pa.array(-score)], names=["item", "doc_id", "score"])

    return docs.mapInArrow(run, "item long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, most: int = 10, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``most`` highest-scoring documents of each item, with a score above 0.

    Returns ``item_col``, rank (from 1), ``id_col`` (an integer) and score.
    Terms are runs of letters, digits and non-ASCII characters, of which only
    A-Z are lower-cased. Equal scores rank by ascending id, documents without
    one last. Null texts have no terms; an item without any has no rows. Items
    and documents that are repeated are ranked each on its own.
    """
    spark = docs.sparkSession
    last = 2**63 - 1
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(last)).alias("doc_id"), F.col(text_col).alias("text"))
    queries = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"))
    n_blocks = 1 + (queries.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEM_CHARS
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    found = []
    for number in range(n_blocks):
        some = [tuple(row) for row in queries.filter(block == number).collect()]  # some ITEM_CHARS characters
        names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(some)], f"item long, item_id {items.schema[item_col].dataType.simpleString()}")
        if some:
            best = _search(texts, some, most)
            rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
            found.append(best.withColumn("rank", rank).filter(F.col("rank") <= most).join(F.broadcast(names), "item"))
    if not found:
        found = [_search(texts.limit(0), [(None, "")], most).withColumn("rank", F.lit(1)).join(queries.select("item_id"), F.lit(False))]
    return reduce(DataFrame.unionByName, found).select(F.col("item_id").alias(item_col), F.col("rank").cast("int").alias("rank"),
                                                       F.nullif("doc_id", F.lit(last)).alias(id_col), "score")
