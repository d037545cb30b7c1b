"""Quality rules judged per document and per host.

Each document is counted against a few rules. Failures are added up by host,
each host's failure rate is shrunk towards the rate of all hosts by a beta
prior fitted to the hosts themselves, and hosts that mostly fail lose all
their documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.llm.shared import broadcast_if_small, slices_by_size, text_bytes
from carelens.session import materialize

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rules:
    """Limits of the document rules, and the shrunk failure rate above which a host is rejected."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.5
    max_dup_line_share: float = 0.5
    min_word_chars: float = 2.0
    max_word_chars: float = 15.0
    max_host_failure_rate: float = 0.5

    def base_failed(self, n_words, n_repeat_words):
        """Too short or mostly repeated; works on columns and on NumPy arrays."""
        return (n_words < self.min_words) | (100 * n_repeat_words > self.max_repeat_percent * n_words)

    def failed(self, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words):
        """Any rule; works on columns and on NumPy arrays."""
        return (self.base_failed(n_words, n_repeat_words)
                | (n_symbols > self.max_symbols_per_word * n_words)
                | (n_dup_lines > self.max_dup_line_share * n_lines)
                | (word_chars < self.min_word_chars * n_words) | (word_chars > self.max_word_chars * n_words))


def _dense(keys: np.ndarray) -> np.ndarray:
    """Equal keys get equal numbers, from 0 without gaps."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    out = np.empty(len(keys), dtype=np.int64)
    out[order] = np.concatenate([[0], np.cumsum(ranked[1:] != ranked[:-1])])
    return out


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words which the text holds twice or more."""
    windows = len(words) - 2
    if windows < 2:
        return 0
    number: defaultdict = defaultdict()
    number.default_factory = number.__len__
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    keys = ids[:windows]
    for shift in (1, 2):
        keys = _dense(keys * len(number) + ids[shift:windows + shift])
    repeated = np.bincount(keys)[keys] > 1
    covered = np.zeros(len(words), dtype=bool)
    for shift in (0, 1, 2):
        covered[shift:windows + shift] |= repeated
    return int(covered.sum())


def text_counts(text: bytes) -> tuple[int, ...]:
    """COUNTS of one UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(b"".join(words).decode()), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated_words(words))


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices_by_size(batches, "text"):
        counts = np.array([text_counts(t) for t in text_bytes(batch, "text")], dtype=np.int64).reshape(-1, len(COUNTS))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("host"), *(pa.array(c) for c in counts.T)], names=["doc_id", "host", *COUNTS])


def document_counts(docs: DataFrame, id_col: str = "doc_id", host_col: str = "source", text_col: str = "text") -> DataFrame:
    """doc_id, host and COUNTS of every whole text."""
    types = {c: docs.schema[c].dataType.simpleString() for c in (id_col, host_col)}
    schema = f"doc_id {types[id_col]}, host {types[host_col]}, " + ", ".join(f"{c} long" for c in COUNTS)
    return docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"), F.col(text_col).alias("text")).mapInArrow(_count, schema)


def rejected_hosts(counts: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Hosts whose shrunk failure rate is above the limit, from materialized :func:`document_counts`.

    The beta prior has the mean of all documents and a strength from the
    spread of the hosts' rates (method of moments for unequal host sizes).
    Documents without a host form one host.
    """
    hosts = materialize(counts.groupBy("host").agg(
        F.count("*").alias("n"), F.count(F.when(_failed(rules), 1)).alias("failures")))
    total = hosts.agg(F.count("*").alias("hosts"), F.sum("n").alias("n"), F.sum("failures").alias("failures"),
                      F.sum(F.col("n").cast("double") * F.col("n")).alias("squares"),
                      F.sum(F.col("failures").cast("double") * F.col("failures") / F.col("n")).alias("spread")).first()
    n, mean = total.n or 1, (total.failures or 0) / (total.n or 1)
    noise, freedom = mean * (1 - mean), total.hosts - 1
    between = (total.spread or 0.0) - n * mean * mean - noise * freedom
    room = noise * (n - (total.squares or 0.0) / n - freedom)
    alike = min(max(between / room, 1 / n), 1.0) if room > 0 else 1 / n  # correlation of documents of one host
    strength = (1 - alike) / alike
    rate = (F.col("failures") + F.lit(mean * strength)) / (F.col("n") + F.lit(strength))
    return hosts.filter(rate > rules.max_host_failure_rate).select("host")


def _failed(rules: Rules) -> Column:
    return rules.failed(*(F.col(c) for c in COUNTS))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", host_col: str = "source", text_col: str = "text",
                    rules: Rules = Rules()) -> DataFrame:
    """One row per document: doc_id, host, COUNTS, base_failed, failed (any rule) and kept.

    A document is kept if it fails no rule and its host isn't rejected. A null
    or empty text has no words and fails. Repeated rows are judged alike.
    """
    counts = materialize(document_counts(docs, id_col, host_col, text_col))
    hosts = materialize(rejected_hosts(counts, rules)).select(F.col("host").alias("bad_host"), F.lit(True).alias("bad"))
    return (counts.join(broadcast_if_small(hosts), F.col("host").eqNullSafe(F.col("bad_host")), "left")
            .withColumns({"base_failed": rules.base_failed(F.col("n_words"), F.col("n_repeat_words")), "failed": _failed(rules)})
            .withColumn("kept", ~F.col("failed") & F.col("bad").isNull()).drop("bad_host", "bad"))


def keep_good_documents(docs: DataFrame, id_col: str = "doc_id", host_col: str = "source", text_col: str = "text",
                        rules: Rules = Rules()) -> DataFrame:
    """The documents that :func:`judge_documents` keeps, with all their columns.

    Texts aren't shuffled: they are counted again as they pass.
    """
    counts = materialize(document_counts(docs, id_col, host_col, text_col))
    hosts = broadcast_if_small(materialize(rejected_hosts(counts, rules)).select(F.col("host").alias("bad_host")))

    def good(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_by_size(batches, text_col):
            columns = np.array([text_counts(t) for t in text_bytes(batch, text_col)], dtype=np.int64).reshape(-1, len(COUNTS)).T
            yield batch.filter(pa.array(~rules.failed(*columns)))

    passed = docs.mapInArrow(good, docs.schema)
    return passed.join(hosts, passed[host_col].eqNullSafe(hosts["bad_host"]), "left_anti")
