"""Dropping lines that many documents share, with levelled sorted runs of line hashes.

Each batch of documents adds one run: a Parquet folder of its line hashes,
sorted, with the number of documents and the largest id that hold the line.
A merge anti-join with the earlier runs tells new lines from those that are
known; the run adds the first as entries and the others as changes of counts.
When a level has ``fanout`` runs they are merged into one run of the next
level, so a store of many batches stays a few runs.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.shared import broadcast_if_small, slices_by_size, text_bytes, text_mark, unused_name
from carelens.session import materialize
from carelens.streaming import fs


#: A line that so many documents hold is looked up by broadcast, so that they don't meet in one task.
COMMON_DOCS = 1000


def line_hash(line: bytes, min_chars: int) -> bytes | None:
    """Hash of a line without white space at its ends and with A-Z in lower case; none below ``min_chars``."""
    key = line.strip().lower()
    if len(key) < min_chars or (not key.isascii() and len(key.decode()) < min_chars):
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


def line_hashes(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """doc_id, mark and line of every distinct hashed line of a document."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_by_size(batches, "text"):
            rows, lines = [], []
            for i, text in enumerate(text_bytes(batch, "text")):
                found = {line_hash(line, min_chars) for line in text.split(b"\n")} - {None}
                rows += [i] * len(found)
                lines += found
            took = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(took), batch.column("mark").take(took), pa.array(lines, pa.binary())],
                                             names=["doc_id", "mark", "line"])

    return docs.select(F.col(id_col).alias("doc_id"), text_mark(text_col).alias("mark"), F.col(text_col).alias("text")).mapInArrow(
        run, f"doc_id {docs.schema[id_col].dataType.simpleString()}, mark long, line binary")


def _merged(lines: DataFrame) -> DataFrame:
    return lines.groupBy("line").agg(F.sum("n_docs").alias("n_docs"), F.max("last_id").alias("last_id"), F.max("is_new").alias("is_new"))


class LineRuns:
    """The store of line hashes in ``folder``, any path that Spark can write.

    The newest file in ``folder``/commits lists the live runs and the batches
    they hold. A batch counts from the moment its commit is written; one that
    was cut off leaves only an unused run, and adding a batch twice changes
    nothing. Merged runs are left in place for readers that still use them.
    """

    def __init__(self, spark: SparkSession, folder: str, min_chars: int = 40, fanout: int = 4):
        self.spark, self.folder, self.min_chars, self.fanout = spark, folder.rstrip("/"), min_chars, fanout

    def _commits(self) -> list[str]:
        return [name for name in fs.list_written(self.spark, f"{self.folder}/commits") if name.isdigit()]

    def state(self) -> dict:
        """``batches``: ids of the batches; ``runs``: [level, name] of the live runs."""
        commits = self._commits()
        return json.loads(fs.read_text(self.spark, f"{self.folder}/commits/{commits[-1]}")) if commits else {"batches": [], "runs": []}

    def _write(self, lines: DataFrame) -> str:
        name = uuid.uuid4().hex
        lines.sortWithinPartitions("line").write.parquet(f"{self.folder}/runs/{name}")
        return name

    def _read(self, names: list[str]) -> DataFrame:
        return self.spark.read.parquet(*(f"{self.folder}/runs/{name}" for name in names))

    def add(self, batch_id: str, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        """Add the lines of a batch of new documents as a run, then merge full levels."""
        number, state = len(self._commits()), self.state()
        if batch_id in state["batches"]:
            return
        lines = line_hashes(docs, id_col, text_col, self.min_chars).groupBy("line").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_id"))
        runs = [*state["runs"], [0, self._write(self._told_apart(lines, [name for _, name in state["runs"]]))]]
        level = 0
        while len(full := [name for at, name in runs if at == level]) >= self.fanout:
            runs = [run for run in runs if run[0] != level] + [[level + 1, self._write(_merged(self._read(full)))]]
            level += 1
        fs.write_text(self.spark, f"{self.folder}/commits/{number:09d}", json.dumps({"batches": [*state["batches"], batch_id], "runs": runs}))

    def _told_apart(self, lines: DataFrame, names: list[str]) -> DataFrame:
        """``lines`` with is_new: whether no run has an entry for the line yet."""
        if not names:
            return lines.withColumn("is_new", F.lit(True))
        known = self._read(names).filter("is_new").select(F.col("line").alias("known"))  # one entry for each line
        return lines.join(known.hint("merge"), lines["line"] == known["known"], "left").withColumn("is_new", F.col("known").isNull()).drop("known")

    def n_lines(self) -> int:
        """Distinct lines of all batches, counted without merging the runs."""
        names = [name for _, name in self.state()["runs"]]
        return self._read(names).filter("is_new").count() if names else 0

    def repeated(self, min_docs: int) -> DataFrame:
        """Lines that at least ``min_docs`` documents of all batches hold: line, n_docs, last_id."""
        names = [name for _, name in self.state()["runs"]]
        return _merged(self._read(names)).filter(F.col("n_docs") >= min_docs).drop("is_new")

    def strip(self, docs: DataFrame, min_docs: int = 5, id_col: str = "doc_id", text_col: str = "text",
              counts: tuple[str, str] | None = None) -> DataFrame:
        """``docs`` without the lines that :meth:`repeated` lists, except in the document with the largest id.

        The documents' line hashes are merge-joined with the runs, very common
        lines apart from the others; those that find no partner stay, in order. All columns are returned; ``counts``
        names two more, for the lines before and the lines dropped. A null
        text becomes an empty one. Rows that repeat an id count as documents
        of their own and share its fate; a null id is never the largest
        unless no other holds the line.
        """
        lines, repeated = materialize(line_hashes(docs, id_col, text_col, self.min_chars)), materialize(self.repeated(min_docs))
        common = broadcast_if_small(repeated.filter(F.col("n_docs") >= COMMON_DOCS))
        others = lines.join(common, "line", "left_anti").join(repeated.filter(F.col("n_docs") < COMMON_DOCS).hint("merge"), "line")
        dropped = materialize(
            lines.join(common, "line").unionByName(others).filter(~F.col("doc_id").eqNullSafe(F.col("last_id")))
            .groupBy(F.col("doc_id").alias("dropped_id"), F.col("mark").alias("dropped_mark")).agg(F.collect_set("line").alias("dropped")))
        dropped = broadcast_if_small(dropped, weight=F.size("dropped"))
        extra, min_chars = unused_name(docs, "dropped"), self.min_chars
        same = docs[id_col].eqNullSafe(dropped["dropped_id"]) & (text_mark(text_col) == dropped["dropped_mark"])
        marked = docs.join(dropped, same, "left").select(*(docs[c] for c in docs.columns), dropped["dropped"].alias(extra))

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices_by_size(batches, text_col):
                texts, before, gone = [], [], []
                for text, out in zip(text_bytes(batch, text_col), batch.column(extra).to_pylist()):
                    every = text.split(b"\n")
                    out = set(out or ())
                    stay = [line for line in every if line_hash(line, min_chars) not in out] if out else every
                    texts.append(b"\n".join(stay))
                    before.append(len(every))
                    gone.append(len(every) - len(stay))
                at = batch.schema.get_field_index(text_col)
                arrays = [pa.array(texts, pa.binary()).cast(pa.string()) if i == at else batch.column(i)
                          for i in range(batch.num_columns) if i != batch.schema.get_field_index(extra)]
                names = [name for name in batch.schema.names if name != extra]
                if counts:
                    arrays, names = [*arrays, pa.array(before, pa.int64()), pa.array(gone, pa.int64())], [*names, *counts]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

        schema = reduce(lambda s, name: s.add(name, "long"), counts or (), type(docs.schema)(list(docs.schema.fields)))
        return marked.mapInArrow(run, schema)


def add_in_batches(runs: LineRuns, docs: DataFrame, batches: int = 4, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Add a whole table as ``batches`` batches of equal ranges of its integer ids; rows without an id join the first."""
    low, high = docs.agg(F.min(id_col), F.max(id_col)).first()
    step = ((high or 0) - (low or 0)) // batches + 1
    for i in range(batches):
        start = (low or 0) + i * step
        part = (F.col(id_col) >= start) & (F.col(id_col) < start + step)
        runs.add(f"ids from {start}", docs.filter(part | F.col(id_col).isNull() if i == 0 else part), id_col, text_col)
