"""Token totals by source, language and tokenizer version, kept up to date by signed changes."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.shared import slices_by_size, text_bytes
from carelens.llm.tokens import WordTokens, read_tokenizer
from carelens.streaming import fs

KEY = ("source", "lang", "tokenizer")


def count_tokens(docs: DataFrame, version: str, tokenizer_path: str | None = None, text_col: str = "text",
                 source_col: str = "source", lang_col: str = "lang") -> DataFrame:
    """source, lang, tokenizer (``version``) and n_tokens of each document; none for a null or empty text."""
    tokenizer = read_tokenizer(docs.sparkSession, tokenizer_path)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokens(tokenizer)
        for batch in slices_by_size(batches, "text"):
            counts = pa.array([len(ids) // 4 for ids in words.encode(text_bytes(batch, "text"))], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("source"), batch.column("lang"), counts], names=["source", "lang", "n_tokens"])

    types = {c: docs.schema[c].dataType.simpleString() for c in (source_col, lang_col)}
    counted = docs.select(F.col(source_col).alias("source"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).mapInArrow(
        run, f"source {types[source_col]}, lang {types[lang_col]}, n_tokens long")
    return counted.select("source", "lang", F.lit(version).alias("tokenizer"), "n_tokens")


class TokenRollup:
    """Totals in ``folder``, any path that Spark can write, as the sum of the changes of all committed batches.

    A batch's changes are summed and written first; a small commit file that
    names them then makes them count. It can be written once for a batch id,
    so a repeated or retried batch never counts twice.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def commit(self, batch_id: str, inserted: DataFrame | None = None, deleted: DataFrame | None = None) -> bool:
        """Add the rows of ``inserted`` and take off those of ``deleted``, both as of :func:`count_tokens`.

        A revised document is deleted with its old count and inserted with its
        new one. Returns false if the batch was committed before.
        """
        commit = f"{self.folder}/commits/{hashlib.sha256(batch_id.encode()).hexdigest()}"
        if fs.has_text(self.spark, commit):
            return False
        signed = [df.select(*KEY, (F.col("n_tokens") * sign).alias("n_tokens"), F.lit(sign).cast("long").alias("n_docs"))
                  for df, sign in ((inserted, 1), (deleted, -1)) if df is not None]
        if not signed:
            raise ValueError("a batch needs inserted or deleted rows")
        name = uuid.uuid4().hex
        _summed(signed[0] if len(signed) == 1 else signed[0].unionByName(signed[1])).write.parquet(f"{self.folder}/changes/{name}")
        fs.write_text(self.spark, commit, name)
        return True

    def totals(self) -> DataFrame:
        """source, lang, tokenizer, n_docs and n_tokens, without groups whose documents are all gone."""
        names = [fs.read_text(self.spark, f"{self.folder}/commits/{c}") for c in fs.list_written(self.spark, f"{self.folder}/commits")]
        if not names:
            return self.spark.createDataFrame([], "source string, lang string, tokenizer string, n_docs long, n_tokens long")
        return _summed(self.spark.read.parquet(*(f"{self.folder}/changes/{n}" for n in names))).filter("n_docs <> 0 or n_tokens <> 0")


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
