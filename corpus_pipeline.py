"""From raw documents to packed training sequences, in stages that each read what the one before kept.

Documents that fail quality rules go, then lines that many documents share,
then all but one of each group of near-duplicates; sources are mixed to target
sizes and the mix is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm import host_quality, line_dedup, mixing, packing, simhash
from carelens.llm.shared import read_documents, shared_folder


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return host_quality.keep_good_documents(docs)


def shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    runs = line_dedup.LineRuns(spark, shared_folder(spark, "line-runs"))
    line_dedup.add_in_batches(runs, docs)
    return runs.strip(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.keep_one_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.take_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(docs)


STAGES = [("quality rules", quality), ("line dedup", shared_lines), ("near-duplicates", near_copies), ("source mix", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``sf_dir``; each stage's result is written beside the checkpoints."""
    docs, folder = read_documents(spark, sf_dir), shared_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
