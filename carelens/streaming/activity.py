"""Active beneficiaries from stored monthly sketches.

Every delivery of claims leaves one sketch of its beneficiaries for each month
in which its claims start. Sketches of a month merge into one, also if they
share beneficiaries, and those of any months merge into a distinct count of all
of them. A new month therefore reads its own claims and a few kilobytes for
each month before it, never the older claims.

With ``SKETCH_BITS`` of 14 the standard error of a count is 0.8 percent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.streaming import batch_folders

SKETCH_BITS = 14


def add_claims(claims: DataFrame, table_dir: str, batch_id: int, bits: int = SKETCH_BITS) -> None:
    """Store the monthly sketches of a delivery; a batch that is there already is left as it is."""
    known = claims.filter(F.col("bene_id").isNotNull() & F.col("clm_from_dt").isNotNull())
    sketches = known.groupBy(F.trunc("clm_from_dt", "month").alias("month")).agg(F.hll_sketch_agg("bene_id", bits).alias("sketch"))
    batch_folders.write_batch(sketches, table_dir, batch_id)


def active_beneficiaries(spark: SparkSession, table_dir: str, months: int = 12) -> DataFrame:
    """Estimated beneficiaries with a claim in each month or the ``months - 1`` before it.

    There is a row for every month from the first to the last one with claims.
    """
    stored = batch_folders.read_batches(spark, table_dir)
    if stored is None:
        return spark.createDataFrame([], "month date, active_beneficiaries long")
    last = F.max("month").over(Window.partitionBy())  # a row for each month and batch
    counted_in = F.sequence("month", F.least(F.add_months("month", months - 1), "last"), F.expr("interval 1 month"))
    merged = (stored.select("month", "sketch").withColumn("last", last).select(F.explode(counted_in).alias("month"), "sketch")
              .groupBy("month").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_beneficiaries")))
    span = merged.agg(F.min("month").alias("low"), F.max("month").alias("high")).filter("low is not null")
    every = span.select(F.explode(F.sequence("low", "high", F.expr("interval 1 month"))).alias("month"))
    return every.join(merged, "month", "left").select("month", F.coalesce("active_beneficiaries", F.lit(0)).cast("long").alias("active_beneficiaries"))
