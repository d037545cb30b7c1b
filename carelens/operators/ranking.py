"""Distributed ranking without a single-partition window.

``rank() OVER (ORDER BY v DESC)`` with no partition moves every row into one
task. Here the rank of a value is 1 + the number of rows with a strictly
larger value, computed in three distributed steps:

1. fold rows into distinct values with their multiplicities (a partially
   aggregated group-by, so a value shared by most rows is one row per task);
2. cut the distinct values into ranges at approximate quantiles, so each
   range is a balanced window partition, and add up the rows above each
   range (a table with one row per range, bounded by ``ranges``);
3. rank inside each range and join the ranks back on the value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.session import materialize


def competition_rank_desc(df: DataFrame, value_col: str, rank_col: str = "rank",
                          ranges: int = 64) -> DataFrame:
    """Add ``rank_col``: 1 + number of rows of ``df`` with a larger ``value_col``.

    Ties share a rank and leave gaps. ``value_col`` must be non-null and of
    an exact type (decimal or integer), because ranks are joined back on it.
    The range cut points are a bounded list of ``ranges - 1`` values read
    by the driver. ``df`` is materialized first (checkpoint folder, else
    cache), because the cut points, the ranges and the final join read it.
    """
    df = materialize(df)
    values = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_rows"))
    probs = [i / ranges for i in range(1, ranges)]
    cuts = values.agg(
        F.percentile_approx(F.col(value_col).cast("double"), probs, 10000).alias("c")
    ).first()["c"] or []
    cut_points = sorted(set(float(c) for c in cuts if c is not None))
    as_double = F.col(value_col).cast("double")
    # range index grows with the value: the number of cut points below it
    range_id = F.lit(0)
    for point in cut_points:
        range_id = range_id + F.when(as_double > F.lit(point), 1).otherwise(0)
    values = values.withColumn("_range", range_id)

    per_range = values.groupBy("_range").agg(F.sum("_rows").alias("_range_rows"))
    above_range = per_range.select(
        "_range",
        F.coalesce(
            F.sum("_range_rows").over(
                Window.orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_above_range"),
    )
    within = Window.partitionBy("_range").orderBy(F.desc(value_col)).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked_values = values.join(F.broadcast(above_range), "_range").select(
        value_col,
        (F.lit(1) + F.col("_above_range")
         + F.coalesce(F.sum("_rows").over(within), F.lit(0))).cast("int").alias(rank_col),
    )
    return df.join(ranked_values, value_col)
