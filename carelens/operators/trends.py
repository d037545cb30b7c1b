"""Distributions and trends: the data behind the claim charts.

Each function returns the table a chart draws. They take claims at any
grain; feed them claim-grain tables so multi-line claims count once.
"""

from __future__ import annotations

import math
import sys
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.operators import measures
from carelens.session import materialize, ship_with_tasks
from carelens.operators.collapse import INPATIENT_CLAIMS_SQL
from carelens.operators.union import INSTITUTIONAL_CLAIMS_SQL

ship_with_tasks(sys.modules[__name__])

HISTOGRAM_BINS = 40
DENSITY_POINTS = 200


def _require(df: DataFrame, *columns: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing column(s) {missing}")


def denial_frequency(claims: DataFrame, limit: int = 5) -> DataFrame:
    """Most frequent denial codes among claims with a code."""
    _require(claims, "clm_mdcr_non_pmt_rsn_cd")
    return (
        claims.filter(F.col("clm_mdcr_non_pmt_rsn_cd").isNotNull())
        .groupBy(F.col("clm_mdcr_non_pmt_rsn_cd").alias("denial_code"))
        .agg(F.count(F.lit(1)).alias("claim_count"))
        .orderBy(F.desc("claim_count"), F.asc("denial_code"))
        .limit(limit)
    )


def provider_payment_volume(claims: DataFrame, limit: int = 10) -> DataFrame:
    """Providers by total payment, a NULL payment counting as 0, unrounded."""
    _require(claims, "prvdr_num", "clm_pmt_amt")
    zero = F.lit(0).cast("decimal(18,2)")
    return (
        claims.filter(F.col("prvdr_num").isNotNull())
        .groupBy(F.col("prvdr_num").alias("provider_id"))
        .agg(F.sum(F.coalesce("clm_pmt_amt", zero)).alias("_total"))
        .orderBy(F.desc("_total"), F.asc("provider_id"))
        .limit(limit)
        .select("provider_id", F.col("_total").cast("double").alias("total_payment"))
    )


def _positive_payments(claims: DataFrame) -> DataFrame:
    """Positive payments as one double column, materialized: the range and the bins both read it."""
    return materialize(claims.filter(F.col("clm_pmt_amt") > 0).select(
        F.col("clm_pmt_amt").cast("double").alias("x")))


def _range(values: DataFrame):
    """Count, bounds and sample deviation of the values: one row read by the driver."""
    row = values.agg(F.count("x").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"),
                     F.stddev_samp("x").alias("sd")).first()
    lo, hi = row["lo"], row["hi"]
    if row["n"] and lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return row["n"], lo, hi, row["sd"]


def payment_histogram(claims: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins over positive payments; every bin present, the last one closed."""
    _require(claims, "clm_pmt_amt")
    spark = claims.sparkSession
    values = _positive_payments(claims)
    n, lo, hi, _ = _range(values)
    schema = "bin int, bin_start double, bin_end double, claim_count bigint"
    if not n:
        return spark.createDataFrame([], schema)
    w = (hi - lo) / bins
    counts = values.groupBy(
        F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(w)) + 1, F.lit(bins)).cast("int").alias("bin")
    ).agg(F.count(F.lit(1)).alias("_n"))
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return spine.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("bin_start"),
        (F.lit(lo) + F.col("bin") * F.lit(w)).alias("bin_end"),
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("claim_count"),
    )


def _kernel_sums(grid: np.ndarray, h: float):
    """Per-partition Gaussian kernel sums at every grid point (Arrow batches in, one row per point out)."""
    def run(batches):
        totals = np.zeros(len(grid))
        for pdf in batches:
            x = pdf["x"].to_numpy(dtype="float64")
            for start in range(0, len(x), 4096):
                chunk = x[start:start + 4096]
                z = (grid[:, None] - chunk[None, :]) / h
                totals += np.exp(-0.5 * z * z).sum(axis=1)
        yield pd.DataFrame({"point_index": np.arange(len(grid), dtype="int32"), "k": totals})
    return run


def payment_density(claims: DataFrame, points: int = DENSITY_POINTS,
                    bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Gaussian kernel density of positive payments, scaled to histogram counts.

    Bandwidth is the sample deviation times n^(-1/5). Every partition adds
    up its kernel contributions at the fixed grid of points with NumPy, and
    a grouped sum combines the partial sums, so the work is spread over the
    cluster and no task holds more than one batch of values.
    """
    _require(claims, "clm_pmt_amt")
    spark = claims.sparkSession
    values = _positive_payments(claims)
    n, lo, hi, sd = _range(values)
    schema = "point_index int, x double, density double"
    if not n or n < 2 or not sd:
        return spark.createDataFrame([], schema)
    h = sd * n ** (-1 / 5)
    w = (hi - lo) / bins
    grid = np.array([lo + j * (hi - lo) / (points - 1) for j in range(points)])
    partial = values.mapInPandas(_kernel_sums(grid, h), "point_index int, k double")
    scale = n * w / (n * h * math.sqrt(2 * math.pi))
    sums = partial.groupBy("point_index").agg(F.sum("k").alias("k"))
    spine = spark.createDataFrame(
        pd.DataFrame({"point_index": np.arange(points, dtype="int32"), "x": grid}))
    return spine.join(sums, "point_index").select(
        "point_index", "x", (F.col("k") * F.lit(scale)).alias("density"))


def generate_chart_tables(claims: DataFrame) -> DataFrame:
    """The data of the four claim charts in one long table: chart, label, value.

    A chart whose input column is missing is skipped, so the same call
    works on any extract.
    """
    parts = []
    cols = set(claims.columns)
    if "clm_mdcr_non_pmt_rsn_cd" in cols:
        parts.append(denial_frequency(claims).select(
            F.lit("denial_breakdown").alias("chart"), F.col("denial_code").alias("label"),
            F.col("claim_count").cast("double").alias("value")))
    if {"prvdr_num", "clm_pmt_amt"} <= cols:
        parts.append(provider_payment_volume(claims).select(
            F.lit("top_providers").alias("chart"), F.col("provider_id").alias("label"),
            F.col("total_payment").alias("value")))
    if "clm_pmt_amt" in cols:
        parts.append(payment_histogram(claims).select(
            F.lit("payment_distribution").alias("chart"),
            F.format_string("%.2f-%.2f", "bin_start", "bin_end").alias("label"),
            F.col("claim_count").cast("double").alias("value")))
    if "clm_from_dt" in cols:
        parts.append(measures.monthly_claim_volume(claims).select(
            F.lit("monthly_trend").alias("chart"), F.date_format("month", "yyyy-MM").alias("label"),
            F.col("claim_count").cast("double").alias("value")))
    if not parts:
        return claims.sparkSession.createDataFrame([], "chart string, label string, value double")
    return reduce(lambda a, b: a.unionByName(b), parts)


# SQL statements of the chart tables over the raw tables, used to check them.
DENIAL_FREQUENCY_SQL = f"""
SELECT clm_mdcr_non_pmt_rsn_cd AS denial_code, CAST(count(*) AS BIGINT) AS claim_count
FROM ({INSTITUTIONAL_CLAIMS_SQL}) WHERE clm_mdcr_non_pmt_rsn_cd IS NOT NULL
GROUP BY 1 ORDER BY claim_count DESC, denial_code LIMIT 5
"""

PROVIDER_PAYMENT_VOLUME_SQL = f"""
SELECT prvdr_num AS provider_id, CAST(sum(coalesce(clm_pmt_amt, 0)) AS DOUBLE) AS total_payment
FROM ({INSTITUTIONAL_CLAIMS_SQL}) WHERE prvdr_num IS NOT NULL
GROUP BY 1 ORDER BY sum(coalesce(clm_pmt_amt, 0)) DESC, provider_id LIMIT 10
"""

_VALUES = f"""v AS (SELECT CAST(clm_pmt_amt AS DOUBLE) AS x FROM ({INPATIENT_CLAIMS_SQL}) WHERE clm_pmt_amt > 0),
r AS (SELECT count(*) AS n, stddev_samp(x) AS sd,
             CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v)"""

PAYMENT_HISTOGRAM_SQL = f"""
WITH {_VALUES},
b AS (SELECT CAST(least(floor((x - lo) / ((hi - lo) / 40)) + 1, 40) AS INTEGER) AS bin, count(*) AS c
      FROM v, r GROUP BY 1),
s AS (SELECT CAST(unnest(range(1, 41)) AS INTEGER) AS bin FROM r WHERE n > 0)
SELECT s.bin, lo + (s.bin - 1) * ((hi - lo) / 40) AS bin_start, lo + s.bin * ((hi - lo) / 40) AS bin_end,
       CAST(coalesce(c, 0) AS BIGINT) AS claim_count
FROM s CROSS JOIN r LEFT JOIN b ON s.bin = b.bin
"""

PAYMENT_DENSITY_SQL = f"""
WITH {_VALUES},
g AS (SELECT CAST(j AS INTEGER) AS point_index, lo + j * (hi - lo) / 199 AS x,
             sd * pow(n, -0.2) AS h, n, (hi - lo) / 40 AS w
      FROM r, (SELECT unnest(range(0, 200)) AS j) WHERE n >= 2)
SELECT point_index, g.x,
       n * w * (1.0 / (n * h * sqrt(2 * pi()))) * sum(exp(-0.5 * ((g.x - v.x) / h) * ((g.x - v.x) / h))) AS density
FROM g CROSS JOIN v GROUP BY point_index, g.x, n, w, h
"""
