"""Executive KPIs: headline payments, revenue at risk and its fallbacks.

Revenue at risk comes from the first available source: denied inpatient
claims; else a supplied table of flagged claims; else unusually complex
claims. The choice is made inside one Spark plan from one-row aggregates,
so no data-dependent branching happens on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.operators.collapse import HHA_CLAIMS_SQL, INPATIENT_CLAIMS_SQL
from carelens.operators.union import INSTITUTIONAL_CLAIMS_SQL


def _zero():
    return F.lit(0).cast("decimal(28,2)")


def institutional_totals(institutional: DataFrame) -> DataFrame:
    """Sum of payments (named "billed" on the dashboard) and number of claims."""
    return institutional.agg(
        F.coalesce(F.sum("clm_pmt_amt"), _zero()).cast("double").alias("total_billed"),
        F.count(F.lit(1)).alias("total_claims"),
    )


def _exposure(rows: DataFrame) -> DataFrame:
    return rows.agg(
        F.coalesce(F.sum("clm_pmt_amt"), _zero()).cast("double").alias("revenue_at_risk"),
        F.count(F.lit(1)).alias("risk_claim_count"),
    )


def denial_exposure(inpatient: DataFrame) -> DataFrame:
    """Payments and count of denied inpatient claims."""
    return _exposure(inpatient.filter(F.col("clm_mdcr_non_pmt_rsn_cd").isNotNull()))


def flagged_exposure(flagged: DataFrame) -> DataFrame:
    """Payments and count of a flagged-claims table."""
    return _exposure(flagged)


def complexity_exposure(inpatient: DataFrame, hha: DataFrame, factor: float = 5.0) -> DataFrame:
    """Payments and count of pooled inpatient and HHA claims above ``factor`` x the pooled mean lines.

    Claims are added up by line count first. The mean and the exposure both
    come from that small table, so the claims are read once.
    """
    pool = inpatient.select("clm_pmt_amt", "line_item_count").unionByName(
        hha.select("clm_pmt_amt", "line_item_count"))
    by_lines = pool.groupBy("line_item_count").agg(F.sum("clm_pmt_amt").alias("_paid"), F.count(F.lit(1)).alias("_n"))
    everything = Window.partitionBy()
    mean = F.sum(F.col("line_item_count") * F.col("_n")).over(everything) / F.sum("_n").over(everything)
    return by_lines.withColumn("_mean", mean).filter(F.col("line_item_count") > F.col("_mean") * F.lit(factor)).agg(
        F.coalesce(F.sum("_paid"), _zero()).cast("double").alias("revenue_at_risk"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("risk_claim_count"),
    )


def executive_kpis(institutional: DataFrame, inpatient: DataFrame, hha: DataFrame,
                   flagged: DataFrame | None = None) -> DataFrame:
    """Headline row: billed, collected, revenue at risk, its count, rate and source.

    The three one-row aggregates (totals, denial exposure, the fallback) are
    stacked as tagged rows and folded into one row by a single aggregate;
    the choice of risk source is an expression on that row.
    """
    fallback_name = "flagged" if flagged is not None else "complexity"
    fallback = flagged_exposure(flagged) if flagged is not None else complexity_exposure(inpatient, hha)
    parts = [
        institutional_totals(institutional).select(
            F.lit("billed").alias("_part"), F.col("total_billed").alias("_amt"),
            F.col("total_claims").alias("_cnt")),
        denial_exposure(inpatient).select(
            F.lit("denials").alias("_part"), F.col("revenue_at_risk").alias("_amt"),
            F.col("risk_claim_count").alias("_cnt")),
        fallback.select(
            F.lit("fallback").alias("_part"), F.col("revenue_at_risk").alias("_amt"),
            F.col("risk_claim_count").alias("_cnt")),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b), parts)

    def pick(part: str, col: str):
        return F.max(F.when(F.col("_part") == part, F.col(col)))

    row = stacked.agg(
        pick("billed", "_amt").alias("total_billed"),
        pick("denials", "_amt").alias("d_amt"),
        pick("denials", "_cnt").alias("d_cnt"),
        pick("fallback", "_amt").alias("f_amt"),
        pick("fallback", "_cnt").alias("f_cnt"),
    )
    use_denials = F.col("d_amt") != 0
    risk = F.when(use_denials, F.col("d_amt")).otherwise(F.col("f_amt"))
    billed = F.col("total_billed")
    return row.select(
        billed.alias("total_billed"),
        F.greatest(billed - risk, F.lit(0.0)).alias("total_revenue_collected"),
        risk.alias("revenue_at_risk"),
        F.when(use_denials, F.col("d_cnt")).otherwise(F.col("f_cnt")).alias("risk_claim_count"),
        F.when(billed != 0, F.lit(100.0) * risk / billed).otherwise(F.lit(0.0)).alias("denial_rate"),
        F.when(use_denials, F.lit("denials")).otherwise(F.lit(fallback_name)).alias("risk_source"),
    )


# SQL statements of the KPIs over the raw tables, used to check them.
INSTITUTIONAL_TOTALS_SQL = f"""
SELECT CAST(coalesce(sum(clm_pmt_amt), 0) AS DOUBLE) AS total_billed, CAST(count(*) AS BIGINT) AS total_claims
FROM ({INSTITUTIONAL_CLAIMS_SQL})
"""

DENIAL_EXPOSURE_SQL = f"""
SELECT CAST(coalesce(sum(clm_pmt_amt), 0) AS DOUBLE) AS revenue_at_risk, CAST(count(*) AS BIGINT) AS risk_claim_count
FROM ({INPATIENT_CLAIMS_SQL}) WHERE clm_mdcr_non_pmt_rsn_cd IS NOT NULL
"""

COMPLEXITY_EXPOSURE_SQL = f"""
WITH pool AS (SELECT clm_pmt_amt, line_item_count FROM ({INPATIENT_CLAIMS_SQL})
              UNION ALL SELECT clm_pmt_amt, line_item_count FROM ({HHA_CLAIMS_SQL}))
SELECT CAST(coalesce(sum(clm_pmt_amt), 0) AS DOUBLE) AS revenue_at_risk, CAST(count(*) AS BIGINT) AS risk_claim_count
FROM pool WHERE line_item_count > 5 * (SELECT avg(line_item_count) FROM pool)
"""

EXECUTIVE_KPIS_SQL = f"""
WITH t AS ({INSTITUTIONAL_TOTALS_SQL}), d AS ({DENIAL_EXPOSURE_SQL}), c AS ({COMPLEXITY_EXPOSURE_SQL}),
x AS (SELECT total_billed,
             CASE WHEN d.revenue_at_risk <> 0 THEN d.revenue_at_risk ELSE c.revenue_at_risk END AS risk,
             CASE WHEN d.revenue_at_risk <> 0 THEN d.risk_claim_count ELSE c.risk_claim_count END AS cnt,
             CASE WHEN d.revenue_at_risk <> 0 THEN 'denials' ELSE 'complexity' END AS src
      FROM t, d, c)
SELECT total_billed, greatest(total_billed - risk, 0.0) AS total_revenue_collected, risk AS revenue_at_risk,
       cnt AS risk_claim_count,
       CASE WHEN total_billed <> 0 THEN 100.0 * risk / total_billed ELSE 0.0 END AS denial_rate,
       src AS risk_source
FROM x
"""
