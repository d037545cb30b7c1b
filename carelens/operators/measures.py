"""Revenue-cycle measure reports: by setting, by provider, by code and by month.

Monthly series have no gaps (first to last month with a claim, empty months
as 0), so period-over-period changes compare whole calendar months. Gaps are
filled and changes taken over monthly aggregates, a table bounded by the
number of months in the claim period, never over claims.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions import measures as m
from carelens.operators.ranking import competition_rank_desc
from carelens.operators.union import INSTITUTIONAL_CLAIMS_SQL


def measure_report(claims: DataFrame, by=("claim_type",), where: Column | None = None) -> DataFrame:
    """The eight measures per group, optionally over a filtered set of claims."""
    rows = claims.filter(where) if where is not None else claims
    return rows.groupBy(*by).agg(*m.all_measures())


def kpi_cards(claims: DataFrame) -> DataFrame:
    """Billed, collected, revenue at risk and denial rate over all claims."""
    return claims.agg(
        m.total_billed().cast("double").alias("total_billed"),
        m.total_collected().cast("double").alias("total_collected"),
        m.revenue_at_risk().cast("double").alias("revenue_at_risk"),
        m.denial_rate_pct().alias("denial_rate_pct"),
    )


def provider_risk(claims: DataFrame) -> DataFrame:
    """Exact revenue at risk (decimal) per known provider."""
    return (
        claims.filter(F.col("prvdr_num").isNotNull())
        .groupBy(F.col("prvdr_num").alias("provider_id"))
        .agg(m.revenue_at_risk().alias("_risk"))
    )


def provider_risk_rank(claims: DataFrame) -> DataFrame:
    """Every provider ranked by revenue at risk; ties share a rank and leave gaps."""
    ranked = competition_rank_desc(provider_risk(claims), "_risk", "risk_rank")
    return ranked.select("provider_id", F.col("_risk").cast("double").alias("revenue_at_risk"),
                         "risk_rank")


def top_provider_leakage(claims: DataFrame, limit: int = 10) -> DataFrame:
    """Providers with the largest revenue at risk."""
    return (
        provider_risk(claims)
        .orderBy(F.desc("_risk"), F.asc("provider_id"))
        .limit(limit)
        .select("provider_id", F.col("_risk").cast("double").alias("revenue_at_risk"))
    )


def risk_by_denial_code(claims: DataFrame) -> DataFrame:
    """Revenue at risk and claim count per denial code."""
    return (
        claims.filter(m.denied())
        .groupBy(F.col(m.CODE).alias("denial_code"))
        .agg(m.revenue_at_risk().cast("double").alias("revenue_at_risk"),
             F.count(F.lit(1)).alias("claim_count"))
    )


def provider_leakage_by_denial_code(claims: DataFrame, limit: int = 10) -> DataFrame:
    """For each denial code, the providers with the largest revenue at risk under it."""
    risk = (
        claims.filter(m.denied() & F.col("prvdr_num").isNotNull())
        .groupBy(F.col(m.CODE).alias("denial_code"), F.col("prvdr_num").alias("provider_id"))
        .agg(m.revenue_at_risk().alias("_risk"), F.count(F.lit(1)).alias("claim_count"))
    )
    place = F.row_number().over(Window.partitionBy("denial_code").orderBy(F.desc("_risk"), F.asc("provider_id")))
    return risk.withColumn("position", place).filter(F.col("position") <= limit).select(
        "denial_code", "position", "provider_id", F.col("_risk").cast("double").alias("revenue_at_risk"), "claim_count")


def fill_months(per_month: DataFrame, by=()) -> DataFrame:
    """``per_month`` with a row of nulls for each calendar month missing within a series.

    ``by`` names the columns that tell series apart. Each month brings the
    empty months up to the next one along, so the claims are read once.
    """
    following = F.lead("month").over(Window.partitionBy(*by).orderBy("month"))
    until = F.coalesce(F.add_months(following, -1), F.col("month"))
    values = [c for c in per_month.columns if c not in (*by, "month")]
    months = per_month.withColumn("_months", F.sequence("month", until, F.expr("INTERVAL 1 MONTH")))
    return months.select(*by, *values, F.posexplode("_months").alias("_gap", "month")).select(
        *by, "month", *(F.when(F.col("_gap") == 0, F.col(c)).alias(c) for c in values))


def monthly(claims: DataFrame, *aggs: Column, by=()) -> DataFrame:
    """Monthly aggregates over claims with a start date, gap-filled."""
    dated = claims.filter(F.col("clm_from_dt").isNotNull())
    return fill_months(dated.groupBy(*by, F.trunc("clm_from_dt", "month").alias("month")).agg(*aggs), by)


def _change(col: str, scale: float) -> Column:
    """(this - previous) / previous over the month series; 0 when previous is 0 or absent."""
    prev = F.lag(F.col(col).cast("double")).over(Window.orderBy("month"))
    return F.when(prev.isNull() | (prev == 0), F.lit(0.0)).otherwise(
        F.lit(scale) * (F.col(col).cast("double") - prev) / prev)


def monthly_claim_volume(claims: DataFrame) -> DataFrame:
    """Claims per start month, empty months as 0."""
    series = monthly(claims, F.count(F.lit(1)).alias("claim_count"))
    return series.select("month", F.coalesce("claim_count", F.lit(0)).cast("bigint").alias("claim_count"))


def mom_volume_change(claims: DataFrame) -> DataFrame:
    """Month-over-month change in claim volume, as a fraction."""
    return monthly_claim_volume(claims).withColumn("mom_change", _change("claim_count", 1.0))


def monthly_denial_trend(claims: DataFrame, by=()) -> DataFrame:
    """Monthly claim volume beside the monthly denial rate in percentage points, one series for each ``by``."""
    series = monthly(
        claims,
        F.count("clm_id").alias("claim_count"),
        m.denial_rate_pct().alias("denial_rate_pct"),
        by=by,
    )
    return series.select(
        *by,
        "month",
        F.coalesce("claim_count", F.lit(0)).cast("bigint").alias("claim_count"),
        F.coalesce("denial_rate_pct", F.lit(0.0)).alias("denial_rate_pct"),
    )


def period_variance(claims: DataFrame) -> DataFrame:
    """Monthly revenue at risk and volume with percentage change from the previous month."""
    series = monthly(
        claims,
        m.revenue_at_risk().cast("double").alias("revenue_at_risk"),
        F.count(F.lit(1)).alias("claim_count"),
    ).select(
        "month",
        F.coalesce("revenue_at_risk", F.lit(0.0)).alias("revenue_at_risk"),
        F.coalesce("claim_count", F.lit(0)).cast("bigint").alias("claim_count"),
    )
    return series.withColumns({
        "risk_change_pct": _change("revenue_at_risk", 100.0),
        "volume_change_pct": _change("claim_count", 100.0),
    })


def provider_scorecard(claims: DataFrame) -> DataFrame:
    """Per provider: volume, billed, paid, gap, revenue at risk, denials, rank, settings."""
    known = claims.filter(F.col("prvdr_num").isNotNull())
    agg = known.groupBy(F.col("prvdr_num").alias("provider_id")).agg(
        F.count(F.lit(1)).alias("claims"),
        m.total_billed().alias("_billed"),
        m.total_collected().alias("_paid"),
        m.revenue_at_risk().alias("_risk"),
        m.denied_claim_count().alias("denied_claims"),
        F.count_distinct("claim_type").cast("int").alias("settings"),
    )
    ranked = competition_rank_desc(agg, "_risk", "risk_rank")
    return ranked.select(
        "provider_id",
        "claims",
        F.col("_billed").cast("double").alias("total_billed"),
        F.col("_paid").cast("double").alias("total_paid"),
        (F.col("_billed") - F.col("_paid")).cast("double").alias("revenue_gap"),
        F.col("_risk").cast("double").alias("revenue_at_risk"),
        "denied_claims",
        "risk_rank",
        "settings",
    )


# SQL statements of the measure reports over the raw tables, used to check them.
_IC = f"ic AS ({INSTITUTIONAL_CLAIMS_SQL})"
_RISK = "coalesce(sum(CASE WHEN clm_mdcr_non_pmt_rsn_cd IS NOT NULL THEN clm_pmt_amt END), 0)"
_BILLED = "coalesce(sum(clm_tot_chrg_amt), 0)"
_COLLECTED = "coalesce(sum(clm_pmt_amt), 0)"
_RATE = (f"(CASE WHEN CAST({_BILLED} AS DOUBLE) <> 0 "
         f"THEN 100.0 * CAST({_RISK} AS DOUBLE) / CAST({_BILLED} AS DOUBLE) ELSE 0.0 END)")
_SPINE = ("spine AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) "
          "AS month FROM per_month)")

MEASURE_REPORT_SQL = f"""
WITH {_IC}
SELECT claim_type, CAST({_BILLED} AS DOUBLE) AS total_billed, CAST({_COLLECTED} AS DOUBLE) AS total_collected,
       CAST({_RISK} AS DOUBLE) AS revenue_at_risk, {_RATE} AS denial_rate_pct,
       CAST({_BILLED} - {_COLLECTED} AS DOUBLE) AS revenue_gap,
       CAST(count(*) FILTER (WHERE clm_mdcr_non_pmt_rsn_cd IS NOT NULL) AS BIGINT) AS denied_claim_count,
       CAST(count(*) AS BIGINT) AS total_claim_count,
       CASE WHEN count(*) > 0 THEN CAST({_COLLECTED} AS DOUBLE) / count(*) ELSE 0.0 END AS avg_payment_per_claim
FROM ic GROUP BY claim_type
"""

KPI_CARDS_SQL = f"""
WITH {_IC}
SELECT CAST({_BILLED} AS DOUBLE) AS total_billed, CAST({_COLLECTED} AS DOUBLE) AS total_collected,
       CAST({_RISK} AS DOUBLE) AS revenue_at_risk, {_RATE} AS denial_rate_pct
FROM ic
"""

PROVIDER_RISK_RANK_SQL = f"""
WITH {_IC},
p AS (SELECT prvdr_num AS provider_id, {_RISK} AS r FROM ic WHERE prvdr_num IS NOT NULL GROUP BY prvdr_num)
SELECT provider_id, CAST(r AS DOUBLE) AS revenue_at_risk, CAST(rank() OVER (ORDER BY r DESC) AS INTEGER) AS risk_rank
FROM p
"""

TOP_PROVIDER_LEAKAGE_SQL = f"""
WITH {_IC},
p AS (SELECT prvdr_num AS provider_id, {_RISK} AS r FROM ic WHERE prvdr_num IS NOT NULL GROUP BY prvdr_num)
SELECT provider_id, CAST(r AS DOUBLE) AS revenue_at_risk FROM p ORDER BY r DESC, provider_id LIMIT 10
"""

RISK_BY_DENIAL_CODE_SQL = f"""
WITH {_IC}
SELECT clm_mdcr_non_pmt_rsn_cd AS denial_code, CAST({_RISK} AS DOUBLE) AS revenue_at_risk,
       CAST(count(*) AS BIGINT) AS claim_count
FROM ic WHERE clm_mdcr_non_pmt_rsn_cd IS NOT NULL GROUP BY 1
"""

MONTHLY_CLAIM_VOLUME_SQL = f"""
WITH {_IC},
per_month AS (SELECT CAST(date_trunc('month', clm_from_dt) AS DATE) AS month, count(*) AS c
              FROM ic WHERE clm_from_dt IS NOT NULL GROUP BY 1),
{_SPINE}
SELECT spine.month, CAST(coalesce(c, 0) AS BIGINT) AS claim_count
FROM spine LEFT JOIN per_month USING (month)
"""

MOM_VOLUME_CHANGE_SQL = f"""
WITH v AS ({MONTHLY_CLAIM_VOLUME_SQL}),
l AS (SELECT month, claim_count, lag(claim_count) OVER (ORDER BY month) AS prev FROM v)
SELECT month, claim_count,
       CASE WHEN prev IS NULL OR prev = 0 THEN 0.0
            ELSE (CAST(claim_count AS DOUBLE) - prev) / CAST(prev AS DOUBLE) END AS mom_change
FROM l
"""

MONTHLY_DENIAL_TREND_SQL = f"""
WITH {_IC},
per_month AS (SELECT CAST(date_trunc('month', clm_from_dt) AS DATE) AS month, count(clm_id) AS c,
                     {_RATE} AS rate
              FROM ic WHERE clm_from_dt IS NOT NULL GROUP BY 1),
{_SPINE}
SELECT spine.month, CAST(coalesce(c, 0) AS BIGINT) AS claim_count, coalesce(rate, 0.0) AS denial_rate_pct
FROM spine LEFT JOIN per_month USING (month)
"""

PERIOD_VARIANCE_SQL = f"""
WITH {_IC},
per_month AS (SELECT CAST(date_trunc('month', clm_from_dt) AS DATE) AS month, CAST({_RISK} AS DOUBLE) AS r,
                     count(*) AS c
              FROM ic WHERE clm_from_dt IS NOT NULL GROUP BY 1),
{_SPINE},
s AS (SELECT spine.month, coalesce(r, 0.0) AS revenue_at_risk, CAST(coalesce(c, 0) AS BIGINT) AS claim_count
      FROM spine LEFT JOIN per_month USING (month)),
l AS (SELECT *, lag(revenue_at_risk) OVER (ORDER BY month) AS pr,
             lag(claim_count) OVER (ORDER BY month) AS pc FROM s)
SELECT month, revenue_at_risk, claim_count,
       CASE WHEN pr IS NULL OR pr = 0 THEN 0.0 ELSE 100.0 * (revenue_at_risk - pr) / pr END AS risk_change_pct,
       CASE WHEN pc IS NULL OR pc = 0 THEN 0.0
            ELSE 100.0 * (CAST(claim_count AS DOUBLE) - pc) / CAST(pc AS DOUBLE) END AS volume_change_pct
FROM l
"""

PROVIDER_SCORECARD_SQL = f"""
WITH {_IC},
p AS (SELECT prvdr_num AS provider_id, count(*) AS claims, {_BILLED} AS b, {_COLLECTED} AS c, {_RISK} AS r,
             count(*) FILTER (WHERE clm_mdcr_non_pmt_rsn_cd IS NOT NULL) AS d,
             count(DISTINCT claim_type) AS settings
      FROM ic WHERE prvdr_num IS NOT NULL GROUP BY prvdr_num)
SELECT provider_id, CAST(claims AS BIGINT) AS claims, CAST(b AS DOUBLE) AS total_billed, CAST(c AS DOUBLE) AS total_paid,
       CAST(b - c AS DOUBLE) AS revenue_gap, CAST(r AS DOUBLE) AS revenue_at_risk, CAST(d AS BIGINT) AS denied_claims,
       CAST(rank() OVER (ORDER BY r DESC) AS INTEGER) AS risk_rank, CAST(settings AS INTEGER) AS settings
FROM p
"""

PROVIDER_LEAKAGE_BY_DENIAL_CODE_SQL = f"""
WITH {_IC},
p AS (SELECT clm_mdcr_non_pmt_rsn_cd AS denial_code, prvdr_num AS provider_id, {_RISK} AS r, count(*) AS c
      FROM ic WHERE clm_mdcr_non_pmt_rsn_cd IS NOT NULL AND prvdr_num IS NOT NULL GROUP BY 1, 2),
o AS (SELECT *, row_number() OVER (PARTITION BY denial_code ORDER BY r DESC, provider_id) AS n FROM p)
SELECT denial_code, CAST(n AS INTEGER) AS position, provider_id, CAST(r AS DOUBLE) AS revenue_at_risk,
       CAST(c AS BIGINT) AS claim_count
FROM o WHERE n <= 10
"""

MONTHLY_TREND_BY_DENIAL_CODE_SQL = f"""
WITH {_IC},
per_month AS (SELECT clm_mdcr_non_pmt_rsn_cd AS denial_code, CAST(date_trunc('month', clm_from_dt) AS DATE) AS month,
                     count(*) AS c, {_RATE} AS rate
              FROM ic WHERE clm_from_dt IS NOT NULL AND clm_mdcr_non_pmt_rsn_cd IS NOT NULL GROUP BY 1, 2),
spine AS (SELECT denial_code, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
          FROM per_month GROUP BY denial_code)
SELECT denial_code, month, CAST(coalesce(c, 0) AS BIGINT) AS claim_count, coalesce(rate, 0.0) AS denial_rate_pct
FROM spine LEFT JOIN per_month USING (denial_code, month)
"""

MEASURE_REPORT_BY_DENIAL_CODE_SQL = f"""
WITH {_IC}
SELECT clm_mdcr_non_pmt_rsn_cd AS denial_code, CAST({_BILLED} AS DOUBLE) AS total_billed,
       CAST({_COLLECTED} AS DOUBLE) AS total_collected, CAST({_RISK} AS DOUBLE) AS revenue_at_risk,
       {_RATE} AS denial_rate_pct, CAST({_BILLED} - {_COLLECTED} AS DOUBLE) AS revenue_gap,
       CAST(count(*) FILTER (WHERE clm_mdcr_non_pmt_rsn_cd IS NOT NULL) AS BIGINT) AS denied_claim_count,
       CAST(count(*) AS BIGINT) AS total_claim_count,
       CASE WHEN count(*) > 0 THEN CAST({_COLLECTED} AS DOUBLE) / count(*) ELSE 0.0 END AS avg_payment_per_claim
FROM ic WHERE clm_mdcr_non_pmt_rsn_cd IS NOT NULL GROUP BY clm_mdcr_non_pmt_rsn_cd
"""
