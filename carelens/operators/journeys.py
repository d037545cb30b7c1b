"""Joins of claims with beneficiaries and with each other: admissions, post-acute
transfers, denied-claim details, provider drill-through and care summaries.

Beneficiary snapshots are yearly; joining claims to all of them would repeat
each claim once per year on file. Joins therefore use the latest snapshot,
one row per beneficiary. Where a report is per beneficiary, claims are
aggregated to beneficiary grain *before* the join, so the join shuffles one
row per beneficiary instead of one per claim.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.money import round_half_away
from carelens.functions import duckdb_sql as sq
from carelens.operators import finance
from carelens.operators.collapse import DATE_KIND, INPATIENT_CLAIMS_SQL, SETTING_LABELS, SNF_CLAIMS_SQL, collapse_sql
from carelens.operators.union import INSTITUTIONAL_CLAIMS_SQL, left_join_beneficiary

TRANSFER_WINDOW_DAYS = 30
# The raw column that tells when a claim ends; not every setting's collapse carries it.
END_DATE = {"clm_thru_dt": DATE_KIND}
# Width in days of the time buckets that split a beneficiary's claims for
# the transfer band join; it must exceed the window so a window spans at
# most two buckets.
_BUCKET_DAYS = TRANSFER_WINDOW_DAYS + 1


def admissions_by_patient(inpatient: DataFrame, latest: DataFrame, limit: int = 20,
                          all_snapshots: DataFrame | None = None) -> DataFrame:
    """Beneficiaries with the most inpatient admissions, with sex and total cost.

    Claims join each beneficiary's latest snapshot, so each claim counts
    once. Passing ``all_snapshots`` instead joins every yearly row, which
    repeats each claim once per year on file; it reproduces the literal
    yearly-join figures and exists to show that inflation, not to report.
    """
    if all_snapshots is not None:
        joined_claims = inpatient.join(all_snapshots.select("bene_id", "sex_ident_cd"), "bene_id")
        per_bene = joined_claims.groupBy("bene_id", "sex_ident_cd").agg(
            F.count(F.lit(1)).alias("total_hospital_admissions"), F.sum("clm_pmt_amt").alias("_cost"))
        joined = per_bene
    else:
        per_bene = inpatient.groupBy("bene_id").agg(
            F.count(F.lit(1)).alias("total_hospital_admissions"),
            F.sum("clm_pmt_amt").alias("_cost"),
        )
        joined = per_bene.join(latest, "bene_id")
    return (
        joined.select(
            F.col("bene_id").alias("patient_id"),
            F.col("sex_ident_cd").alias("gender"),
            "total_hospital_admissions",
            round_half_away(F.col("_cost")).alias("total_cost_of_care"),
        )
        .orderBy(F.desc("total_hospital_admissions"), F.asc("patient_id"), F.asc_nulls_last("gender"))
        .limit(limit)
    )


def _day_bucket(col: str):
    return F.floor(F.unix_date(F.col(col)) / F.lit(_BUCKET_DAYS)).cast("long")


def post_acute_transfers(inpatient: DataFrame, snf: DataFrame,
                         window_days: int = TRANSFER_WINDOW_DAYS) -> DataFrame:
    """Every (inpatient stay, SNF claim) pair of one beneficiary where the SNF claim
    starts within ``window_days`` after discharge, both ends included.

    Band join as an equi-join: the key is (beneficiary, time bucket). Each
    stay is listed under the buckets its window touches (at most two), each
    SNF claim under its start bucket, so every pair meets exactly once and
    a beneficiary with a long history is split across many keys.
    """
    if window_days >= _BUCKET_DAYS:
        raise ValueError("window must be shorter than the bucket width")
    stays = inpatient.filter(F.col("bene_id").isNotNull() & F.col("clm_thru_dt").isNotNull()).select(
        F.col("bene_id").alias("patient_id"),
        F.col("clm_id").alias("inpatient_claim"),
        F.col("clm_thru_dt").alias("hospital_discharge_date"),
    )
    stays = stays.withColumn(
        "_bucket",
        F.explode(F.array_distinct(F.array(
            _day_bucket("hospital_discharge_date"),
            F.floor((F.unix_date("hospital_discharge_date") + window_days) / F.lit(_BUCKET_DAYS)).cast("long"),
        ))),
    )
    snf_starts = snf.filter(F.col("bene_id").isNotNull() & F.col("clm_from_dt").isNotNull()).select(
        F.col("bene_id").alias("patient_id"),
        F.col("clm_id").alias("snf_claim"),
        F.col("clm_from_dt").alias("snf_admission_date"),
        _day_bucket("clm_from_dt").alias("_bucket"),
    )
    pairs = stays.join(snf_starts, ["patient_id", "_bucket"]).filter(
        F.col("snf_admission_date").between(
            F.col("hospital_discharge_date"),
            F.date_add("hospital_discharge_date", window_days)))
    return pairs.select("patient_id", "inpatient_claim", "hospital_discharge_date", "snf_claim",
                        "snf_admission_date")


def denied_claim_details(inpatient: DataFrame, latest: DataFrame, limit: int = 50) -> DataFrame:
    """Highest-paid denied inpatient claims with the beneficiary's sex and age."""
    denied = inpatient.filter(F.col("clm_mdcr_non_pmt_rsn_cd").isNotNull())
    return (
        denied.join(latest, "bene_id")
        .select(
            "bene_id",
            F.col("sex_ident_cd").alias("gender"),
            "age",
            "clm_id",
            F.col("clm_mdcr_non_pmt_rsn_cd").alias("denial_reason_code"),
            F.col("clm_pmt_amt").cast("double").alias("payment_amount"),
            F.col("clm_from_dt").alias("claim_start_date"),
        )
        .orderBy(F.desc_nulls_last("payment_amount"), F.asc("clm_id"))
        .limit(limit)
    )


def provider_drillthrough(institutional: DataFrame, latest: DataFrame, provider: str) -> DataFrame:
    """Claim records of one provider with the beneficiary's latest demographics."""
    claims = institutional.filter(F.col("prvdr_num") == F.lit(provider))
    demographics = latest.select("bene_id", "state_code", "sex_ident_cd", "age")
    return left_join_beneficiary(claims, demographics).select(
        *institutional.columns, "state_code", "sex_ident_cd", "age")


def patient_journeys(claims: DataFrame, gap_days: int = 30) -> DataFrame:
    """Each beneficiary's claims joined into journeys of care without a gap of more than ``gap_days``.

    ``claims`` needs clm_thru_dt. A claim ends on that date, or on its start
    if that is later. Claims are added up by start date first, so a
    beneficiary's window holds at most one row per calendar day.
    """
    days = claims.filter(F.col("bene_id").isNotNull() & F.col("clm_from_dt").isNotNull()).groupBy(
        F.col("bene_id").alias("patient_id"), F.col("clm_from_dt").alias("_start")).agg(
        F.max(F.greatest("clm_from_dt", "clm_thru_dt")).alias("_end"),
        F.count(F.lit(1)).alias("_n"),
        F.sum("clm_pmt_amt").alias("_paid"),
        F.sort_array(F.collect_list("claim_type")).alias("_types"),
    )
    in_order = Window.partitionBy("patient_id").orderBy("_start")
    reached = F.max("_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = (reached.isNull() | (F.col("_start") > F.date_add(reached, gap_days))).cast("int")
    numbered = days.withColumn("_begins", begins).withColumn("_journey", F.sum("_begins").over(in_order))
    path = F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("_start", "_types"))), lambda day: day["_types"]))
    return numbered.groupBy("patient_id", "_journey").agg(
        F.min("_start").alias("journey_start"),
        F.max("_end").alias("journey_end"),
        F.sum("_n").alias("claim_count"),
        path.alias("care_path"),
        F.coalesce(F.sum("_paid"), F.lit(0)).cast("double").alias("total_payment"),
    ).drop("_journey")


def beneficiary_care_summary(ledger: DataFrame, inpatient: DataFrame, transfers: DataFrame,
                             latest: DataFrame) -> DataFrame:
    """Per beneficiary: admissions, SNF transfers, cost by source, latest demographics.

    Every input is first reduced to one row per beneficiary, then the
    pieces are joined on ``bene_id``; all four sides share the same hash
    partitioning, so the joins add no shuffle beyond the aggregations.
    """
    costs = finance.beneficiary_costs(ledger.filter(F.col("bene_id").isNotNull()))
    admissions = inpatient.groupBy("bene_id").agg(F.count(F.lit(1)).alias("admissions"))
    moves = transfers.groupBy(F.col("patient_id").alias("bene_id")).agg(
        F.count(F.lit(1)).alias("snf_transfers"))
    out = (
        costs.join(admissions, "bene_id", "left")
        .join(moves, "bene_id", "left")
        .join(latest.select("bene_id", "state_code", "sex_ident_cd"), "bene_id", "left")
    )
    zero = F.lit(0).cast("decimal(28,2)")
    return out.select(
        "bene_id",
        F.coalesce("admissions", F.lit(0)).cast("bigint").alias("admissions"),
        F.coalesce("snf_transfers", F.lit(0)).cast("bigint").alias("snf_transfers"),
        F.coalesce("institutional_cost", zero).cast("double").alias("institutional_cost"),
        F.coalesce("dme_cost", zero).cast("double").alias("dme_cost"),
        F.coalesce("drug_cost", zero).cast("double").alias("drug_cost"),
        F.coalesce("total_cost", zero).cast("double").alias("total_cost"),
        "state_code",
        "sex_ident_cd",
    )


# SQL statements of the journey reports over the raw tables, used to check them.
PATIENT_JOURNEYS_SQL = f"""
WITH c AS ({" UNION ALL ".join(
    f"SELECT bene_id, clm_id, '{SETTING_LABELS[s]}' AS claim_type, clm_from_dt AS s, clm_pmt_amt, "
    f"greatest(clm_from_dt, coalesce(clm_thru_dt, clm_from_dt)) AS e FROM ({collapse_sql(s, END_DATE)})"
    for s in ("inpatient", "snf", "hha", "hospice"))}),
r AS (SELECT *, max(e) OVER (PARTITION BY bene_id ORDER BY s, claim_type, clm_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
      FROM c WHERE bene_id IS NOT NULL AND s IS NOT NULL),
j AS (SELECT *, sum(CASE WHEN reached IS NULL OR s > reached + INTERVAL 30 DAY THEN 1 ELSE 0 END)
                OVER (PARTITION BY bene_id ORDER BY s, claim_type, clm_id ROWS UNBOUNDED PRECEDING) AS n FROM r)
SELECT bene_id AS patient_id, min(s) AS journey_start, max(e) AS journey_end, CAST(count(*) AS BIGINT) AS claim_count,
       list(claim_type ORDER BY s, claim_type) AS care_path, CAST(coalesce(sum(clm_pmt_amt), 0) AS DOUBLE) AS total_payment
FROM j GROUP BY bene_id, n
"""

LATEST_SNAPSHOT_SQL = f"""
SELECT bene_id, ref_year, state_code, sex_ident_cd, {sq.days('age_at_end_ref_yr')} AS age
FROM (SELECT *, row_number() OVER (PARTITION BY bene_id ORDER BY ref_year DESC, state_code DESC,
                                   sex_ident_cd DESC, age_at_end_ref_yr DESC) AS rn
      FROM beneficiary_years)
WHERE rn = 1
"""

ADMISSIONS_BY_PATIENT_SQL = f"""
WITH ip AS ({INPATIENT_CLAIMS_SQL}), lt AS ({LATEST_SNAPSHOT_SQL})
SELECT ip.bene_id AS patient_id, lt.sex_ident_cd AS gender, CAST(count(*) AS BIGINT) AS total_hospital_admissions,
       {sq.round2('sum(clm_pmt_amt)')} AS total_cost_of_care
FROM ip JOIN lt ON ip.bene_id = lt.bene_id
GROUP BY 1, 2 ORDER BY total_hospital_admissions DESC, patient_id LIMIT 20
"""

POST_ACUTE_TRANSFERS_SQL = f"""
WITH ip AS ({INPATIENT_CLAIMS_SQL}), sn AS ({SNF_CLAIMS_SQL})
SELECT ip.bene_id AS patient_id, ip.clm_id AS inpatient_claim, ip.clm_thru_dt AS hospital_discharge_date,
       sn.clm_id AS snf_claim, sn.clm_from_dt AS snf_admission_date
FROM ip JOIN sn ON ip.bene_id = sn.bene_id
 AND sn.clm_from_dt BETWEEN ip.clm_thru_dt AND CAST(ip.clm_thru_dt + INTERVAL 30 DAY AS DATE)
"""

DENIED_CLAIM_DETAILS_SQL = f"""
WITH ip AS ({INPATIENT_CLAIMS_SQL}), lt AS ({LATEST_SNAPSHOT_SQL})
SELECT ip.bene_id, lt.sex_ident_cd AS gender, lt.age, ip.clm_id, ip.clm_mdcr_non_pmt_rsn_cd AS denial_reason_code,
       CAST(ip.clm_pmt_amt AS DOUBLE) AS payment_amount, ip.clm_from_dt AS claim_start_date
FROM ip JOIN lt ON ip.bene_id = lt.bene_id
WHERE ip.clm_mdcr_non_pmt_rsn_cd IS NOT NULL
ORDER BY payment_amount DESC NULLS LAST, ip.clm_id LIMIT 50
"""

PROVIDER_DRILLTHROUGH_SQL = f"""
WITH ic AS ({INSTITUTIONAL_CLAIMS_SQL}), lt AS ({LATEST_SNAPSHOT_SQL})
SELECT ic.*, lt.state_code, lt.sex_ident_cd, lt.age
FROM ic LEFT JOIN lt ON ic.bene_id = lt.bene_id
WHERE ic.prvdr_num = 'Q40117'
"""

INPATIENT_DRILLTHROUGH_SQL = f"SELECT * FROM ({PROVIDER_DRILLTHROUGH_SQL}) WHERE claim_type = 'Inpatient'"

BENEFICIARY_CARE_SUMMARY_SQL = f"""
WITH led AS ({finance.COST_LEDGER_SQL}), lt AS ({LATEST_SNAPSHOT_SQL}),
ip AS ({INPATIENT_CLAIMS_SQL}), tr AS ({POST_ACUTE_TRANSFERS_SQL}),
c AS (SELECT bene_id, sum(total_cost) AS t,
             sum(CASE WHEN source = 'Institutional' THEN total_cost END) AS i,
             sum(CASE WHEN source = 'DME' THEN total_cost END) AS d,
             sum(CASE WHEN source = 'PDE' THEN total_cost END) AS p
      FROM led WHERE bene_id IS NOT NULL GROUP BY bene_id),
a AS (SELECT bene_id, count(*) AS n FROM ip GROUP BY bene_id),
s AS (SELECT patient_id AS bene_id, count(*) AS n FROM tr GROUP BY 1)
SELECT c.bene_id, CAST(coalesce(a.n, 0) AS BIGINT) AS admissions, CAST(coalesce(s.n, 0) AS BIGINT) AS snf_transfers,
       CAST(coalesce(i, 0) AS DOUBLE) AS institutional_cost, CAST(coalesce(d, 0) AS DOUBLE) AS dme_cost,
       CAST(coalesce(p, 0) AS DOUBLE) AS drug_cost, CAST(coalesce(t, 0) AS DOUBLE) AS total_cost,
       lt.state_code, lt.sex_ident_cd
FROM c LEFT JOIN a ON c.bene_id = a.bene_id LEFT JOIN s ON c.bene_id = s.bene_id
LEFT JOIN lt ON c.bene_id = lt.bene_id
"""
