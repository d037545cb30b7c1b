"""Billing patterns: services billed twice, codes billed together, drifting payments and claims outside the snapshots."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions import duckdb_sql as sq
from carelens.functions.text import blank_to_null, is_present, parse_date, trim_spaces
from carelens.operators.collapse import CLAIM_KEY, SETTING_LABELS
from carelens.operators.union import INSTITUTIONAL_CLAIMS_SQL, INSTITUTIONAL_SETTINGS
from carelens.session import materialize
from carelens.sources.tables import CLAIM_LINE_TABLES

#: A pair of codes is frequent if one of so many claims has it.
FREQUENT_ONE_IN = 20_000


def double_billed_services(lines_by_setting: dict[str, DataFrame]) -> DataFrame:
    """Services found under two or more claim ids for one beneficiary, day and procedure.

    Lines that lack one of the four are left out. Copies of a line are dropped
    before they leave a task.
    """
    parts = [df.select(blank_to_null("bene_id").alias("bene_id"), parse_date("clm_from_dt").alias("service_date"), blank_to_null("hcpcs_cd").alias("hcpcs_cd"),
                       blank_to_null("clm_id").alias("clm_id")) for df in lines_by_setting.values()]
    services = reduce(DataFrame.unionByName, parts).dropna()
    ids = services.groupBy("bene_id", "service_date", "hcpcs_cd").agg(F.array_sort(F.collect_set("clm_id")).alias("claim_ids")).filter(F.size("claim_ids") > 1)
    return ids.select("bene_id", "service_date", "hcpcs_cd", F.size("claim_ids").cast("long").alias("claim_count"), "claim_ids")


def frequent_code_pairs(lines_by_setting: dict[str, DataFrame], one_in: int = FREQUENT_ONE_IN) -> DataFrame:
    """Pairs of a claim's diagnosis and one of its procedures that at least one claim in ``one_in`` has.

    All pairs are counted exactly. There are as many as combinations of codes
    occur, so that partial counts are small however many claims there are. The
    pair without codes, which every claim with a pair has too, counts the claims.
    """
    claims = [df.filter(is_present("clm_id") & is_present("clm_from_dt")).groupBy(*CLAIM_KEY).agg(
        F.max(blank_to_null("prncpal_dgns_cd")).alias("diagnosis_code"), F.collect_set(blank_to_null("hcpcs_cd")).alias("codes")) for df in lines_by_setting.values()]
    coded = reduce(DataFrame.unionByName, claims).filter(F.col("diagnosis_code").isNotNull() & (F.size("codes") > 0))
    none = F.lit(None).cast("string")
    pairs = F.concat(F.array(F.struct(none.alias("diagnosis_code"), none.alias("procedure_code"))),
                     F.transform("codes", lambda code: F.struct(F.col("diagnosis_code"), code.alias("procedure_code"))))
    counts = materialize(coded.select(F.inline(pairs)).groupBy("diagnosis_code", "procedure_code").agg(F.count("*").alias("claim_count")))
    base = (counts.filter("diagnosis_code is null").first() or [None, None, 0])[2]
    return counts.filter(F.col("diagnosis_code").isNotNull() & (F.col("claim_count") * one_in >= base)).withColumn("share_pct", F.lit(100.0) * F.col("claim_count") / F.lit(base))


def provider_payment_drift(claims: DataFrame, days: int = 90) -> DataFrame:
    """Each provider's mean payment over the last ``days`` beside the ``days`` before, on every day on which it has a claim.

    Payments are added up by provider and day first, so that a provider's
    moving frames never hold more rows than the calendar has days.
    """
    daily = claims.filter(F.col("prvdr_num").isNotNull() & F.col("clm_from_dt").isNotNull()).groupBy(
        F.col("prvdr_num").alias("provider_id"), F.col("clm_from_dt").alias("day")).agg(
        F.count("*").alias("claims"), F.count("clm_pmt_amt").alias("payments"), F.sum("clm_pmt_amt").alias("paid"))
    by_day = Window.partitionBy("provider_id").orderBy(F.unix_date("day"))
    recent, before = by_day.rangeBetween(1 - days, 0), by_day.rangeBetween(1 - 2 * days, -days)
    moving = daily.select("provider_id", "day", F.sum("claims").over(recent).alias("claim_count"),
                          *(F.try_divide(F.sum("paid").over(frame).cast("double"), F.sum("payments").over(frame)).alias(name)
                            for name, frame in (("recent_mean", recent), ("earlier_mean", before))))
    return moving.withColumn("payment_ratio", F.try_divide("recent_mean", "earlier_mean"))


def claims_without_snapshot(claims: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Claims whose beneficiary is in no yearly snapshot.

    Claims without a beneficiary always are among them. They look for a partner
    that doesn't exist under their own claim id, which spreads them out.
    """
    no_one = F.concat(F.lit("\0"), "clm_id")
    known = snapshots.select(trim_spaces("bene_id").alias("person")).distinct()
    return claims.withColumn("person", F.coalesce(trim_spaces("bene_id"), no_one)).join(known, "person", "left_anti").select(
        "claim_type", "bene_id", "clm_id", "prvdr_num", "clm_from_dt", "clm_pmt_amt")


# SQL statements of the billing reports over the raw tables, used to check them.
DOUBLE_BILLED_SERVICES_SQL = f"""
WITH services AS ({" UNION ALL ".join(
    f"SELECT {sq.blank('bene_id')} AS bene_id, {sq.date('clm_from_dt')} AS service_date, {sq.blank('hcpcs_cd')} AS hcpcs_cd, {sq.blank('clm_id')} AS clm_id FROM {table}"
    for table in CLAIM_LINE_TABLES.values())})
SELECT bene_id, service_date, hcpcs_cd, count(DISTINCT clm_id) AS claim_count, list(DISTINCT clm_id ORDER BY clm_id) AS claim_ids
FROM services WHERE bene_id IS NOT NULL AND service_date IS NOT NULL AND hcpcs_cd IS NOT NULL AND clm_id IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT clm_id) > 1
"""

FREQUENT_CODE_PAIRS_SQL = f"""
WITH lines AS ({" UNION ALL ".join(
    f"SELECT '{SETTING_LABELS[s]}' AS claim_type, bene_id, clm_id, {sq.blank('prncpal_dgns_cd')} AS diagnosis, {sq.blank('hcpcs_cd')} AS procedure_code "
    f"FROM {s}_lines WHERE {sq.present('clm_id')} AND {sq.present('clm_from_dt')}" for s in INSTITUTIONAL_SETTINGS)}),
coded AS (SELECT *, max(diagnosis) OVER (PARTITION BY claim_type, bene_id, clm_id) AS diagnosis_code FROM lines),
pairs AS (SELECT DISTINCT claim_type, bene_id, clm_id, diagnosis_code, procedure_code FROM coded WHERE diagnosis_code IS NOT NULL AND procedure_code IS NOT NULL),
base AS (SELECT count(*) AS n FROM (SELECT DISTINCT claim_type, bene_id, clm_id FROM pairs))
SELECT diagnosis_code, procedure_code, count(*) AS claim_count, 100.0::DOUBLE * count(*) / any_value(n) AS share_pct
FROM pairs, base GROUP BY diagnosis_code, procedure_code HAVING count(*) * {FREQUENT_ONE_IN} >= any_value(n)
"""

PROVIDER_PAYMENT_DRIFT_SQL = f"""
WITH c AS (SELECT prvdr_num AS provider_id, clm_from_dt AS day, clm_pmt_amt AS paid FROM ({INSTITUTIONAL_CLAIMS_SQL})
           WHERE prvdr_num IS NOT NULL AND clm_from_dt IS NOT NULL),
d AS (SELECT DISTINCT provider_id, day FROM c),
m AS (SELECT provider_id, d.day, count(*) FILTER (c.day > d.day - 90) AS claim_count,
             CAST(sum(paid) FILTER (c.day > d.day - 90) AS DOUBLE) / count(paid) FILTER (c.day > d.day - 90) AS recent_mean,
             CAST(sum(paid) FILTER (c.day <= d.day - 90) AS DOUBLE) / count(paid) FILTER (c.day <= d.day - 90) AS earlier_mean
      FROM d JOIN c USING (provider_id) WHERE c.day BETWEEN d.day - 179 AND d.day GROUP BY ALL)
SELECT *, CASE WHEN earlier_mean <> 0 THEN recent_mean / earlier_mean END AS payment_ratio FROM m
"""

CLAIMS_WITHOUT_SNAPSHOT_SQL = f"""
SELECT claim_type, bene_id, clm_id, prvdr_num, clm_from_dt, clm_pmt_amt FROM ({INSTITUTIONAL_CLAIMS_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM beneficiary_years b WHERE trim(b.bene_id, ' ') = trim(c.bene_id, ' '))
"""
