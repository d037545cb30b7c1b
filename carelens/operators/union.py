"""Unions and stacks: the institutional fact table, cost ledger and snapshots."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions import duckdb_sql as sq
from carelens.functions.text import parse_int_truncated
from carelens.operators import collapse
from carelens.operators.collapse import SETTING_LABELS

# Institutional settings; equipment claims stay out because supplier ids
# live in a different id space from facility ids.
INSTITUTIONAL_SETTINGS = ("inpatient", "snf", "hha", "hospice")

INSTITUTIONAL_COLUMNS = (
    "bene_id",
    "clm_id",
    "prvdr_num",
    "clm_from_dt",
    "clm_pmt_amt",
    "clm_tot_chrg_amt",
    "clm_mdcr_non_pmt_rsn_cd",
    "line_item_count",
)


def tag_union(claims_by_setting: dict[str, DataFrame], columns) -> DataFrame:
    """Union claim sets by column name with a ``claim_type`` label per setting."""
    parts = [
        df.select(*columns, F.lit(SETTING_LABELS[setting]).alias("claim_type"))
        for setting, df in claims_by_setting.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def institutional_claims(claims_by_setting: dict[str, DataFrame]) -> DataFrame:
    """Inpatient, SNF, HHA and hospice claims in one fact table, each row kept."""
    return tag_union(
        {s: claims_by_setting[s] for s in INSTITUTIONAL_SETTINGS}, INSTITUTIONAL_COLUMNS
    )


def cost_ledger(institutional: DataFrame, dme: DataFrame, drug_events: DataFrame) -> DataFrame:
    """One cost row per institutional claim, equipment claim and drug event."""
    return (
        institutional.select("bene_id", F.col("clm_pmt_amt").alias("total_cost"),
                             F.lit("Institutional").alias("source"))
        .unionByName(dme.select("bene_id", F.col("clm_pmt_amt").alias("total_cost"),
                                F.lit("DME").alias("source")))
        .unionByName(drug_events.select("bene_id", F.col("tot_rx_cst_amt").alias("total_cost"),
                                        F.lit("PDE").alias("source")))
    )


def beneficiary_snapshots(snapshots: DataFrame) -> DataFrame:
    """The seven demographic columns of every snapshot row, ages as integers."""
    return snapshots.select(
        "bene_id",
        "state_code",
        parse_int_truncated("age_at_end_ref_yr").alias("age_at_end_ref_yr"),
        "sex_ident_cd",
        "bene_race_cd",
        "esrd_ind",
        parse_int_truncated("bene_enrollmt_ref_yr").alias("bene_enrollmt_ref_yr"),
    )


def left_join_beneficiary(claims: DataFrame, beneficiaries: DataFrame, keys=("bene_id",)) -> DataFrame:
    """Left join of claims to beneficiary rows, with claims lacking a ``bene_id`` spread out.

    A NULL key never matches, and hashing sends every NULL to one shuffle
    partition. Those claims join on their own ``clm_id`` behind a character
    that no beneficiary's id holds: they find no partner either, but a large
    share of unidentified claims cannot pile up in one task.

    Both sides are sorted and merged. Beneficiary files compress so well that
    Spark takes millions of people for a small table and would broadcast them,
    so that each task had to hold everyone.
    """
    no_one = F.concat(F.lit("\0"), F.coalesce("clm_id", F.lit("")))
    people = beneficiaries.withColumnRenamed("bene_id", "_person").hint("merge")
    on = ["_person", *(k for k in keys if k != "bene_id")]
    return claims.withColumn("_person", F.coalesce("bene_id", no_one)).join(people, on, "left").drop("_person")


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Each beneficiary's row with the largest ``ref_year``.

    Repeated copies of a year are identical, so the maximum of a struct led
    by the year picks that row. It is a plain grouped aggregate with
    partial aggregation, one small group per beneficiary.
    """
    latest = snapshots.groupBy("bene_id").agg(
        F.max(F.struct(
            "ref_year",
            "state_code",
            "sex_ident_cd",
            parse_int_truncated("age_at_end_ref_yr").alias("age"),
        )).alias("s")
    )
    return latest.select(
        "bene_id",
        F.col("s.ref_year").alias("ref_year"),
        F.col("s.state_code").alias("state_code"),
        F.col("s.sex_ident_cd").alias("sex_ident_cd"),
        F.col("s.age").alias("age"),
    )


# SQL statement of the institutional fact table over the raw tables.
INSTITUTIONAL_CLAIMS_SQL = "\nUNION ALL\n".join(
    f"SELECT {', '.join(INSTITUTIONAL_COLUMNS)}, '{SETTING_LABELS[s]}' AS claim_type "
    f"FROM ({sql})"
    for s, sql in (
        ("inpatient", collapse.INPATIENT_CLAIMS_SQL),
        ("snf", collapse.SNF_CLAIMS_SQL),
        ("hha", collapse.HHA_CLAIMS_SQL),
        ("hospice", collapse.HOSPICE_CLAIMS_SQL),
    )
)

# SQL statement of the stacked demographic columns over the raw snapshots.
BENEFICIARY_SNAPSHOTS_SQL = f"""
SELECT bene_id, state_code, {sq.days('age_at_end_ref_yr')} AS age_at_end_ref_yr, sex_ident_cd, bene_race_cd,
       esrd_ind, {sq.days('bene_enrollmt_ref_yr')} AS bene_enrollmt_ref_yr
FROM beneficiary_years
"""

DENIED_CLAIMS_SQL = f"SELECT * FROM ({INSTITUTIONAL_CLAIMS_SQL}) WHERE clm_mdcr_non_pmt_rsn_cd IS NOT NULL"
