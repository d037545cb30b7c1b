"""Jobs that expose the clean layer: collapses, unions and cleaned extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.operators import cleaning, union
from carelens.plans import layer
from carelens.sources.tables import RawTables


def collapse_inpatient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inpatient claims, one row per (bene_id, clm_id), with a true line count."""
    return layer.claims(spark, data_dir, "inpatient")


def collapse_snf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skilled-nursing claims, one row per claim."""
    return layer.claims(spark, data_dir, "snf")


def collapse_hha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home-health claims, one row per claim."""
    return layer.claims(spark, data_dir, "hha")


def collapse_hospice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospice claims, one row per claim."""
    return layer.claims(spark, data_dir, "hospice")


def collapse_dme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equipment claims, one row per claim, with the carrier beside the provider."""
    return layer.claims(spark, data_dir, "dme")


def institutional_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inpatient, SNF, HHA and hospice claims tagged by setting: the fact table of the reports."""
    return layer.institutional(spark, data_dir)


def denied_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Institutional claims that carry a non-payment reason code."""
    return cleaning.denied_claims(layer.institutional(spark, data_dir))


def cost_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cost row per institutional claim, equipment claim and drug event, tagged by source."""
    return layer.cost_ledger(spark, data_dir)


def beneficiary_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven demographic columns of every yearly beneficiary row, ages as integers."""
    return union.beneficiary_snapshots(layer.snapshots(spark, data_dir))


def clean_claim_lines(spark: SparkSession, data_dir: str, setting: str = "inpatient") -> DataFrame:
    """Line-grain cleaning of one claim-line extract (inpatient by default)."""
    return cleaning.clean_claim_lines(RawTables(spark, data_dir).lines(setting))


def clean_beneficiary_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned yearly beneficiary snapshots, exact repeats removed."""
    return cleaning.clean_beneficiary_years(layer.snapshots(spark, data_dir))


def clean_drug_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed drug events, one row per raw row with an id and a service date."""
    return layer.drug_events(spark, data_dir)
