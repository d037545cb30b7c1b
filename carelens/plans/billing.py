"""Jobs on billing patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.operators import billing
from carelens.operators.union import INSTITUTIONAL_SETTINGS
from carelens.plans import layer
from carelens.sources.tables import CLAIM_LINE_TABLES, RawTables


def double_billed_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Services that one beneficiary is billed for under several claims on one day."""
    raw = RawTables(spark, data_dir)
    return billing.double_billed_services({setting: raw.lines(setting) for setting in CLAIM_LINE_TABLES})


def frequent_code_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnoses and procedures that are often billed together."""
    raw = RawTables(spark, data_dir)
    return billing.frequent_code_pairs({setting: raw.lines(setting) for setting in INSTITUTIONAL_SETTINGS})


def provider_payment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each provider's mean payment over 90 days beside the 90 days before."""
    return billing.provider_payment_drift(layer.institutional(spark, data_dir))


def claims_without_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Institutional claims whose beneficiary is in no yearly snapshot."""
    return billing.claims_without_snapshot(layer.institutional(spark, data_dir), layer.snapshots(spark, data_dir))
