"""Data-quality audit jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.operators import audits
from carelens.plans import layer
from carelens.sources.tables import CLAIM_LINE_TABLES, RawTables

COLLAPSED_SETTINGS = ("inpatient", "snf", "hha", "hospice", "dme")


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and collapsed row counts per setting, drug events and beneficiary-years."""
    raw = RawTables(spark, data_dir)
    return audits.row_count_audit(
        {s: raw.lines(s) for s in COLLAPSED_SETTINGS},
        layer.claims_by_setting(spark, data_dir, COLLAPSED_SETTINGS),
        layer.drug_events(spark, data_dir),
        raw.beneficiary_years,
    )


def payment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims with a missing or negative payment, per setting."""
    return audits.payment_audit(layer.claims_by_setting(spark, data_dir, COLLAPSED_SETTINGS))


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated claim keys and repeated drug event ids."""
    return audits.duplicate_key_audit(layer.institutional(spark, data_dir),
                                      layer.drug_events(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What line cleaning does to each claim-line extract."""
    raw = RawTables(spark, data_dir)
    return audits.cleaning_audit({name: raw.table(name) for name in CLAIM_LINE_TABLES.values()})
