"""The clean claim layer, built lazily from the raw extracts of a data folder.

Every call lists the folder again, so a job sees the files that are there when it starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.operators import cleaning, collapse, union
from carelens.sources.tables import RawTables


def claims(spark: SparkSession, data_dir: str, setting: str) -> DataFrame:
    """Claim-grain table of one setting."""
    return collapse.collapse_claims(RawTables(spark, data_dir).lines(setting), setting)


def claims_by_setting(spark: SparkSession, data_dir: str,
                      settings=("inpatient", "snf", "hha", "hospice", "dme")) -> dict[str, DataFrame]:
    return {s: claims(spark, data_dir, s) for s in settings}


def institutional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inpatient, SNF, HHA and hospice claims tagged by ``claim_type``."""
    return union.institutional_claims(claims_by_setting(spark, data_dir, union.INSTITUTIONAL_SETTINGS))


def drug_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean prescription drug events."""
    return cleaning.clean_drug_events(RawTables(spark, data_dir).drug_events)


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw yearly beneficiary snapshots."""
    return RawTables(spark, data_dir).beneficiary_years


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return union.latest_snapshot(snapshots(spark, data_dir))


def cost_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cost row per institutional claim, equipment claim and drug event, tagged by source."""
    return union.cost_ledger(institutional(spark, data_dir), claims(spark, data_dir, "dme"), drug_events(spark, data_dir))
