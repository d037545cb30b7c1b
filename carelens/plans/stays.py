"""Jobs on hospital stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.operators import stays
from carelens.plans import layer


def daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients in bed at each hospital on each day."""
    return stays.daily_census(layer.claims(spark, data_dir, "inpatient"))


def hospital_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each hospital's discharges that another admission follows within 30 days."""
    return stays.hospital_readmissions(layer.claims(spark, data_dir, "inpatient"))


def last_fill_before_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each inpatient claim with the patient's latest prescription fill before it."""
    return stays.last_fill_before_admission(layer.claims(spark, data_dir, "inpatient"), layer.drug_events(spark, data_dir))
