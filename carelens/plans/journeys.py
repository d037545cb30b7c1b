"""Patient-journey jobs: claims joined with beneficiaries and with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.operators import collapse, journeys, union
from carelens.plans import layer
from carelens.session import materialize
from carelens.sources.tables import RawTables

# Facility the drill-through opens on by default: the largest inpatient facility.
DEFAULT_DRILL_PROVIDER = "Q40117"


def admissions_by_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty beneficiaries with the most admissions, with sex and inpatient cost."""
    return journeys.admissions_by_patient(layer.claims(spark, data_dir, "inpatient"),
                                          layer.latest_snapshot(spark, data_dir))


def post_acute_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every inpatient stay followed within 30 days by a SNF claim of the same beneficiary."""
    return journeys.post_acute_transfers(layer.claims(spark, data_dir, "inpatient"),
                                         layer.claims(spark, data_dir, "snf"))


def denied_claim_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty highest-paid denied inpatient claims with sex and age."""
    return journeys.denied_claim_details(layer.claims(spark, data_dir, "inpatient"),
                                         layer.latest_snapshot(spark, data_dir))


def provider_drillthrough(spark: SparkSession, data_dir: str,
                          provider: str = DEFAULT_DRILL_PROVIDER) -> DataFrame:
    return journeys.provider_drillthrough(layer.institutional(spark, data_dir),
                                          layer.latest_snapshot(spark, data_dir), provider)


def provider_drillthrough_by_setting(spark: SparkSession, data_dir: str, provider: str = DEFAULT_DRILL_PROVIDER,
                                     setting: str = "inpatient") -> DataFrame:
    """Claim records of one provider in one setting; the other settings' lines aren't read."""
    claims = union.tag_union({setting: layer.claims(spark, data_dir, setting)}, union.INSTITUTIONAL_COLUMNS)
    return journeys.provider_drillthrough(claims, layer.latest_snapshot(spark, data_dir), provider)


def patient_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Institutional claims of each beneficiary joined into journeys without a gap of more than 30 days."""
    lines = RawTables(spark, data_dir).lines
    claims = {s: collapse.collapse_claims(lines(s), s, journeys.END_DATE) for s in union.INSTITUTIONAL_SETTINGS}
    return journeys.patient_journeys(union.tag_union(claims, (*union.INSTITUTIONAL_COLUMNS, *journeys.END_DATE)))


def beneficiary_care_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-beneficiary care summary.

    Inpatient claims feed three parts (the cost ledger, admissions and
    transfers); they are collapsed once and materialized, instead of being
    collapsed from the raw lines three times.
    """
    claims = layer.claims_by_setting(spark, data_dir)
    inpatient = materialize(claims["inpatient"].select(*union.INSTITUTIONAL_COLUMNS, "clm_thru_dt"))
    claims = {**claims, "inpatient": inpatient}
    ledger = union.cost_ledger(union.institutional_claims(claims), claims["dme"],
                               layer.drug_events(spark, data_dir))
    return journeys.beneficiary_care_summary(
        ledger,
        inpatient,
        journeys.post_acute_transfers(inpatient, claims["snf"]),
        layer.latest_snapshot(spark, data_dir),
    )
