"""Financial report jobs over the clean claim layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.operators import finance
from carelens.plans import layer

ALL_SETTINGS = ("inpatient", "snf", "hha", "hospice", "dme")


def top_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten institutional providers with the highest payments, with claim counts and means."""
    return finance.top_providers(layer.institutional(spark, data_dir))


def payment_by_claim_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims, payments and line items per institutional setting."""
    return finance.payment_by_claim_type(layer.institutional(spark, data_dir))


def high_complexity_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims with more than five times their setting's mean line count."""
    return finance.high_complexity_claims(layer.institutional(spark, data_dir))


def top_dme_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equipment carriers with the highest payments."""
    return finance.top_dme_suppliers(layer.claims(spark, data_dir, "dme"))


def drug_cost_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row overview of prescription drug spending."""
    return finance.drug_cost_overview(layer.drug_events(spark, data_dir))


def costliest_beneficiaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten beneficiaries with the highest total cost of care, split by source."""
    return finance.costliest_beneficiaries(layer.cost_ledger(spark, data_dir))


def yearly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims and payments per start year and setting, equipment included."""
    return finance.yearly_spend(
        finance.all_settings_union(layer.claims_by_setting(spark, data_dir, ALL_SETTINGS)))


def approx_yearly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly spend with a sketch-based distinct claim count, for very long histories."""
    return finance.approx_yearly_spend(
        finance.all_settings_union(layer.claims_by_setting(spark, data_dir, ALL_SETTINGS)))


def state_yearly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims and payments per beneficiary state (of the claim's year), year and setting."""
    return finance.state_yearly_spend(
        finance.all_settings_union(layer.claims_by_setting(spark, data_dir, ALL_SETTINGS)),
        layer.snapshots(spark, data_dir))


def spend_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims and payments by year, setting and state, with subtotals at every level."""
    claims = finance.all_settings_union(layer.claims_by_setting(spark, data_dir, ALL_SETTINGS))
    return finance.spend_subtotals(finance.with_state(claims, layer.snapshots(spark, data_dir)).withColumn("claim_year", finance.claim_year()))


def provider_revenue_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers with the largest billed-minus-paid gap, inpatient and SNF."""
    return finance.provider_revenue_gap(layer.claims_by_setting(spark, data_dir, ("inpatient", "snf")))


def top_inpatient_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten inpatient providers with the highest payments."""
    return finance.top_inpatient_providers(layer.claims(spark, data_dir, "inpatient"))


def top_denial_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most frequent inpatient denial codes."""
    return finance.top_denial_codes(layer.claims(spark, data_dir, "inpatient"))


def drug_cost_by_beneficiary_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drug cost per beneficiary and service year."""
    return finance.drug_cost_by_beneficiary_year(layer.drug_events(spark, data_dir))
