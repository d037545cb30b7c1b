"""Dashboard jobs: measures, trends, chart tables and executive KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions import measures as m

from carelens.operators import kpis, measures, trends, union
from carelens.plans import layer
from carelens.session import materialize


def measure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight revenue-cycle measures per institutional setting."""
    return measures.measure_report(layer.institutional(spark, data_dir))


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed, collected, revenue at risk and denial rate over all institutional claims."""
    return measures.kpi_cards(layer.institutional(spark, data_dir))


def provider_risk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every provider ranked by revenue at risk (ties share a rank)."""
    return measures.provider_risk_rank(layer.institutional(spark, data_dir))


def top_provider_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten providers with the largest revenue at risk."""
    return measures.top_provider_leakage(layer.institutional(spark, data_dir))


def risk_by_denial_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue at risk and claim count per denial code."""
    return measures.risk_by_denial_code(layer.institutional(spark, data_dir))


def monthly_claim_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims per start month, empty months as zero."""
    return measures.monthly_claim_volume(layer.institutional(spark, data_dir))


def mom_volume_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change in claim volume, as a fraction."""
    return measures.mom_volume_change(layer.institutional(spark, data_dir))


def monthly_denial_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly claim volume beside the monthly denial rate."""
    return measures.monthly_denial_trend(layer.institutional(spark, data_dir))


def period_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue at risk and volume with their percentage changes."""
    return measures.period_variance(layer.institutional(spark, data_dir))


def provider_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider: volume, billed, paid, gap, risk, denials, rank and settings."""
    return measures.provider_scorecard(layer.institutional(spark, data_dir))


def denial_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most frequent denial codes among institutional claims (chart data)."""
    return trends.denial_frequency(layer.institutional(spark, data_dir))


def provider_payment_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten providers by unrounded total payment (chart data)."""
    return trends.provider_payment_volume(layer.institutional(spark, data_dir))


def payment_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty equal-width bins of positive inpatient payments (chart data)."""
    return trends.payment_histogram(layer.claims(spark, data_dir, "inpatient"))


def payment_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian density of positive inpatient payments, scaled to the histogram (chart data)."""
    return trends.payment_density(layer.claims(spark, data_dir, "inpatient"))


def generate_chart_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four chart tables; the institutional claims are collapsed once for all of them."""
    return trends.generate_chart_tables(materialize(layer.institutional(spark, data_dir)))


def institutional_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline payment total and claim count."""
    return kpis.institutional_totals(layer.institutional(spark, data_dir))


def denial_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and count of denied inpatient claims."""
    return kpis.denial_exposure(layer.claims(spark, data_dir, "inpatient"))


def complexity_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and count of unusually complex inpatient and HHA claims."""
    return kpis.complexity_exposure(layer.claims(spark, data_dir, "inpatient"),
                                    layer.claims(spark, data_dir, "hha"))


def executive_kpis(spark: SparkSession, data_dir: str, flagged: DataFrame | None = None) -> DataFrame:
    """Dashboard headline. Inpatient and HHA claims feed the totals, the denial
    exposure and the complexity fallback; each is collapsed once and
    materialized rather than collapsed from the raw lines for every part."""
    claims = layer.claims_by_setting(spark, data_dir, union.INSTITUTIONAL_SETTINGS)
    for setting in ("inpatient", "hha"):
        claims[setting] = materialize(claims[setting].select(*union.INSTITUTIONAL_COLUMNS))
    return kpis.executive_kpis(union.institutional_claims(claims), claims["inpatient"], claims["hha"],
                               flagged)


def _coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denied institutional claims with their ``denial_code``."""
    return layer.institutional(spark, data_dir).filter(m.denied()).withColumn("denial_code", F.col(m.CODE))


def measure_report_by_denial_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight measures per denial code over denied claims: the cross-filtered dashboard cards."""
    return measures.measure_report(_coded(spark, data_dir), by=("denial_code",))


def provider_leakage_by_denial_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten providers with the largest revenue at risk for each denial code: the cross-filtered leakage chart."""
    return measures.provider_leakage_by_denial_code(layer.institutional(spark, data_dir))


def monthly_trend_by_denial_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly claim volume and denial rate for each denial code: the cross-filtered trend chart."""
    return measures.monthly_denial_trend(_coded(spark, data_dir), by=("denial_code",))
