"""Every report with an exact SQL statement agrees with it, on the small and the odd tables."""

import pytest

from carelens.operators import audits, cleaning, collapse, features, finance, journeys, kpis, measures, runout, trends, union
from carelens.operators import billing, stays
from carelens.plans import anomaly, audits as audit_jobs, clean_layer, dashboard, journeys as journey_jobs, outlook, reports
from carelens.plans import billing as billing_jobs, stays as stay_jobs
from carelens.sources import views
from carelens.streaming import drug_dedup, intake

from tests.oracle import assert_matches

CASES = [
    (clean_layer.collapse_inpatient, collapse.INPATIENT_CLAIMS_SQL),
    (clean_layer.collapse_snf, collapse.SNF_CLAIMS_SQL),
    (clean_layer.collapse_hha, collapse.HHA_CLAIMS_SQL),
    (clean_layer.collapse_hospice, collapse.HOSPICE_CLAIMS_SQL),
    (clean_layer.collapse_dme, collapse.DME_CLAIMS_SQL),
    (clean_layer.institutional_claims, union.INSTITUTIONAL_CLAIMS_SQL),
    (clean_layer.clean_drug_events, cleaning.CLEAN_DRUG_EVENTS_SQL),
    (clean_layer.clean_claim_lines, cleaning.CLEAN_INPATIENT_LINES_SQL),
    (clean_layer.clean_beneficiary_years, cleaning.CLEAN_BENEFICIARY_YEARS_SQL),
    (clean_layer.beneficiary_snapshots, union.BENEFICIARY_SNAPSHOTS_SQL),
    (clean_layer.denied_claims, union.DENIED_CLAIMS_SQL),
    (clean_layer.cost_ledger, finance.COST_LEDGER_SQL),
    (reports.top_providers, finance.TOP_PROVIDERS_SQL),
    (reports.payment_by_claim_type, finance.PAYMENT_BY_CLAIM_TYPE_SQL),
    (reports.high_complexity_claims, finance.HIGH_COMPLEXITY_CLAIMS_SQL),
    (reports.top_dme_suppliers, finance.TOP_DME_SUPPLIERS_SQL),
    (reports.drug_cost_overview, finance.DRUG_COST_OVERVIEW_SQL),
    (reports.costliest_beneficiaries, finance.COSTLIEST_BENEFICIARIES_SQL),
    (reports.yearly_spend, finance.YEARLY_SPEND_SQL),
    (reports.state_yearly_spend, finance.STATE_YEARLY_SPEND_SQL),
    (reports.spend_subtotals, finance.SPEND_SUBTOTALS_SQL),
    (reports.provider_revenue_gap, finance.PROVIDER_REVENUE_GAP_SQL),
    (reports.top_inpatient_providers, finance.TOP_INPATIENT_PROVIDERS_SQL),
    (reports.top_denial_codes, finance.TOP_DENIAL_CODES_SQL),
    (reports.drug_cost_by_beneficiary_year, finance.DRUG_COST_BY_BENEFICIARY_YEAR_SQL),
    (dashboard.measure_report, measures.MEASURE_REPORT_SQL),
    (dashboard.measure_report_by_denial_code, measures.MEASURE_REPORT_BY_DENIAL_CODE_SQL),
    (dashboard.kpi_cards, measures.KPI_CARDS_SQL),
    (dashboard.provider_risk_rank, measures.PROVIDER_RISK_RANK_SQL),
    (dashboard.top_provider_leakage, measures.TOP_PROVIDER_LEAKAGE_SQL),
    (dashboard.risk_by_denial_code, measures.RISK_BY_DENIAL_CODE_SQL),
    (dashboard.monthly_claim_volume, measures.MONTHLY_CLAIM_VOLUME_SQL),
    (dashboard.mom_volume_change, measures.MOM_VOLUME_CHANGE_SQL),
    (dashboard.monthly_denial_trend, measures.MONTHLY_DENIAL_TREND_SQL),
    (dashboard.provider_leakage_by_denial_code, measures.PROVIDER_LEAKAGE_BY_DENIAL_CODE_SQL),
    (dashboard.monthly_trend_by_denial_code, measures.MONTHLY_TREND_BY_DENIAL_CODE_SQL),
    (dashboard.period_variance, measures.PERIOD_VARIANCE_SQL),
    (dashboard.provider_scorecard, measures.PROVIDER_SCORECARD_SQL),
    (dashboard.denial_frequency, trends.DENIAL_FREQUENCY_SQL),
    (dashboard.provider_payment_volume, trends.PROVIDER_PAYMENT_VOLUME_SQL),
    (dashboard.payment_histogram, trends.PAYMENT_HISTOGRAM_SQL),
    (dashboard.payment_density, trends.PAYMENT_DENSITY_SQL),
    (dashboard.institutional_totals, kpis.INSTITUTIONAL_TOTALS_SQL),
    (dashboard.denial_exposure, kpis.DENIAL_EXPOSURE_SQL),
    (dashboard.complexity_exposure, kpis.COMPLEXITY_EXPOSURE_SQL),
    (dashboard.executive_kpis, kpis.EXECUTIVE_KPIS_SQL),
    (journey_jobs.admissions_by_patient, journeys.ADMISSIONS_BY_PATIENT_SQL),
    (journey_jobs.post_acute_transfers, journeys.POST_ACUTE_TRANSFERS_SQL),
    (journey_jobs.denied_claim_details, journeys.DENIED_CLAIM_DETAILS_SQL),
    (journey_jobs.provider_drillthrough, journeys.PROVIDER_DRILLTHROUGH_SQL),
    (journey_jobs.provider_drillthrough_by_setting, journeys.INPATIENT_DRILLTHROUGH_SQL),
    (journey_jobs.patient_journeys, journeys.PATIENT_JOURNEYS_SQL),
    (journey_jobs.beneficiary_care_summary, journeys.BENEFICIARY_CARE_SUMMARY_SQL),
    (audit_jobs.row_count_audit, audits.ROW_COUNT_AUDIT_SQL),
    (audit_jobs.payment_audit, audits.PAYMENT_AUDIT_SQL),
    (audit_jobs.duplicate_key_audit, audits.DUPLICATE_KEY_AUDIT_SQL),
    (audit_jobs.cleaning_audit, audits.CLEANING_AUDIT_SQL),
    (anomaly.feature_audit, audits.FEATURE_AUDIT_SQL),
    (anomaly.provider_history, features.PROVIDER_HISTORY_SQL),
    (anomaly.provider_payment_deviation, features.PROVIDER_PAYMENT_DEVIATION_SQL),
    (anomaly.claim_features, features.CLAIM_FEATURES_SQL),
    (anomaly.standardize_features, features.STANDARDIZE_FEATURES_SQL),
    (stay_jobs.daily_census, stays.DAILY_CENSUS_SQL),
    (stay_jobs.hospital_readmissions, stays.HOSPITAL_READMISSIONS_SQL),
    (stay_jobs.last_fill_before_admission, stays.LAST_FILL_BEFORE_ADMISSION_SQL),
    (billing_jobs.double_billed_services, billing.DOUBLE_BILLED_SERVICES_SQL),
    (billing_jobs.frequent_code_pairs, billing.FREQUENT_CODE_PAIRS_SQL),
    (billing_jobs.provider_payment_drift, billing.PROVIDER_PAYMENT_DRIFT_SQL),
    (billing_jobs.claims_without_snapshot, billing.CLAIMS_WITHOUT_SNAPSHOT_SQL),
    (outlook.payment_runout, runout.PAYMENT_RUNOUT_SQL),
    (views.publish_clean_layer, views.PUBLISHED_ROW_COUNTS_SQL),
]

FOLDERS = ["small_dir", "odd_dir"]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", FOLDERS)
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, data_dir), data_dir, sql)


def test_sql_statements_exist_for_streams():
    assert "DISTINCT" in drug_dedup.DISTINCT_DRUG_EVENTS_SQL
    assert "week" in intake.WEEKLY_INTAKE_SQL
