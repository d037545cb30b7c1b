"""Catalogue of runnable jobs, by name, for the command line and schedulers."""

from __future__ import annotations

from carelens.plans import anomaly, audits, billing, clean_layer, dashboard, journeys, outlook, reports, stays
from carelens.sources import views

JOBS = {
    "collapse_inpatient": clean_layer.collapse_inpatient,
    "collapse_snf": clean_layer.collapse_snf,
    "collapse_hha": clean_layer.collapse_hha,
    "collapse_hospice": clean_layer.collapse_hospice,
    "collapse_dme": clean_layer.collapse_dme,
    "institutional_claims": clean_layer.institutional_claims,
    "denied_claims": clean_layer.denied_claims,
    "cost_ledger": clean_layer.cost_ledger,
    "beneficiary_snapshots": clean_layer.beneficiary_snapshots,
    "clean_claim_lines": clean_layer.clean_claim_lines,
    "clean_beneficiary_years": clean_layer.clean_beneficiary_years,
    "clean_drug_events": clean_layer.clean_drug_events,
    "top_providers": reports.top_providers,
    "payment_by_claim_type": reports.payment_by_claim_type,
    "high_complexity_claims": reports.high_complexity_claims,
    "top_dme_suppliers": reports.top_dme_suppliers,
    "drug_cost_overview": reports.drug_cost_overview,
    "costliest_beneficiaries": reports.costliest_beneficiaries,
    "yearly_spend": reports.yearly_spend,
    "approx_yearly_spend": reports.approx_yearly_spend,
    "state_yearly_spend": reports.state_yearly_spend,
    "spend_subtotals": reports.spend_subtotals,
    "provider_revenue_gap": reports.provider_revenue_gap,
    "top_inpatient_providers": reports.top_inpatient_providers,
    "top_denial_codes": reports.top_denial_codes,
    "drug_cost_by_beneficiary_year": reports.drug_cost_by_beneficiary_year,
    "measure_report": dashboard.measure_report,
    "measure_report_by_denial_code": dashboard.measure_report_by_denial_code,
    "provider_leakage_by_denial_code": dashboard.provider_leakage_by_denial_code,
    "monthly_trend_by_denial_code": dashboard.monthly_trend_by_denial_code,
    "kpi_cards": dashboard.kpi_cards,
    "provider_risk_rank": dashboard.provider_risk_rank,
    "top_provider_leakage": dashboard.top_provider_leakage,
    "risk_by_denial_code": dashboard.risk_by_denial_code,
    "monthly_claim_volume": dashboard.monthly_claim_volume,
    "mom_volume_change": dashboard.mom_volume_change,
    "monthly_denial_trend": dashboard.monthly_denial_trend,
    "period_variance": dashboard.period_variance,
    "provider_scorecard": dashboard.provider_scorecard,
    "denial_frequency": dashboard.denial_frequency,
    "provider_payment_volume": dashboard.provider_payment_volume,
    "payment_histogram": dashboard.payment_histogram,
    "payment_density": dashboard.payment_density,
    "generate_chart_tables": dashboard.generate_chart_tables,
    "institutional_totals": dashboard.institutional_totals,
    "denial_exposure": dashboard.denial_exposure,
    "complexity_exposure": dashboard.complexity_exposure,
    "executive_kpis": dashboard.executive_kpis,
    "admissions_by_patient": journeys.admissions_by_patient,
    "post_acute_transfers": journeys.post_acute_transfers,
    "denied_claim_details": journeys.denied_claim_details,
    "provider_drillthrough": journeys.provider_drillthrough,
    "provider_drillthrough_by_setting": journeys.provider_drillthrough_by_setting,
    "patient_journeys": journeys.patient_journeys,
    "beneficiary_care_summary": journeys.beneficiary_care_summary,
    "row_count_audit": audits.row_count_audit,
    "payment_audit": audits.payment_audit,
    "duplicate_key_audit": audits.duplicate_key_audit,
    "cleaning_audit": audits.cleaning_audit,
    "feature_audit": anomaly.feature_audit,
    "provider_history": anomaly.provider_history,
    "provider_payment_deviation": anomaly.provider_payment_deviation,
    "claim_features": anomaly.claim_features,
    "standardize_features": anomaly.standardize_features,
    "fit_isolation_forest": anomaly.fit_isolation_forest,
    "score_anomalies": anomaly.score_anomalies,
    "detect_anomalies": anomaly.detect_anomalies,
    "score_new_claims": anomaly.score_new_claims,
    "daily_census": stays.daily_census,
    "hospital_readmissions": stays.hospital_readmissions,
    "last_fill_before_admission": stays.last_fill_before_admission,
    "double_billed_services": billing.double_billed_services,
    "frequent_code_pairs": billing.frequent_code_pairs,
    "provider_payment_drift": billing.provider_payment_drift,
    "claims_without_snapshot": billing.claims_without_snapshot,
    "active_beneficiaries": outlook.active_beneficiaries,
    "payment_runout": outlook.payment_runout,
    "predict_denials": outlook.predict_denials,
    "publish_clean_layer": views.publish_clean_layer,
}
