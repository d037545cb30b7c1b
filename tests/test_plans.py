"""Physical-plan checks: pushdown, bounded top-k, no row-at-a-time Python, no nested loops."""

import re

from carelens.plans import anomaly, clean_layer, dashboard, journeys, reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_collapse_pushes_claim_id_filter_and_prunes_columns(spark, small_dir):
    text = plan_text(reports.top_inpatient_providers(spark, small_dir))
    assert "PushedFilters: [IsNotNull(clm_id), IsNotNull(clm_from_dt)]" in text
    assert "ReadSchema: struct<bene_id:string,clm_id:string,clm_from_dt:string,prvdr_num:string," \
           "clm_pmt_amt:string>" in text


def test_top_k_reports_use_bounded_take(spark, small_dir):
    for job in (reports.top_providers, reports.costliest_beneficiaries, journeys.denied_claim_details):
        assert "TakeOrderedAndProject" in plan_text(job(spark, small_dir)), job.__name__


def test_transfer_join_is_an_equi_join(spark, small_dir):
    text = plan_text(journeys.post_acute_transfers(spark, small_dir))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text
    assert "HashJoin" in text or "SortMergeJoin" in text


def test_state_spend_never_holds_every_beneficiary_in_a_task(spark, small_dir):
    assert "BroadcastHashJoin" not in plan_text(reports.state_yearly_spend(spark, small_dir))


def test_spend_subtotals_never_hold_every_beneficiary_in_a_task(spark, small_dir):
    assert "BroadcastHashJoin" not in plan_text(reports.spend_subtotals(spark, small_dir))


def test_line_cleaning_is_short_enough_to_be_compiled(spark, small_dir, capsys):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the code is only generated at run time
    try:
        clean_layer.clean_claim_lines(spark, small_dir).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # bytes; the JVM only interprets longer methods


def test_no_row_at_a_time_python(spark, small_dir):
    jobs = [reports.top_providers, dashboard.provider_risk_rank, dashboard.payment_density,
            anomaly.detect_anomalies, journeys.beneficiary_care_summary]
    for job in jobs:
        text = plan_text(job(spark, small_dir))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, job.__name__


def test_provider_features_avoid_provider_windows(spark, small_dir):
    text = plan_text(anomaly.provider_payment_deviation(spark, small_dir))
    assert "Window" not in text


def test_no_job_plans_a_nested_loop_or_row_python(spark, small_dir):
    from carelens.jobs import JOBS

    for name, job in JOBS.items():
        text = plan_text(job(spark, small_dir))
        for operator in ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython"):
            assert operator not in text, (name, operator)


def test_reports_read_each_table_once(spark, small_dir):
    tables = {dashboard.monthly_denial_trend: 4, dashboard.period_variance: 4, dashboard.monthly_trend_by_denial_code: 4,
              dashboard.complexity_exposure: 2, reports.state_yearly_spend: 6, journeys.provider_drillthrough: 5,
              journeys.provider_drillthrough_by_setting: 2, journeys.patient_journeys: 4}
    for job, n in tables.items():
        assert plan_text(job(spark, small_dir)).count("FileScan parquet") == n, job.__name__


def test_appeal_requests_collapse_only_the_chosen_claims(spark, small_dir):
    from carelens.operators import appeals
    from carelens.plans import layer

    flagged = spark.createDataFrame([("B1", "C1", "Denied")], "bene_id string, clm_id string, risk_category string")
    text = plan_text(appeals.appeal_requests(flagged, layer.claims(spark, small_dir, "inpatient")))
    assert text.rindex("LeftSemi") > text.rindex("Aggregate(")  # deeper in the plan than the collapse
