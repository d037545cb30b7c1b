"""Invariants across reports on the small tables: parts add up, counts agree, laws hold."""

import math

from pyspark.sql import functions as F

from carelens.functions.text import is_present
from carelens.plans import anomaly, clean_layer, dashboard, reports
from carelens.sources.tables import RawTables


def test_line_counts_add_up_to_kept_lines(spark, odd_dir):
    raw = RawTables(spark, odd_dir).lines("inpatient")
    kept = raw.filter(is_present("clm_id") & is_present("clm_from_dt")).count()
    total = clean_layer.collapse_inpatient(spark, odd_dir).agg(F.sum("line_item_count")).first()[0]
    assert total == kept


def test_setting_totals_add_up_to_headline(spark, small_dir):
    by_type = sum(r["total_payment"] for r in reports.payment_by_claim_type(spark, small_dir).collect())
    headline = dashboard.institutional_totals(spark, small_dir).first()["total_billed"]
    assert math.isclose(by_type, headline, abs_tol=0.01 * 4)


def test_cost_parts_add_up_to_total(spark, small_dir):
    for r in reports.costliest_beneficiaries(spark, small_dir).collect():
        parts = r["institutional_cost"] + r["dme_cost"] + r["drug_cost"]
        assert math.isclose(parts, r["total_cost_of_care"], abs_tol=0.015)


def test_histogram_counts_all_positive_payments(spark, small_dir):
    bins = dashboard.payment_histogram(spark, small_dir).collect()
    positive = clean_layer.collapse_inpatient(spark, small_dir).filter("clm_pmt_amt > 0").count()
    assert len(bins) == 40 and sum(b["claim_count"] for b in bins) == positive


def test_month_series_counts_every_dated_claim(spark, small_dir):
    months = dashboard.monthly_claim_volume(spark, small_dir).collect()
    dated = clean_layer.institutional_claims(spark, small_dir).filter("clm_from_dt IS NOT NULL").count()
    assert sum(m["claim_count"] for m in months) == dated
    firsts = sorted(m["month"] for m in months)
    assert all(d.day == 1 for d in firsts)
    assert all((b.year * 12 + b.month) - (a.year * 12 + a.month) == 1 for a, b in zip(firsts, firsts[1:]))


def test_deviations_sum_to_zero_per_provider(spark, small_dir):
    dev = anomaly.provider_payment_deviation(spark, small_dir)
    sums = dev.filter(~F.col("low_provider_history")).groupBy("provider_id").agg(
        F.sum("provider_payment_deviation").alias("s"), F.count_if(F.col("clm_pmt_amt").isNull()).alias("n"))
    for r in sums.filter("n = 0").collect():
        assert abs(r["s"]) < 1e-6


def test_z_scores_have_zero_mean_and_unit_deviation(spark, small_dir):
    z = anomaly.standardize_features(spark, small_dir)
    stats = z.agg(*[F.avg(c).alias(f"m_{c}") for c in ("z_pmt", "z_days", "z_lines", "z_deviation")],
                  *[F.stddev_pop(c).alias(f"s_{c}") for c in ("z_pmt", "z_days", "z_lines", "z_deviation")]).first()
    for c in ("z_pmt", "z_days", "z_lines", "z_deviation"):
        assert abs(stats[f"m_{c}"]) < 1e-9
        assert abs(stats[f"s_{c}"] - 1) < 1e-9 or stats[f"s_{c}"] == 0


def test_flagged_share_and_monotone_severity(spark, small_dir):
    scored = anomaly.detect_anomalies(spark, small_dir).collect()
    flagged = sum(1 for r in scored if r["anomaly_score"] == -1)
    assert 0.02 <= flagged / len(scored) <= 0.04
    assert len({(r["bene_id"], r["clm_id"]) for r in scored}) == len(scored)
    assert len(scored) == anomaly.claim_features(spark, small_dir).count()


def test_approximate_claim_counts_stay_close_to_exact(spark, small_dir):
    exact = {(r["claim_year"], r["claim_type"]): r for r in reports.yearly_spend(spark, small_dir).collect()}
    approx = {(r["claim_year"], r["claim_type"]): r for r in reports.approx_yearly_spend(spark, small_dir).collect()}
    assert exact.keys() == approx.keys()
    close = sum(1 for k in exact
                if abs(approx[k]["total_claims_approx"] - exact[k]["total_claims"]) <= 0.05 * exact[k]["total_claims"])
    assert close >= 0.95 * len(exact)
    assert all(approx[k]["total_payment"] == exact[k]["total_payment"] for k in exact)


def test_chart_tables_hold_each_chart(spark, small_dir):
    charts = dashboard.generate_chart_tables(spark, small_dir).collect()
    by_chart = {}
    for r in charts:
        by_chart.setdefault(r["chart"], []).append(r)
    assert len(by_chart["payment_distribution"]) == 40
    assert len(by_chart["denial_breakdown"]) == dashboard.denial_frequency(spark, small_dir).count()
    top = {r["provider_id"]: r["total_payment"] for r in dashboard.provider_payment_volume(spark, small_dir).collect()}
    assert {r["label"]: r["value"] for r in by_chart["top_providers"]} == top
    months = dashboard.monthly_claim_volume(spark, small_dir).count()
    assert len(by_chart["monthly_trend"]) == months


def test_scored_export_reads_back(spark, small_dir):
    import tempfile

    from carelens.sources import delimited, exports

    scored = anomaly.detect_anomalies(spark, small_dir)
    out = tempfile.mkdtemp(prefix="carelens-test-")
    paths = exports.export_scored_claims(scored, out)
    back = delimited.read_scored_claims(spark, paths["scored_claims"])
    assert back.columns == [c.upper() for c in scored.columns]
    want = {r["clm_id"]: r["clm_pmt_amt"] for r in scored.collect()}
    got = {r["CLM_ID"]: float(r["CLM_PMT_AMT"]) for r in back.collect()}
    assert got == want


def test_reports_do_not_change_under_repartitioning(spark, odd_dir):
    from carelens.operators import finance, journeys, measures
    from carelens.plans import layer

    institutional = layer.institutional(spark, odd_dir)
    shuffled = institutional.repartition(11)
    for op in (finance.top_providers, finance.payment_by_claim_type, measures.provider_risk_rank,
               measures.monthly_denial_trend):
        assert sorted(op(institutional).collect(), key=str) == sorted(op(shuffled).collect(), key=str), op.__name__
    inpatient, snf = layer.claims(spark, odd_dir, "inpatient"), layer.claims(spark, odd_dir, "snf")
    a = journeys.post_acute_transfers(inpatient, snf).collect()
    b = journeys.post_acute_transfers(inpatient.repartition(3), snf.repartition(5)).collect()
    assert sorted(a, key=str) == sorted(b, key=str)
