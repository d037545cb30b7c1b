"""Risk-source branches of the executive KPIs, chart edge cases and batch appeal drafting."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from carelens.operators import appeals, kpis, measures, trends

CLAIMS = ("bene_id string, clm_id string, prvdr_num string, clm_from_dt date, clm_pmt_amt decimal(18,2), "
          "clm_tot_chrg_amt decimal(18,2), clm_mdcr_non_pmt_rsn_cd string, line_item_count bigint, claim_type string")


def claims(spark, rows):
    return spark.createDataFrame(rows, CLAIMS)


def row(i, pay, code=None, lines=1, day=None):
    return ("B", f"C{i}", "P1", day or datetime.date(2020, 1, 1), Decimal(pay), Decimal(pay) * 2, code, lines,
            "Inpatient")


def test_risk_source_denials_then_flagged_then_complexity(spark):
    denied = claims(spark, [row(1, "100", "A"), row(2, "300")])
    out = kpis.executive_kpis(denied, denied, denied.limit(0)).first()
    assert out["risk_source"] == "denials" and out["revenue_at_risk"] == 100.0
    assert out["total_revenue_collected"] == 300.0 and abs(out["denial_rate"] - 25.0) < 1e-12

    clean = claims(spark, [row(i, "10", lines=1) for i in range(20)] + [row(99, "50", lines=40)])
    flagged = claims(spark, [row(5, "70")])
    out = kpis.executive_kpis(clean, clean, clean.limit(0), flagged).first()
    assert out["risk_source"] == "flagged" and out["revenue_at_risk"] == 70.0 and out["risk_claim_count"] == 1

    out = kpis.executive_kpis(clean, clean, clean.limit(0)).first()
    assert out["risk_source"] == "complexity" and out["revenue_at_risk"] == 50.0


def test_zero_billed_gives_zero_rate(spark):
    empty = claims(spark, [])
    out = kpis.executive_kpis(empty, empty, empty).first()
    assert out["total_billed"] == 0.0 and out["denial_rate"] == 0.0
    cards = measures.kpi_cards(empty).first()
    assert cards["denial_rate_pct"] == 0.0 and cards["total_billed"] == 0.0


def test_month_series_fills_gaps_and_first_change_is_zero(spark):
    days = [datetime.date(2020, 1, 5), datetime.date(2020, 1, 9), datetime.date(2020, 4, 2)]
    df = claims(spark, [row(i, "10", day=d) for i, d in enumerate(days)])
    got = [(r["month"], r["claim_count"], r["mom_change"]) for r in
           measures.mom_volume_change(df).orderBy("month").collect()]
    assert got == [(datetime.date(2020, 1, 1), 2, 0.0), (datetime.date(2020, 2, 1), 0, -1.0),
                   (datetime.date(2020, 3, 1), 0, 0.0), (datetime.date(2020, 4, 1), 1, 0.0)]


def test_histogram_counts_add_up_and_single_value_widens(spark):
    df = claims(spark, [row(i, str(v)) for i, v in enumerate([5, 5, 5])])
    bins = trends.payment_histogram(df).orderBy("bin").collect()
    assert len(bins) == 40 and sum(b["claim_count"] for b in bins) == 3
    assert bins[0]["bin_start"] == 4.5 and bins[-1]["bin_end"] == 5.5
    assert trends.payment_histogram(claims(spark, [row(1, "0")])).count() == 0


def test_chart_tables_skip_missing_columns(spark):
    df = claims(spark, [row(1, "10", "A"), row(2, "20")]).drop("clm_mdcr_non_pmt_rsn_cd")
    charts = {r["chart"] for r in trends.generate_chart_tables(df).collect()}
    assert charts == {"top_providers", "payment_distribution", "monthly_trend"}


class FlakyClient:
    """Made up for this test: answers from the request text and fails for claim C2."""

    def complete(self, system_message, user_message):
        if "C2" in user_message:
            raise RuntimeError("timeout")
        return "Root cause analysis: x\nAppeal letter: y for " + user_message.splitlines()[0]


def test_requests_and_drafts_keep_failures(spark):
    labeled = spark.createDataFrame(
        [(None, "C1", "High Risk / Fraud Flag", -0.5), ("B", "C2", "High Risk / Fraud Flag", -0.2)],
        "bene_id string, clm_id string, risk_category string, anomaly_severity double")
    claim_rows = spark.createDataFrame([(None, "C1", None, Decimal("1234.5")), ("B", "C2", "P9", Decimal("7"))],
                                       "bene_id string, clm_id string, prvdr_num string, clm_pmt_amt decimal(18,2)")
    requests = appeals.appeal_requests(labeled.orderBy("anomaly_severity"), claim_rows, 5)
    got = {r["claim_id"]: r for r in requests.collect()}
    assert got["C1"]["provider_id"] == "UNKNOWN" and got["C1"]["amount_text"] == "1,234.50"
    assert "1,234.50" in got["C1"]["user_message"] and "High Risk / Fraud Flag" in got["C1"]["user_message"]
    drafts = {r["claim_id"]: r for r in appeals.draft_appeals(requests, FlakyClient).collect()}
    assert drafts["C1"]["error"] is None and drafts["C1"]["documentation"].startswith("Root cause")
    assert drafts["C2"]["documentation"] is None and "timeout" in drafts["C2"]["error"]


def test_requests_from_flags_derived_from_the_same_claims(spark):
    claim_rows = spark.createDataFrame([("B", "C1", "P1", Decimal("10.00")), ("B", "C3", None, Decimal("99.90"))],
                                       "bene_id string, clm_id string, prvdr_num string, clm_pmt_amt decimal(18,2)")
    flagged = claim_rows.select("bene_id", "clm_id", claim_rows["clm_pmt_amt"].cast("double").alias("s")) \
        .withColumn("risk_category", F.lit("High Risk / Fraud Flag")).orderBy(F.desc("s"))
    got = appeals.appeal_requests(flagged, claim_rows, 1).collect()
    assert [(r["claim_id"], r["provider_id"], r["amount_text"]) for r in got] == [("C3", "UNKNOWN", "99.90")]


class CountingClient:
    """Made up for this test: a fixed reply for every request."""

    def complete(self, system_message, user_message):
        return "Root cause analysis: x\nAppeal letter: y"


def test_drafts_are_written_once_and_reread(spark):
    import os
    import tempfile

    from carelens.sources.exports import draft_appeals_once

    requests = spark.createDataFrame([("C1", "s", "u1"), ("C2", "s", "u2")],
                                     "claim_id string, system_message string, user_message string")
    out = os.path.join(tempfile.mkdtemp(prefix="carelens-drafts-"), "drafts")
    drafts = draft_appeals_once(requests, CountingClient, out)
    assert sorted(r["claim_id"] for r in drafts.collect()) == ["C1", "C2"]
    plan = drafts._jdf.queryExecution().executedPlan().toString()
    assert "MapInPandas" not in plan and "drafts" in plan
