"""Reports over a few claims made up for the test, against rows worked out by hand."""

from datetime import date
from decimal import Decimal

import pytest

from carelens.operators import anomaly_model, finance, journeys, kpis, measures

COLUMNS = ("bene_id string, clm_id string, prvdr_num string, clm_from_dt date, clm_pmt_amt decimal(18,2), "
           "clm_tot_chrg_amt decimal(18,2), clm_mdcr_non_pmt_rsn_cd string, line_item_count bigint, claim_type string")


def money(text):
    return None if text is None else Decimal(text)


def day(text):
    return None if text is None else date.fromisoformat(text)


@pytest.fixture(scope="module")
def claims(spark):
    rows = [("B1", "C1", "P1", "2024-01-10", "100.00", "200.00", "N1", 1, "Inpatient"),
            ("B1", "C2", "P1", "2024-01-20", "50.00", "100.00", None, 2, "Inpatient"),
            (None, "C3", "P2", "2024-04-05", "100.00", "100.00", "N1", 1, "SNF"),
            ("B2", "C4", "P2", "2024-04-06", None, "0.00", "n1", 1, "SNF"),
            ("B2", "C5", None, None, "10.00", None, "N1", 40, "HHA")]
    return spark.createDataFrame([(*r[:3], day(r[3]), money(r[4]), money(r[5]), *r[6:]) for r in rows], COLUMNS)


def rows(df):
    return sorted(tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_measures_by_setting(claims):
    assert rows(measures.measure_report(claims)) == [
        ("HHA", 0.0, 10.0, 10.0, 0.0, -10.0, 1, 1, 10.0),
        ("Inpatient", 300.0, 150.0, 100.0, 33.3333, 150.0, 1, 2, 75.0),
        ("SNF", 100.0, 100.0, 100.0, 100.0, 0.0, 2, 2, 50.0)]


def test_risk_by_code_and_provider(claims):
    assert rows(measures.risk_by_denial_code(claims)) == [("N1", 210.0, 3), ("n1", 0.0, 1)]
    assert rows(measures.provider_leakage_by_denial_code(claims)) == [
        ("N1", 1, "P1", 100.0, 1), ("N1", 2, "P2", 100.0, 1), ("n1", 1, "P2", 0.0, 1)]
    assert rows(measures.provider_leakage_by_denial_code(claims, limit=1)) == [("N1", 1, "P1", 100.0, 1), ("n1", 1, "P2", 0.0, 1)]
    assert rows(measures.provider_scorecard(claims)) == [
        ("P1", 2, 300.0, 150.0, 150.0, 100.0, 1, 1, 1), ("P2", 2, 100.0, 100.0, 0.0, 100.0, 2, 1, 1)]


def test_monthly_series_fill_their_gaps(claims):
    january, february, march, april = (date(2024, m, 1) for m in (1, 2, 3, 4))
    assert rows(measures.monthly_denial_trend(claims)) == [(january, 2, 33.3333), (february, 0, 0.0), (march, 0, 0.0), (april, 2, 100.0)]
    assert rows(measures.period_variance(claims)) == [
        (january, 100.0, 2, 0.0, 0.0), (february, 0.0, 0, -100.0, -100.0), (march, 0.0, 0, 0.0, 0.0), (april, 100.0, 2, 0.0, 0.0)]
    coded = claims.withColumn("denial_code", claims["clm_mdcr_non_pmt_rsn_cd"])
    assert rows(measures.monthly_denial_trend(coded.filter("denial_code is not null"), by=("denial_code",))) == [
        ("N1", january, 1, 50.0), ("N1", february, 0, 0.0), ("N1", march, 0, 0.0), ("N1", april, 1, 100.0), ("n1", april, 1, 0.0)]
    assert rows(measures.monthly_denial_trend(claims.limit(0))) == []


def test_complexity_exposure(claims):
    """The mean is 9 lines a claim."""
    none = claims.limit(0)
    assert rows(kpis.complexity_exposure(claims, none, factor=4)) == [(10.0, 1)]
    assert rows(kpis.complexity_exposure(claims, none)) == [(0.0, 0)]
    assert rows(kpis.complexity_exposure(none, none)) == [(0.0, 0)]


def test_drillthrough_keeps_claims_without_a_beneficiary(spark, claims):
    latest = spark.createDataFrame([("B2", 2024, "05", "1", 72)], "bene_id string, ref_year int, state_code string, sex_ident_cd string, age int")
    got = journeys.provider_drillthrough(claims, latest, "P2").select("clm_id", "bene_id", "claim_type", "state_code", "age")
    assert sorted(map(tuple, got.collect())) == [("C3", None, "SNF", None, None), ("C4", "B2", "SNF", "05", 72)]


def test_patient_journeys(spark):
    """30 days after an end still belong, 31 don't; a long stay holds later ones together."""
    rows_in = [("B1", "2024-01-01", "2024-01-05", "100.00", "Inpatient"), ("B1", "2024-02-04", None, "50.00", "SNF"),
               ("B1", "2024-03-06", "2024-03-01", None, "Hospice"), ("B1", "2024-03-06", None, None, "HHA"),
               ("B2", "2024-01-01", "2024-06-01", "1.00", "SNF"), ("B2", "2024-02-01", "2024-02-02", "1.00", "HHA"),
               ("B2", "2024-06-15", None, "1.50", "HHA"), (None, "2024-01-01", None, "9.00", "SNF"), ("B3", None, None, "9.00", "SNF")]
    df = spark.createDataFrame([(b, day(s), day(e), money(p), t) for b, s, e, p, t in rows_in],
                               "bene_id string, clm_from_dt date, clm_thru_dt date, clm_pmt_amt decimal(18,2), claim_type string")
    assert rows(journeys.patient_journeys(df)) == [
        ("B1", date(2024, 1, 1), date(2024, 2, 4), 2, ["Inpatient", "SNF"], 150.0),
        ("B1", date(2024, 3, 6), date(2024, 3, 6), 2, ["HHA", "Hospice"], 0.0),
        ("B2", date(2024, 1, 1), date(2024, 6, 15), 3, ["SNF", "HHA", "HHA"], 3.5)]


def test_stored_model_scores_new_claims(spark, tmp_path):
    schema = "bene_id string, clm_id string, prvdr_num string, clm_pmt_amt decimal(18,2), clm_utlztn_day_cnt int, line_item_count bigint"
    past = [(f"B{i}", f"C{i}", "P1", Decimal(100 + i), i % 5, i % 3) for i in range(101)]
    past += [("B1", "D1", "P2", Decimal(5), 1, 1), ("B1", "D2", "P2", Decimal(5), 1, 1)]
    anomaly_model.fit_model(spark.createDataFrame(past, schema), str(tmp_path / "model"), n_trees=20)
    new = spark.createDataFrame([("B1", "N1", "P1", Decimal(150), 2, 1), ("B1", "N2", "P1", Decimal(90000), 300, 80),
                                 ("B1", "N3", "P2", Decimal(5), 1, 1), ("B1", "N4", None, Decimal(5), 1, 1),
                                 ("B1", "N5", "P1", None, 1, 1)], schema)
    got = {r.clm_id: r for r in anomaly_model.score_claims(new, str(tmp_path / "model")).collect()}
    assert got.keys() == {"N1", "N2"}  # the others lack a payment or a provider with three past claims
    assert got["N1"].provider_payment_deviation == 0.0 and got["N2"].provider_payment_deviation == 89850.0
    assert (got["N1"].anomaly_score, got["N2"].anomaly_score) == (1, -1)
    alone = anomaly_model.score_claims(new.filter("clm_id = 'N2'"), str(tmp_path / "model")).collect()
    assert alone == [got["N2"]]


def test_subtotals_count_an_id_once_in_each_row(spark):
    made_up = [("2020", "SNF", "05", "1", "1.00"), ("2020", "SNF", None, "1", "2.00"), ("2020", "HHA", "05", "1", None), (None, "SNF", "05", "2", "0.10")]
    spend = spark.createDataFrame([(*r[:4], money(r[4])) for r in made_up], "claim_year string, claim_type string, state_code string, clm_id string, clm_pmt_amt decimal(18,2)")
    found = {(r.level, r.claim_year, r.claim_type, r.state_code): (r.total_claims, r.total_payment) for r in finance.spend_subtotals(spend).collect()}
    assert found == {
        (0, None, None, None): (2, 3.1), (1, "2020", None, None): (1, 3.0), (1, None, None, None): (1, 0.1),
        (2, "2020", "SNF", None): (1, 3.0), (2, "2020", "HHA", None): (1, None), (2, None, "SNF", None): (1, 0.1),
        (3, "2020", "SNF", "05"): (1, 1.0), (3, "2020", "SNF", None): (1, 2.0), (3, "2020", "HHA", "05"): (1, None), (3, None, "SNF", "05"): (1, 0.1)}
    by_type = finance.spend_subtotals(spend, ("claim_type",)).collect()
    assert sorted((r.level, r.claim_type or "", r.total_claims) for r in by_type) == [(0, "", 2), (1, "HHA", 1), (1, "SNF", 2)]
    assert finance.spend_subtotals(spend.limit(0)).count() == 0
