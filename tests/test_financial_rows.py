"""Financial and beneficiary reports over a few rows made up for the test, against rows worked out by hand."""

from datetime import date
from decimal import Decimal

from carelens.operators import finance, journeys

MONEY = "decimal(18,2)"


def frame(spark, columns, *rows):
    """Rows under ``columns``; a column named with a trailing $ holds money, given as text."""
    names = columns.split(", ")
    schema = ", ".join(f"{n.split()[0][:-1]} {MONEY}" if n.endswith("$") else n for n in names)
    return spark.createDataFrame([tuple(Decimal(v) if n.endswith("$") and v is not None else v for n, v in zip(names, r)) for r in rows], schema)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_complex_claims_lie_strictly_above_five_means(spark):
    columns = "claim_type string, bene_id string, clm_id string, prvdr_num string, line_item_count long, clm_pmt_amt$"
    plain = [(t, "B", f"{t}{i}", "P", 1, "1.00") for t in ("SNF", "HHA") for i in range(9)]
    claims = frame(spark, columns, *plain, ("SNF", "B", "over", "P", 11, None), ("HHA", "B", "equal", "P", 9, "2.00"), ("HHA", "B", "nobody", None, 900, "2.00"))
    assert rows(finance.high_complexity_claims(claims)) == [("SNF", "over", "P", 11, None, "High Line-Item Complexity")]


def test_equipment_carriers_round_half_cents_away_from_zero_and_break_ties_by_name(spark):
    dme = frame(spark, "carr_num string, clm_id string, clm_pmt_amt$", ("b", "1", "0.01"), ("b", "1", "0.02"), ("b", "2", None), ("a", "3", "0.03"),
                ("c", "4", "-0.01"), ("c", "5", "-0.02"), ("d", "6", None), (None, "7", "99.00"))
    assert rows(finance.top_dme_suppliers(dme)) == [("a", 1, 0.03, 0.03), ("b", 2, 0.03, 0.02), ("c", 2, -0.03, -0.02), ("d", 1, None, None)]
    assert len(rows(finance.top_dme_suppliers(dme, 2))) == 2


DRUGS = "pde_id string, bene_id string, srvc_dt date, tot_rx_cst_amt$, cvrd_d_plan_pd_amt$, ptnt_pay_amt$"


def test_drug_costs_count_repeated_rows_but_not_their_ids(spark):
    day = date(2020, 12, 31)
    events = frame(spark, DRUGS, ("1", "B", day, "0.01", "5.00", None), ("1", "B", day, "0.01", "5.00", None), ("2", None, None, None, None, "1.50"), ("3", "B", date(2021, 1, 1), "0.03", None, None),
                   ("4", "B", day, "0.01", None, None))
    # 0.06 over four priced rows is 0.015.
    assert rows(finance.drug_cost_overview(events)) == [(4, 1, 0.06, 10.0, 1.5, 0.02)]
    assert sorted(rows(finance.drug_cost_by_beneficiary_year(events)), key=str) == [
        ("B", "2020", 2, 0.03, 10.0, 0.0), ("B", "2021", 1, 0.03, 0.0, 0.0), (None, None, 1, 0.0, 0.0, 1.5)]


def test_state_comes_from_the_snapshot_of_the_claims_own_year(spark):
    claims = frame(spark, "bene_id string, clm_id string, clm_from_dt date, clm_pmt_amt$, claim_type string", ("B", "1", date(2020, 1, 1), "1.00", "SNF"), ("C", "1", date(2020, 5, 1), "2.00", "SNF"),
                   ("B", "2", date(2021, 1, 1), "4.00", "SNF"), ("B", "3", date(2022, 1, 1), None, "SNF"), (None, "4", date(2020, 1, 1), "8.00", "SNF"), ("B", "5", None, "16.00", "DME"))
    snapshots = frame(spark, "bene_id string, ref_year int, state_code string", ("B", 2020, "05"), ("B", 2020, "05"), ("C", 2020, "05"), ("B", 2021, "06"))
    assert sorted(rows(finance.state_yearly_spend(claims, snapshots)), key=str) == [
        ("05", "2020", "SNF", 1, 3.0), ("06", "2021", "SNF", 1, 4.0), (None, "2020", "SNF", 1, 8.0), (None, "2022", "SNF", 1, None), (None, None, "DME", 1, 16.0)]


def test_revenue_gap_is_taken_before_rounding_and_ranks_missing_providers_last_in_a_tie(spark):
    columns = "prvdr_num string, clm_pmt_amt$, clm_tot_chrg_amt$"
    claims = {"inpatient": frame(spark, columns, ("P", "10.00", "30.00"), ("P", None, "5.00"), (None, "1.00", "26.00"), ("Q", "3.00", None)), "snf": frame(spark, columns, ("P", "0.00", "25.00"), ("R", "9.00", "1.00"))}
    assert rows(finance.provider_revenue_gap(claims)) == [
        ("P", "Inpatient", 2, 35.0, 10.0, 25.0), ("P", "SNF", 1, 25.0, 0.0, 25.0), (None, "Inpatient", 1, 26.0, 1.0, 25.0), ("R", "SNF", 1, 1.0, 9.0, -8.0), ("Q", "Inpatient", 1, None, 3.0, None)]


DENIED = "bene_id string, clm_id string, clm_mdcr_non_pmt_rsn_cd string, clm_pmt_amt$, clm_from_dt date"


def test_denial_codes_keep_their_case_and_details_need_a_snapshot(spark):
    day = date(2020, 1, 1)
    claims = frame(spark, DENIED, ("B", "2", "n", "5.00", day), ("B", "1", "N", "5.00", day), ("C", "3", "N", None, None), ("X", "4", "A", "9.00", day), ("B", "5", None, "99.00", day))
    assert rows(finance.top_denial_codes(claims)) == [("N", 2), ("A", 1), ("n", 1)]
    latest = frame(spark, "bene_id string, ref_year int, state_code string, sex_ident_cd string, age int", ("B", 2021, "05", "1", 70), ("C", 2020, "06", None, None))
    assert rows(journeys.denied_claim_details(claims, latest)) == [("B", "1", 70, "1", "N", 5.0, day), ("B", "1", 70, "2", "n", 5.0, day), ("C", None, None, "3", "N", None, None)]


def test_care_summary_has_everyone_with_a_cost_row(spark):
    ledger = frame(spark, "bene_id string, source string, total_cost$", ("B", "Institutional", "10.00"), ("B", "PDE", "0.10"), ("B", "PDE", "0.10"), ("C", "DME", None), (None, "DME", "7.00"))
    stays = frame(spark, "bene_id string, clm_id string", ("B", "1"), ("B", "2"), (None, "3"))
    transfers = frame(spark, "patient_id string, inpatient_claim string", ("B", "1"), ("B", "1"), ("B", "2"))
    latest = frame(spark, "bene_id string, state_code string, sex_ident_cd string", ("B", "05", "2"), ("D", "06", "1"))
    assert sorted(rows(journeys.beneficiary_care_summary(ledger, stays, transfers, latest))) == [
        ("B", 2, 3, 10.0, 0.0, 0.2, 10.2, "05", "2"), ("C", 0, 0, 0.0, 0.0, 0.0, 0.0, None, None)]
