"""Claim collapse and line cleaning on hand-written lines, dirt included."""

from decimal import Decimal

import datetime

from carelens.operators import cleaning, collapse

LINE_SCHEMA = ("bene_id string, clm_id string, clm_line_num string, clm_from_dt string, clm_thru_dt string, "
               "prvdr_num string, clm_pmt_amt string, clm_tot_chrg_amt string, clm_mdcr_non_pmt_rsn_cd string, "
               "clm_utlztn_day_cnt string, prncpal_dgns_cd string, clm_drg_cd string, ptnt_dschrg_stus_cd string")


def lines(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_collapse_converts_before_max_and_counts_kept_lines(spark):
    # made-up claim lines with deliberately dirty values
    rows = [
        ("B1", "C1", "1", "05-Mar-2019", "07-Mar-2019", " ", "9.00", "20", " A ", "2.0", "D1", "001", "01"),
        ("B1", "C1", "2", "05-Mar-2019", "2019-03-07", "P001", "100.00", "20", "", "2", "D1", "001", "01"),
        ("B1", "C1", "3", "05-Mar-2019", "07-Mar-2019", "P001", "100.00", "20", None, "", "D1", "001", "01"),
        ("B1", "C1", "4", " ", "07-Mar-2019", "P001", "500.00", "20", None, "9", "D1", "001", "01"),  # no date
        ("B1", " ", "1", "05-Mar-2019", "07-Mar-2019", "P001", "1.00", "1", None, "1", "D1", "001", "01"),
        (None, "C2", "1", "31-Feb-2019", None, None, "NA", None, None, None, None, None, None),
        (None, "C2", "1", "31-Feb-2019", None, None, "-3", None, None, None, None, None, None),
    ]
    out = {r["clm_id"]: r for r in collapse.collapse_inpatient(lines(spark, rows)).collect()}
    assert set(out) == {"C1", "C2"}
    c1 = out["C1"]
    assert c1["clm_pmt_amt"] == Decimal("100.00")
    assert c1["prvdr_num"] == "P001"
    assert c1["clm_mdcr_non_pmt_rsn_cd"] == "A"
    assert c1["clm_utlztn_day_cnt"] == 2
    assert c1["clm_from_dt"] == datetime.date(2019, 3, 5)
    assert c1["clm_thru_dt"] == datetime.date(2019, 3, 7)
    assert c1["line_item_count"] == 3
    c2 = out["C2"]
    assert c2["bene_id"] is None and c2["clm_from_dt"] is None
    assert c2["clm_pmt_amt"] == Decimal("-3.00") and c2["line_item_count"] == 2


def test_collapse_line_count_survives_repartitioning(spark):
    rows = [("B", f"C{i % 7}", str(i), "01-Jan-2020", "02-Jan-2020", "P1", "10", "20", None, "1", "D", "1", "1")
            for i in range(200)]
    df = lines(spark, rows)
    a = sorted(collapse.collapse_inpatient(df).collect())
    b = sorted(collapse.collapse_inpatient(df.repartition(13)).collect())
    assert a == b
    assert sum(r["line_item_count"] for r in a) == 200


def test_clean_claim_lines_merges_dirt_and_is_idempotent(spark):
    schema = ("bene_id string, clm_id string, clm_from_dt string, clm_pmt_amt string, "
              "clm_tot_chrg_amt string, nch_prmry_pyr_clm_pd_amt string, hcpcs_cd string")
    # made-up claim lines with deliberately dirty values
    rows = [
        ("B", "C", "05-Mar-2019", "100.00", "200", "0", "X1"),
        ("B", "C", "2019-03-05", " 100.00 ", "200.00", "NA", "X1"),   # same line after cleaning
        ("B", "NULL", "05-Mar-2019", "1", "1", "1", "X1"),             # no claim id
        ("B", "C", "05-Mar-2019", "-5", "UNK", None, "X2"),            # negatives and junk to 0
    ]
    df = spark.createDataFrame(rows, schema)
    once = cleaning.clean_claim_lines(df)
    got = sorted(once.collect(), key=lambda r: r["hcpcs_cd"])
    assert len(got) == 2
    assert got[0]["clm_pmt_amt"] == Decimal("100.00") and got[0]["nch_prmry_pyr_clm_pd_amt"] == Decimal("0.00")
    assert got[1]["clm_pmt_amt"] == Decimal("0.00") and got[1]["clm_tot_chrg_amt"] == Decimal("0.00")
    twice = cleaning.clean_claim_lines(once)
    assert sorted(twice.collect()) == sorted(once.collect())


def test_clean_drug_events_keeps_repeats_and_leading_zeros(spark):
    schema = ("pde_id string, bene_id string, srvc_dt string, prod_srvc_id string, qty_dspnsd_num string, "
              "days_suply_num string, tot_rx_cst_amt string, cvrd_d_plan_pd_amt string, ptnt_pay_amt string, "
              "brnd_gnrc_cd string")
    row = ("P1", "B", "05-Mar-2019", "00000050935", "7.5", "30.0", "10.00", "8.00", "2.00", "G")
    df = spark.createDataFrame([row, row, (" ",) + row[1:], ("P2", "B", "") + row[3:]], schema)
    got = cleaning.clean_drug_events(df).collect()
    assert len(got) == 2
    assert got[0]["prod_srvc_id"] == "00000050935" and got[0]["qty_dspnsd_num"] == 7.5
    assert got[0]["days_suply_num"] == 30


def test_stack_beneficiary_years_matches_columns_by_name(spark):
    y1 = spark.createDataFrame([("B1", "01")], "bene_id string, state_code string")
    y2 = spark.createDataFrame([("05", "B1", "1")], "state_code string, bene_id string, sex_ident_cd string")
    out = cleaning.stack_beneficiary_years({2016: y2, 2015: y1})
    rows = sorted((r["ref_year"], r["bene_id"], r["state_code"], r["sex_ident_cd"]) for r in out.collect())
    assert rows == [(2015, "B1", "01", None), (2016, "B1", "05", "1")]
