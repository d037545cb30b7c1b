"""Band join and beneficiary joins against brute force on hand-built claims."""

import datetime
import itertools
import random

from carelens.operators import journeys, union

D0 = datetime.date(2019, 1, 1)


def test_post_acute_transfers_matches_all_pairs(spark):
    rng = random.Random(11)
    stays, snfs = [], []
    for i in range(300):
        bene = rng.choice(["B1", "B2", "B3", None])
        thru = D0 + datetime.timedelta(days=rng.randint(0, 400))
        stays.append((bene, f"I{i}", None if i % 37 == 0 else thru))
    for i in range(300):
        bene = rng.choice(["B1", "B2", "B3", None])
        start = D0 + datetime.timedelta(days=rng.randint(0, 430))
        snfs.append((bene, f"S{i}", None if i % 41 == 0 else start))
    inpatient = spark.createDataFrame(stays, "bene_id string, clm_id string, clm_thru_dt date")
    snf = spark.createDataFrame(snfs, "bene_id string, clm_id string, clm_from_dt date")
    got = sorted((r["patient_id"], r["inpatient_claim"], r["snf_claim"])
                 for r in journeys.post_acute_transfers(inpatient, snf).collect())
    want = sorted(
        (a[0], a[1], b[1]) for a, b in itertools.product(stays, snfs)
        if a[0] is not None and a[0] == b[0] and a[2] is not None and b[2] is not None
        and a[2] <= b[2] <= a[2] + datetime.timedelta(days=30)
    )
    assert got == want
    # both ends of the window are included
    edge = [(a, b) for a, b in itertools.product(stays, snfs)
            if a[0] and a[0] == b[0] and a[2] and b[2] and (b[2] - a[2]).days in (0, 30)]
    assert edge, "test data should exercise the window ends"


def test_latest_snapshot_takes_largest_year_and_parses_age(spark):
    rows = [("B1", 2019, "01", "70", "1"), ("B1", 2021, "05", "72.0", "1"), ("B1", 2021, "05", "72.0", "1"),
            ("B2", 2018, "03", "", "2")]
    df = spark.createDataFrame(rows, "bene_id string, ref_year int, state_code string, age_at_end_ref_yr string, "
                                     "sex_ident_cd string")
    got = {r["bene_id"]: r for r in union.latest_snapshot(df).collect()}
    assert got["B1"]["ref_year"] == 2021 and got["B1"]["state_code"] == "05" and got["B1"]["age"] == 72
    assert got["B2"]["age"] is None


def test_left_join_keeps_unidentified_claims_aside(spark):
    claims = spark.createDataFrame([("B1", "C1"), (None, "C2"), ("B9", "C3")], "bene_id string, clm_id string")
    benes = spark.createDataFrame([("B1", "05")], "bene_id string, state_code string")
    got = sorted((r["clm_id"], r["state_code"]) for r in union.left_join_beneficiary(claims, benes).collect())
    assert got == [("C1", "05"), ("C2", None), ("C3", None)]


def test_yearly_join_inflates_admissions_and_latest_does_not(spark):
    from decimal import Decimal

    from carelens.operators import journeys as j

    claims = spark.createDataFrame([("B1", "C1", Decimal("10.00")), ("B1", "C2", Decimal("5.00"))],
                                   "bene_id string, clm_id string, clm_pmt_amt decimal(18,2)")
    years = spark.createDataFrame([("B1", 2019, "01", "70", "1"), ("B1", 2020, "01", "71", "1"),
                                   ("B1", 2021, "01", "72", "1")],
                                  "bene_id string, ref_year int, state_code string, age_at_end_ref_yr string, "
                                  "sex_ident_cd string")
    latest = j.admissions_by_patient(claims, union.latest_snapshot(years)).first()
    assert (latest["total_hospital_admissions"], latest["total_cost_of_care"]) == (2, 15.0)
    literal = j.admissions_by_patient(claims, None, all_snapshots=years).first()
    assert (literal["total_hospital_admissions"], literal["total_cost_of_care"]) == (6, 45.0)
