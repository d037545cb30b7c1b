"""Hospital stays made up for the test, against plain Python."""

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from carelens.operators import stays

SCHEMA = "bene_id string, clm_id string, prvdr_num string, clm_from_dt date, clm_thru_dt date"
FIRST = date(2020, 1, 1)


@pytest.fixture(scope="module")
def claims():
    """Half of the claims belong to one patient and one hospital; dates and ids are missing or reversed here and there."""
    rng = random.Random(4)
    rows = []
    for i in range(600):
        start = FIRST + timedelta(days=rng.randint(0, 200))
        rows.append((rng.choice(["B1", "B1", "B1", "B2", "B3", " B3", None]), f"C{i}", rng.choice(["P1", "P1", "P2", None]), rng.choice([start] * 20 + [None]),
                     rng.choice([start + timedelta(days=rng.randint(-3, 12)), None, start])))
    return rows


@pytest.fixture(scope="module")
def inpatient(spark, claims):
    return spark.createDataFrame(claims, SCHEMA).repartition(5)


def test_daily_census(inpatient, claims):
    beds = defaultdict(set)
    for bene, claim, provider, start, end in claims:
        if provider and start:
            for n in range(max(1, (end - start).days if end else 1)):
                beds[provider, start + timedelta(days=n)].add(bene or ("", claim))
    got = {(r.provider_id, r.day): r.patients for r in stays.daily_census(inpatient).collect()}
    assert got == {key: len(patients) for key, patients in beds.items()}


def test_a_stay_cut_in_two_changes_no_census(spark):
    day = [FIRST + timedelta(days=n) for n in range(8)]
    whole = spark.createDataFrame([("B1", "C1", "P1", day[0], day[7])], SCHEMA)
    parts = spark.createDataFrame([("B1", "C1", "P1", day[0], day[3]), ("B1", "C2", "P1", day[3], day[7])], SCHEMA)
    rows = sorted(map(tuple, stays.daily_census(whole).collect()))
    assert rows == sorted(map(tuple, stays.daily_census(parts).collect())) == [("P1", d, 1) for d in day[:7]]


def test_readmissions(inpatient, claims):
    known = [c for c in claims if c[0] and c[3] and c[4]]
    want = defaultdict(lambda: [0, 0])
    for c in known:
        if c[2]:
            want[c[2]][0] += 1
            want[c[2]][1] += any(o is not c and o[0] == c[0] and 1 <= (o[3] - c[4]).days <= 30 for o in known)
    got = {r.provider_id: [r.discharges, r.readmitted] for r in stays.hospital_readmissions(inpatient).collect()}
    assert got == dict(want)


def test_readmission_bounds(spark):
    """The day of discharge and the 31st day don't count; a stay with reversed dates isn't its own readmission."""
    at = [FIRST + timedelta(days=n) for n in range(60)]
    rows = [("A", "1", "P1", at[0], at[2]), ("A", "2", "P2", at[2], at[3]), ("A", "3", None, at[33], at[34]), ("B", "4", "P3", at[9], at[2])]
    got = {r.provider_id: r.readmission_rate_pct for r in stays.hospital_readmissions(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"P1": 0.0, "P2": 100.0, "P3": 0.0}


def test_last_fill(spark, inpatient, claims):
    rng = random.Random(8)
    fills = [(rng.choice(["B1", "B2 ", "B3", "", None]), rng.choice(["E1", "E2", "E3"]), rng.choice([None, FIRST + timedelta(days=rng.randint(-5, 150))]),
              rng.choice(["0001", "0002", None])) for _ in range(150)]
    events = spark.createDataFrame(fills + fills[:20], "bene_id string, pde_id string, srvc_dt date, prod_srvc_id string")
    want = {}
    for bene, claim, _, start, _ in claims:
        before = [f for f in fills if bene and f[0] and f[0].strip() == bene.strip() and start and f[2] and f[2] < start]
        best = min(before, key=lambda f: (-f[2].toordinal(), f[1], f[3] is None, f[3] or ""), default=None)
        want[claim] = (bene, start, *((best[2], best[1], best[3], (start - best[2]).days) if best else (None,) * 4))
    rows = stays.last_fill_before_admission(inpatient, events).collect()
    assert len(rows) == len(claims)
    assert {r.clm_id: (r.bene_id, r.clm_from_dt, r.last_fill_date, r.pde_id, r.prod_srvc_id, r.days_since_fill) for r in rows} == want


def test_no_claims(spark, inpatient):
    none = inpatient.limit(0)
    events = spark.createDataFrame([], "bene_id string, pde_id string, srvc_dt date, prod_srvc_id string")
    assert stays.daily_census(none).count() == stays.hospital_readmissions(none).count() == stays.last_fill_before_admission(none, events).count() == 0
