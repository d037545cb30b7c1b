"""Billing patterns and outlooks over a few claims made up for the test."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from carelens.operators import billing, deliveries, denial_model, runout
from carelens.streaming import activity

LINE = "bene_id string, clm_id string, clm_from_dt string, hcpcs_cd string, prncpal_dgns_cd string, clm_pmt_amt string, received_ts timestamp"


def lines(spark, *rows):
    """Lines of beneficiary, claim, start, procedure, diagnosis, payment and the month in which they were received."""
    return spark.createDataFrame([(*r[:6], datetime.fromisoformat(f"{r[6]}-15") if len(r) > 6 else datetime(2020, 1, 1)) for r in rows], LINE)


def test_double_billing(spark):
    one = lines(spark, ("B1", "C1", "2020-01-05", "99213", None, None), ("B1", " C1 ", "05-Jan-2020", " 99213", None, None), ("B1", "C2", "2020-01-06", "99213", None, None),
                ("B1", "C4", "2020-01-05", "a1", None, None), (None, "C5", "2020-01-05", "99213", None, None), ("B1", "C6", "31-Feb-2020", "99213", None, None))
    other = lines(spark, ("B1 ", "C3", "05-JAN-2020", "99213", None, None), ("B1", "C7", "2020-01-05", "A1", None, None), ("B1", " ", "2020-01-05", "99213", None, None))
    got = billing.double_billed_services({"snf": one, "dme": other}).collect()
    assert [tuple(r) for r in got] == [("B1", date(2020, 1, 5), "99213", 2, ["C1", "C3"])]


def test_code_pairs(spark):
    one = lines(spark, ("B1", "C1", "x", "P1", "D1", None), ("B1", "C1", "x", "P1 ", " ", None), ("B1", "C1", "x", "P2", None, None), ("B1", "C2", "x", "P1", "D1", None),
                ("B1", "C3", "x", " ", "D1", None), ("B1", "C4", "x", "P1", None, None), ("B1", "C5", None, "P1", "D1", None), (None, "C1", "x", "p1", "D1", None))
    got = {tuple(r)[:3]: r.share_pct for r in billing.frequent_code_pairs({"snf": one, "hha": one.limit(0)}, one_in=3).collect()}
    assert got == {("D1", "P1", 2): pytest.approx(200 / 3), ("D1", "P2", 1): pytest.approx(100 / 3), ("D1", "p1", 1): pytest.approx(100 / 3)}
    assert [tuple(r)[:3] for r in billing.frequent_code_pairs({"snf": one}, one_in=2).collect()] == [("D1", "P1", 2)]
    assert billing.frequent_code_pairs({"snf": one.limit(0)}).count() == 0


def test_payment_drift(spark):
    day = date(2020, 1, 1)
    rows = [("P1", day, "10.00"), ("P1", day, "20.00"), ("P1", day + timedelta(89), None), ("P1", day + timedelta(90), "30.00"), ("P1", day + timedelta(179), "5.00"),
            ("P2", day, "1.00"), ("P2", day + timedelta(1), "-1.00"), ("P2", day + timedelta(91), "7.00"), (None, day, "9.00"), ("P1", None, "9.00")]
    claims = spark.createDataFrame([(p, d, a and Decimal(a)) for p, d, a in rows], "prvdr_num string, clm_from_dt date, clm_pmt_amt decimal(18,2)")
    got = {(r.provider_id, (r.day - day).days): tuple(r)[2:] for r in billing.provider_payment_drift(claims).collect()}
    assert got == {("P1", 0): (2, 15.0, None, None), ("P1", 89): (3, 15.0, None, None), ("P1", 90): (2, 30.0, 15.0, 2.0), ("P1", 179): (2, 17.5, 15.0, 17.5 / 15),
                   ("P2", 0): (1, 1.0, None, None), ("P2", 1): (2, 0.0, None, None), ("P2", 91): (1, 7.0, 0.0, None)}


def test_claims_without_snapshot(spark):
    rows = [("SNF", b, f"C{i}", None, None, None) for i, b in enumerate(["B1", " B1", "B2", None, None, "b1"])]
    claims = spark.createDataFrame(rows, "claim_type string, bene_id string, clm_id string, prvdr_num string, clm_from_dt date, clm_pmt_amt decimal(18,2)")
    years = spark.createDataFrame([("B1 ", 2019), ("B1 ", 2019), ("B3", 2020)], "bene_id string, ref_year int")
    assert sorted(r.clm_id for r in billing.claims_without_snapshot(claims, years).collect()) == ["C2", "C3", "C4", "C5"]


def test_delivery_changes(spark):
    schema = "bene_id string, clm_id string, amount string, n int"
    old = [("B", "same", "1", 1), ("B", "same", None, 1), ("B", "gone", "1", 1), ("B", "fewer", "1", 1), ("B", "fewer", "1", 1), ("B", "null", None, 1), (None, None, "1", 1), ("B", "space", "1 ", 1)]
    new = [("B", "same", None, 1), ("B", "same", "1", 1), ("B", "fewer", "1", 1), ("B", "null", "", 1), (None, None, "1", 2), (None, None, "1", 1), ("B", "space", "1", 1), (None, "new", "1", 1)]
    earlier, later = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema).select("n", "amount", "clm_id", "bene_id")
    want = {("B", "gone", "removed", 0, 1), ("B", "fewer", "revised", 0, 1), ("B", "null", "revised", 1, 1), (None, None, "revised", 1, 0), ("B", "space", "revised", 1, 1), (None, "new", "added", 1, 0)}
    assert set(map(tuple, deliveries.delivery_changes(earlier, later).collect())) == want
    swapped = {"added": "removed", "removed": "added", "revised": "revised"}
    assert set(map(tuple, deliveries.delivery_changes(later, earlier).collect())) == {(b, c, swapped[x], less, more) for b, c, x, more, less in want}
    with pytest.raises(ValueError, match="different columns"):
        deliveries.delivery_changes(earlier, later.drop("n"))


def test_runout_by_hand(spark):
    """January doubles from its first to its second month and stays; half of February's payments are still to come."""
    rows = [("B", "1", "2020-01-05", None, None, "100", "2020-01"), ("B", "1", "2020-01-05", None, None, "100", "2020-03"), ("B", "2", "2020-01-09", None, None, "100", "2020-02"),
            ("B", "3", "2020-02-09", None, None, "60", "2020-02"), ("B", "4", "2020-02-09", None, None, "40", "2020-03"), ("B", "5", "2020-03-01", None, None, "50", "2020-02"),
            ("B", "6", "2020-03-01", None, None, "7", "2020-09"), ("B", "7", "2020-04-01", None, None, "7", "2020-04"), ("B", "8", "31-Feb-2020", None, None, "7", "2020-04")]
    got = runout.payment_runout(runout.payment_delays({"snf": lines(spark, *rows)}), date(2020, 3, 1)).orderBy("service_month").collect()
    growth = (200 + 100) / (100 + 60)
    assert [tuple(r) for r in got] == [(date(2020, 1, 1), 200.0, 200.0, 200.0), (date(2020, 2, 1), 100.0, 100.0, 100.0), (date(2020, 3, 1), 50.0, 50.0 * growth, 57.0)]
    assert runout.payment_runout(runout.payment_delays({"snf": lines(spark, *rows).limit(0)})).count() == 0


def test_active_beneficiaries_stay_within_the_error(spark, tmp_path):
    rng = random.Random(2)
    claims = [(f"B{rng.randint(0, 20000)}", date(2018 + n // 12, n % 12 + 1, 5)) for n in range(20) if n not in (3, 4) for _ in range(3000)]
    frame = spark.createDataFrame([*claims, (None, date(2017, 1, 1)), ("B1", None)], "bene_id string, clm_from_dt date")
    store = str(tmp_path / "months")
    assert activity.active_beneficiaries(spark, store).count() == 0
    activity.add_claims(frame.filter("clm_from_dt < '2019-08-01' or clm_from_dt is null"), store, 0)
    before = activity.active_beneficiaries(spark, store).orderBy("month").collect()
    for _ in range(2):  # the second time changes nothing
        activity.add_claims(frame.filter("clm_from_dt >= '2019-08-01'"), store, 1)
    after = activity.active_beneficiaries(spark, store).orderBy("month").collect()
    assert len(after) == 20 and after[:len(before)] == before
    for row in after:
        number = row.month.year * 12 + row.month.month
        exact = len({b for b, d in claims if 0 <= number - d.year * 12 - d.month < 12})
        assert abs(row.active_beneficiaries - exact) <= 0.04 * exact  # five standard errors


def test_denial_model_learns_and_is_kept(spark, tmp_path):
    rng = random.Random(3)
    schema = ("claim_type string, bene_id string, clm_id string, prvdr_num string, clm_from_dt date, clm_thru_dt date, clm_pmt_amt decimal(18,2), "
              "clm_tot_chrg_amt decimal(18,2), clm_mdcr_non_pmt_rsn_cd string, prncpal_dgns_cd string, line_item_count long")

    def claim(i, denied=None, paid=None):
        kind, provider = rng.choice(["SNF", "HHA"]), rng.choice(["P1", "P2", None])
        share = (0.5 if kind == "SNF" else 0.05) + (0.4 if provider == "P1" else 0)
        code = denied if denied is not None else "N" if rng.random() < share else None
        return kind, "B1", f"C{i}", provider, date(2020, 1, 1), None, paid, Decimal(100), code, rng.choice(["D1", None]), 1

    denial_model.fit_denial_model(spark.createDataFrame([claim(i) for i in range(3000)], schema), str(tmp_path / "model"))
    new = [claim(i) for i in range(200)] + [("Hospice", None, "odd", "never seen", None, None, None, None, None, "new", 1)]
    rows = denial_model.score_denials(spark.createDataFrame(new, schema), str(tmp_path / "model")).collect()
    assert len(rows) == 201 and all(0 <= r.denial_probability <= 1 for r in rows)
    likely = {(c[0], c[3]): r.denial_probability for c, r in zip(new, rows)}
    assert likely["SNF", "P1"] > likely["SNF", "P2"] > likely["HHA", "P2"]
    changed = [(*c[:6], Decimal(5), c[7], "X", *c[9:]) for c in new[:50]]
    again = denial_model.score_denials(spark.createDataFrame(changed, schema), str(tmp_path / "model")).collect()
    assert [r.denial_probability for r in again] == [r.denial_probability for r in rows[:50]]
    with pytest.raises(ValueError, match="no past claims"):
        denial_model.fit_denial_model(spark.createDataFrame([], schema), str(tmp_path / "none"))
