"""One provider holding a third of all claims: results stay exact when AQE splits its partition."""

import random
from decimal import Decimal

import pytest

from carelens.operators import features, finance, measures

CLAIMS = ("bene_id string, clm_id string, prvdr_num string, clm_pmt_amt decimal(18,2), "
          "clm_utlztn_day_cnt int, line_item_count bigint, clm_mdcr_non_pmt_rsn_cd string, claim_type string")


@pytest.fixture()
def skewed(spark):
    rng = random.Random(5)
    rows = []
    for i in range(6000):
        hot = i % 3 == 0
        provider = "HOT" if hot else (None if i % 47 == 0 else f"P{rng.randint(0, 400):03d}")
        rows.append((f"B{i % 900}", f"C{i}", provider, Decimal(rng.randint(100, 99999)) / 100,
                     rng.randint(0, 20), rng.randint(1, 9), "A" if i % 11 == 0 else None, "Inpatient"))
    df = spark.createDataFrame(rows, CLAIMS).repartition(16)
    keys = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    saved = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield rows, df
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_provider_deviation_exact_under_skew_split(spark, skewed):
    rows, df = skewed
    got = {r["clm_id"]: r for r in features.provider_payment_deviation(df).collect()}
    by_provider = {}
    for r in rows:
        by_provider.setdefault(r[2] or "UNKNOWN_PROVIDER", []).append(float(r[3]))
    assert len(got) == len(rows)
    for r in rows:
        pays = by_provider[r[2] or "UNKNOWN_PROVIDER"]
        g = got[r[1]]
        assert g["provider_claim_count"] == len(pays)
        if len(pays) >= 3:
            assert abs(g["provider_payment_deviation"] - (float(r[3]) - sum(pays) / len(pays))) < 1e-6
        else:
            assert g["provider_payment_deviation"] is None


def test_top_providers_and_rank_under_skew(spark, skewed):
    rows, df = skewed
    top = finance.top_providers(df, 3).collect()
    assert top[0]["provider_id"] == "HOT" and top[0]["total_claims"] == 2000
    ranks = {r["provider_id"]: r["risk_rank"] for r in measures.provider_risk_rank(df).collect()}
    risk = {}
    for r in rows:
        if r[2] is not None:
            risk[r[2]] = risk.get(r[2], Decimal(0)) + (r[3] if r[6] is not None else Decimal(0))
    want = {p: 1 + sum(1 for v in risk.values() if v > x) for p, x in risk.items()}
    assert ranks == want
