"""Distributed rank and exact quantile against brute force, ties and skew included."""

import random
from decimal import Decimal

import numpy as np
import pytest

from carelens.operators.quantiles import approx_quantile, exact_quantile
from carelens.operators.ranking import competition_rank_desc


def brute_rank(values):
    return [1 + sum(1 for w in values if w > v) for v in values]


def test_competition_rank_matches_brute_force_with_heavy_ties(spark):
    rng = random.Random(7)
    # most providers share 0, a few ties elsewhere, one very large value
    values = [Decimal(0)] * 300 + [Decimal(rng.randint(1, 40)) for _ in range(200)] + [Decimal(10 ** 9)]
    rows = [(f"P{i:04d}", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "provider_id string, risk decimal(28,2)").repartition(7)
    got = {r["provider_id"]: r["rank"] for r in competition_rank_desc(df, "risk", "rank", ranges=8).collect()}
    want = dict(zip([r[0] for r in rows], brute_rank(values)))
    assert got == want


def test_competition_rank_single_value(spark):
    df = spark.createDataFrame([("a", Decimal(5)), ("b", Decimal(5))], "provider_id string, risk decimal(10,2)")
    assert sorted(r["rank"] for r in competition_rank_desc(df, "risk").collect()) == [1, 1]


def test_exact_quantile_matches_linear_interpolation(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.normal(size=3000), np.full(500, 1.5), rng.exponential(size=1500)])
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(5)
    for p in (0.0, 0.03, 0.5, 0.97, 1.0):
        got = exact_quantile(df, "x", p, accuracy=100)
        assert abs(got - float(np.quantile(values, p))) < 1e-12, p


def test_exact_quantile_of_heavily_tied_values(spark):
    """Ranks on the border between two repeated values, also with rare values around them."""
    for values in ([0.0, 1.0] * 3000, [1.0] * 999 + [2.0] * 1001, [5.0] * 50, [0.0] * 500 + [0.5] + [1.0] * 499, [-1.0, *[0.0] * 998, 7.0]):
        df = spark.createDataFrame([(v,) for v in values], "x double").repartition(3)
        for p in (0.03, 0.4995, 0.5, 0.999):
            assert exact_quantile(df, "x", p, accuracy=100) == pytest.approx(float(np.quantile(values, p))), (values[:3], p)


def test_exact_quantile_empty_and_single(spark):
    empty = spark.createDataFrame([], "x double")
    assert exact_quantile(empty, "x", 0.03) is None
    one = spark.createDataFrame([(4.0,)], "x double")
    assert exact_quantile(one, "x", 0.03) == 4.0


def test_approx_quantile_rank_error_is_bounded(spark):
    rng = np.random.default_rng(5)
    values = np.sort(rng.normal(size=20000))
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    q = approx_quantile(df, "x", 0.03)
    rank = int(np.searchsorted(values, q))
    assert abs(rank - 0.03 * (len(values) - 1)) <= 0.001 * len(values)
