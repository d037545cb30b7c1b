"""Property checks of the exact rounding and the date parser against Python's own arithmetic."""

import datetime
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carelens.functions.money import mean_half_away
from carelens.functions.text import parse_date

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def python_mean(total: Decimal, n: int) -> float:
    exact = total / Decimal(n)
    sign = -1 if exact < 0 else 1
    return float(sign * abs(exact).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10 ** 12, 10 ** 12), st.integers(1, 10 ** 6)), min_size=50, max_size=200))
def test_mean_rounds_like_decimal_arithmetic(spark, pairs):
    rows = [(Decimal(c) / 100, n) for c, n in pairs]
    df = spark.createDataFrame(rows, "t decimal(18,2), n long")
    got = [r[0] for r in df.select(mean_half_away(F.col("t"), F.col("n"))).collect()]
    assert got == [python_mean(t, n) for t, n in rows]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 31), st.integers(1, 12), st.integers(1990, 2030),
                          st.sampled_from(["title", "upper", "lower", "iso"])), min_size=50, max_size=200))
def test_dates_parse_like_python(spark, parts):
    texts, want = [], []
    for day, month, year, form in parts:
        name = MONTHS[month - 1]
        text = {"title": f"{day:02d}-{name}-{year}", "upper": f"{day:02d}-{name.upper()}-{year}",
                "lower": f"{day:02d}-{name.lower()}-{year}", "iso": f"{year}-{month:02d}-{day:02d}"}[form]
        try:
            expected = datetime.date(year, month, day)
        except ValueError:
            expected = None
        texts.append((text,))
        want.append(expected)
    df = spark.createDataFrame(texts, "v string")
    assert [r[0] for r in df.select(parse_date("v")).collect()] == want
