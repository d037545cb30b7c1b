"""Parsing of raw extract text: null tokens, blanks, money, dates, counts, rounding.

All values below are made up for the tests, dirty on purpose.
"""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from carelens.functions.money import mean_half_away, round_half_away
from carelens.functions.text import (
    blank_to_null,
    null_tokens_to_null,
    parse_date,
    parse_decimal,
    parse_int_truncated,
)


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_null_tokens_are_exact(spark):
    values = ["", " ", "NA", "NULL", "N/A", "NaN", "None", "null", "na", "  ", "N A", "UNK", "x"]
    got = [r[0] for r in one_column(spark, values).select(null_tokens_to_null("v")).collect()]
    assert got == [None] * 8 + ["na", "  ", "N A", "UNK", "x"]


def test_blank_trims_spaces_only(spark):
    got = [r[0] for r in one_column(spark, [" A ", "   ", None, "\tB"]).select(blank_to_null("v")).collect()]
    assert got == ["A", None, None, "\tB"]


def test_money_parsing(spark):
    values = ["1234.56", "1234", " 1234.56 ", "-5", "NA", "", None, "12.345", "abc", "NaN"]
    got = [r[0] for r in one_column(spark, values).select(parse_decimal("v")).collect()]
    assert got == [Decimal("1234.56"), Decimal("1234.00"), Decimal("1234.56"), Decimal("-5.00"),
                   None, None, None, Decimal("12.35"), None, None]


def test_dates_two_layouts_any_month_case(spark):
    values = ["05-Mar-2019", "05-MAR-2019", "05-mar-2019", "2019-03-05", "31-Feb-2019",
              "00-Jan-2020", "5-Mar-2019", "2019-02-31", "", None, "03/05/2019"]
    got = [r[0] for r in one_column(spark, values).select(parse_date("v")).collect()]
    d = datetime.date(2019, 3, 5)
    assert got == [d, d, d, d] + [None] * 7


def test_day_counts_truncate(spark):
    values = ["4.0", "4", " 7 ", "3.9", "-2.5", "", "x", None]
    got = [r[0] for r in one_column(spark, values).select(parse_int_truncated("v")).collect()]
    assert got == [4, 4, 7, 3, -2, None, None, None]


def test_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("2.01"), 2), (Decimal("-2.01"), 2), (Decimal("1.00"), 3),
                                (Decimal("0.05"), 2), (Decimal("5.00"), 0)],
                               "t decimal(18,2), n long")
    got = [r[0] for r in df.select(mean_half_away(F.col("t"), F.col("n"))).collect()]
    # 1.005 -> 1.01, -1.005 -> -1.01, 0.3333 -> 0.33, 0.025 -> 0.03, n = 0 -> NULL
    assert got == [1.01, -1.01, 0.33, 0.03, None]
    halves = spark.createDataFrame([(Decimal("1.005"),), (Decimal("-1.005"),)], "x decimal(18,3)")
    assert [r[0] for r in halves.select(round_half_away(F.col("x"))).collect()] == [1.01, -1.01]
