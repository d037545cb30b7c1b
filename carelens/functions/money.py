"""Money arithmetic: exact decimal sums and half-away-from-zero rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Claim amounts are dollars with cents.
MONEY = "decimal(18,2)"


def round_half_away(c: Column, scale: int = 2) -> Column:
    """Round a decimal half away from zero, returned as a double.

    Spark's ``round`` on decimals rounds HALF_UP (away from zero), which is
    exact; the cast to double happens last.
    """
    return F.round(c, scale).cast("double")


def mean_half_away(total: Column, n: Column) -> Column:
    """``total / n`` rounded half away from zero to cents, exactly.

    ``total`` is a decimal sum with 2 places. The quotient is computed in
    integer cents, (2|S| + n) div 2n, so no intermediate rounding can move
    a value across a half-cent boundary. NULL when ``n`` is 0.
    """
    cents = (total * 100).cast("decimal(38,0)")
    n = n.cast("decimal(38,0)")
    a = (F.abs(cents) * 2 + n).cast("decimal(38,0)")
    b = (n * 2).cast("decimal(38,0)")
    # floor(a / b) without a rounded intermediate: subtract the remainder first
    whole = ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")
    signed = F.when(cents < 0, -whole).otherwise(whole)
    return F.when(n > 0, (signed / 100).cast("double"))


def to_double(c: Column) -> Column:
    return c.cast("double")
