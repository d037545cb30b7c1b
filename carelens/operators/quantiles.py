"""Exact and approximate quantiles without sorting everything in one task.

Spark's exact ``percentile`` aggregate merges every value of the column into
one buffer, which does not scale. :func:`exact_quantile` instead narrows an
open interval around the wanted rank: each pass takes two approximate
quantiles near the rank and counts exactly how many values lie below, at,
between and above them. The rank falls on one of the two values, which is
the answer, or into an interval that holds neither, so every pass leaves
fewer distinct values and the search ends whatever the ties.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _value_at_rank(values: DataFrame, col: str, rank: int, n: int, accuracy: int) -> float:
    """The value at ``rank``, counted from 0, of ``n`` values that hold no null."""
    c, inside = F.col(col), values
    low = high = None
    while True:
        near = 4.0 / accuracy
        at = rank / max(n - 1, 1)
        a, b = inside.agg(F.percentile_approx(c, [max(at - near, 0.0), min(at + near, 1.0)], accuracy)).first()[0]
        below, at_a, between, at_b = inside.agg(
            F.count_if(c < F.lit(a)), F.count_if(c == F.lit(a)),
            F.count_if((c > F.lit(a)) & (c < F.lit(b))), F.count_if((c == F.lit(b)) & (c > F.lit(a)))).first()
        if rank < below:
            high, n = a, below
        elif rank < below + at_a:
            return float(a)
        elif rank < below + at_a + between:
            low, high, rank, n = a, b, rank - below - at_a, between
        elif rank < below + at_a + between + at_b:
            return float(b)
        else:
            gone = below + at_a + between + at_b
            low, rank, n = b, rank - gone, n - gone
        inside = values
        if low is not None:
            inside = inside.filter(c > F.lit(low))
        if high is not None:
            inside = inside.filter(c < F.lit(high))


def exact_quantile(df: DataFrame, col: str, p: float, accuracy: int = 10000) -> float | None:
    """The ``p`` quantile of the non-null values of ``col``, interpolated linearly
    between the values at the closest ranks (position ``p * (n - 1)`` from 0),
    as SQL ``percentile_cont`` defines it. ``None`` for no values.
    """
    values = df.select(F.col(col).cast("double").alias(col)).filter(F.col(col).isNotNull())
    n = values.count()
    if n == 0:
        return None
    pos = p * (n - 1)
    rank = int(math.floor(pos))
    frac = pos - rank
    low = _value_at_rank(values, col, rank, n, accuracy)
    high = _value_at_rank(values, col, rank + 1, n, accuracy) if frac > 0 else low
    return float(low + frac * (high - low))


def approx_quantile(df: DataFrame, col: str, p: float, accuracy: int = 10000) -> float | None:
    """``percentile_approx``: the rank of the result is within ``n / accuracy`` of ``p * n``."""
    row = df.agg(F.percentile_approx(F.col(col).cast("double"), p, accuracy)).first()
    return None if row[0] is None else float(row[0])
