"""Comparing two deliveries of a claim extract."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.operators.collapse import CLAIM_KEY


def line_digest(columns: list[str]) -> Column:
    """A digest of the raw values of a line; null differs from every text."""
    def value(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.unhex(F.md5(F.concat(*map(value, columns))))


def delivery_changes(earlier: DataFrame, later: DataFrame, key: tuple[str, ...] = CLAIM_KEY) -> DataFrame:
    """Claims whose lines differ between two deliveries of one extract.

    Returns the ``key``, change ('added', 'removed' or 'revised'), lines_added
    (lines that the later delivery has beyond the earlier one) and
    lines_removed. Lines are equal if all their raw values are; repeated ones
    count each. A null in the key is a value like any other.

    Only keys and 16-byte digests are shuffled, never whole lines. Equal lines
    are counted before they leave a task, and lines without a claim id spread
    out by their digest.
    """
    columns = earlier.columns
    if sorted(columns) != sorted(later.columns):
        raise ValueError(f"the deliveries have different columns: {sorted(set(columns) ^ set(later.columns))}")
    sides = [df.select(*key, line_digest(columns).alias("line"), F.lit(1 - new).alias("old"), F.lit(new).alias("new")) for new, df in enumerate((earlier, later))]
    lines = reduce(DataFrame.unionByName, sides).groupBy(*key, "line").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    more = F.col("new") - F.col("old")
    claims = lines.groupBy(*key).agg(F.sum("old").alias("old"), F.sum("new").alias("new"),
                                     F.sum(F.greatest(more, F.lit(0))).alias("lines_added"), F.sum(F.greatest(-more, F.lit(0))).alias("lines_removed"))
    change = F.when(F.col("old") == 0, "added").when(F.col("new") == 0, "removed").otherwise("revised")
    return claims.filter(F.col("lines_added") + F.col("lines_removed") > 0).select(*key, change.alias("change"), "lines_added", "lines_removed")
