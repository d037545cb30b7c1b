"""Revenue-cycle measures as aggregate expressions over institutional claims.

Each measure is an aggregate ``Column``, so it evaluates under any grouping
and filter (``df.filter(...).groupBy(...).agg(*measures)``), like a measure
in a BI model. A claim is *denied* when its non-payment code is present.
Sums of no value are 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CODE, PAY, CHARGE = "clm_mdcr_non_pmt_rsn_cd", "clm_pmt_amt", "clm_tot_chrg_amt"
def _zero():
    return F.lit(0).cast("decimal(28,2)")


def denied() -> Column:
    return F.col(CODE).isNotNull()


def total_billed() -> Column:
    """Sum of billed charges."""
    return F.coalesce(F.sum(CHARGE), _zero())


def total_collected() -> Column:
    """Sum of payments."""
    return F.coalesce(F.sum(PAY), _zero())


def revenue_at_risk() -> Column:
    """Sum of payments on denied claims."""
    return F.coalesce(F.sum(F.when(denied(), F.col(PAY))), _zero())


def ratio_pct(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator in percentage points; 0 on a zero denominator."""
    den = denominator.cast("double")
    return F.when(den != 0, F.lit(100.0) * numerator.cast("double") / den).otherwise(F.lit(0.0))


def denial_rate_pct() -> Column:
    """Revenue at risk as a percentage of billed charges (a ratio of dollars)."""
    return ratio_pct(revenue_at_risk(), total_billed())


def revenue_gap() -> Column:
    return total_billed() - total_collected()


def denied_claim_count() -> Column:
    return F.count_if(denied())


def total_claim_count() -> Column:
    """Rows, not distinct claims."""
    return F.count(F.lit(1))


def avg_payment_per_claim() -> Column:
    """Collected over all rows; a NULL payment still counts in the denominator."""
    n = total_claim_count()
    return F.when(n > 0, total_collected().cast("double") / n).otherwise(F.lit(0.0))


def all_measures() -> list[Column]:
    """The eight measures, named, as doubles and counts."""
    return [
        total_billed().cast("double").alias("total_billed"),
        total_collected().cast("double").alias("total_collected"),
        revenue_at_risk().cast("double").alias("revenue_at_risk"),
        denial_rate_pct().alias("denial_rate_pct"),
        revenue_gap().cast("double").alias("revenue_gap"),
        denied_claim_count().alias("denied_claim_count"),
        total_claim_count().alias("total_claim_count"),
        avg_payment_per_claim().alias("avg_payment_per_claim"),
    ]
