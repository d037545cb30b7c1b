"""Keeping a side branch's plan identical to the main plan, so its shuffle is reused.

A report that joins a table with an aggregate of the same table (per-group
means, provider statistics) plans the table twice. Catalyst prunes each
branch to the columns it uses, so the two copies differ and every shuffle
below them runs twice. Referencing the main branch's columns in the side
aggregate keeps the copies identical; adaptive execution then reuses the
first copy's shuffle output (``ReusedExchange``) instead of recomputing it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


KEEP_PREFIX = "_keep_"


def keep_columns(*columns: str) -> list[Column]:
    """Cheap fixed-width aggregates that reference ``columns``; pass the result to :func:`kept`."""
    # nullif makes the counted value nullable, so count() is not folded into count(*)
    return [F.count(F.nullif(F.col(c).cast("string"), F.lit("\u0000"))).alias(f"{KEEP_PREFIX}{i}")
            for i, c in enumerate(columns)]


def kept(aggregated):
    """Drop the :func:`keep_columns` outputs without letting the optimizer prune them.

    An always-true filter on the counts keeps them (and the columns they
    reference) in the plan; a plain ``drop`` would let column pruning remove
    them and the two branches would diverge again.
    """
    keeps = [c for c in aggregated.columns if c.startswith(KEEP_PREFIX)]
    cond = F.lit(True)
    for c in keeps:
        cond = cond & (F.col(c) >= 0)
    return aggregated.filter(cond).drop(*keeps)
