"""Appeal drafting for flagged or denied claims, in batch, through a caller's model client.

:func:`appeal_requests` builds the two chat messages per claim with built-in
string functions. :func:`draft_appeals` sends them through a client the
caller supplies: one client per partition, each request in its own
try/except, failures kept as an ``error`` value instead of dropped rows.

Model calls have side effects and cost money, and a retried task repeats
its calls. Draft a bounded batch (``limit``) over few partitions, and write
the result once (``write_table``) before anything else reads it.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.session import materialize, ship_with_tasks

ship_with_tasks(sys.modules[__name__])

# Instructions sent with every request: two sections, facts from the claim only.
SYSTEM_MESSAGE = (
    "You are a revenue-cycle specialist who prepares Medicare claim appeals. "
    "Reply with two sections. 'Root cause analysis': the most likely reason the claim "
    "was denied or flagged, based only on the claim details given. 'Appeal letter': a short, "
    "professional letter asking the payer to reconsider the claim. Use only the facts provided; "
    "do not invent diagnoses, procedures, dates or any other clinical details."
)

# Claim details of one request; the amount is pre-formatted as 1,234.50.
USER_TEMPLATE = (
    "Claim ID: %s\nProvider ID: %s\nBilled amount: $%s\nDenial or risk code: %s\n"
    "Write the root cause analysis and the appeal letter for this claim."
)

UNKNOWN_PROVIDER = "UNKNOWN"


class ModelClient(Protocol):
    def complete(self, system_message: str, user_message: str) -> str: ...


def appeal_requests(flagged: DataFrame, claims: DataFrame, limit: int = 5) -> DataFrame:
    """Requests for the first ``limit`` rows of an ordered flagged-claims table.

    Each flagged row is matched to its claim on (bene_id, clm_id), a NULL
    beneficiary matching itself; the risk category stands in as the code.
    The semi-join with these few rows moves below the claims' collapse, so
    only their lines are collapsed.
    """
    head = F.broadcast(materialize(flagged.limit(limit).select("bene_id", "clm_id", "risk_category"))).alias("f")
    info = claims.select("bene_id", "clm_id", "prvdr_num", "clm_pmt_amt").alias("c")
    same = F.col("f.bene_id").eqNullSafe(F.col("c.bene_id")) & (F.col("f.clm_id") == F.col("c.clm_id"))
    joined = info.join(head, same, "left_semi").join(head, same)
    provider = F.coalesce(F.col("c.prvdr_num"), F.lit(UNKNOWN_PROVIDER))
    amount_text = F.format_number(F.col("c.clm_pmt_amt").cast("decimal(18,2)"), 2)
    return joined.select(
        F.col("f.clm_id").alias("claim_id"),
        provider.alias("provider_id"),
        F.col("f.risk_category").alias("denial_code"),
        F.col("c.clm_pmt_amt").cast("double").alias("billed_amount"),
        amount_text.alias("amount_text"),
        F.lit(SYSTEM_MESSAGE).alias("system_message"),
        F.format_string(USER_TEMPLATE, F.col("f.clm_id"), provider, amount_text,
                        F.col("f.risk_category")).alias("user_message"),
    )


def _drafter(client_factory: Callable[[], ModelClient]):
    def run(batches):
        client = client_factory()
        for pdf in batches:
            docs, errors = [], []
            for system, user in zip(pdf["system_message"], pdf["user_message"]):
                try:
                    docs.append(client.complete(system, user))
                    errors.append(None)
                except Exception as exc:
                    docs.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"claim_id": pdf["claim_id"], "documentation": docs, "error": errors})
    return run


def draft_appeals(requests: DataFrame, client_factory: Callable[[], ModelClient],
                  max_partitions: int = 4) -> DataFrame:
    """``claim_id, documentation, error`` for every request.

    ``client_factory`` is called once per partition on the executors.
    A request that fails keeps its row with ``documentation`` NULL and the
    error text set.
    """
    return requests.repartition(max_partitions, "claim_id").mapInPandas(
        _drafter(client_factory), "claim_id string, documentation string, error string")


def first_flagged(labeled: DataFrame, limit: int = 5) -> DataFrame:
    """The first ``limit`` flagged claims, most severe first when severities are present."""
    flagged = labeled.filter(F.col("anomaly_score") == -1) if "anomaly_score" in labeled.columns else labeled
    if "anomaly_severity" in labeled.columns:
        flagged = flagged.orderBy(F.asc("anomaly_severity"), F.asc("clm_id"))
    return flagged.limit(limit)
