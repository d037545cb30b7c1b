"""Export of anomaly-scored claims: the full scored table and the flagged sample."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carelens.operators.isolation_forest import top_flagged_claims
from carelens.sources.delimited import write_table

SCORED_TABLE = "scored_claims"
FLAGGED_SAMPLE = "flagged_sample"


def export_scored_claims(scored: DataFrame, out_dir: str, sample_size: int = 20,
                         fmt: str = "csv") -> dict[str, str] | None:
    """Write the full scored table and the ``sample_size`` worst flagged claims.

    ``scored`` should be materialized: both writes read it. The flagged
    sample is ordered by ascending severity and keeps its header when
    empty. An empty input writes nothing and returns ``None``.
    """
    if scored.isEmpty():
        return None
    paths = {SCORED_TABLE: f"{out_dir.rstrip('/')}/{SCORED_TABLE}",
             FLAGGED_SAMPLE: f"{out_dir.rstrip('/')}/{FLAGGED_SAMPLE}"}
    write_table(scored, paths[SCORED_TABLE], fmt)
    # the sample is at most sample_size rows: one ordered file
    write_table(top_flagged_claims(scored, sample_size).coalesce(1), paths[FLAGGED_SAMPLE], fmt)
    return paths


def read_export(scored_schema, spark, path: str, fmt: str = "csv") -> DataFrame:
    """Read an exported table back with the schema it was written with."""
    reader = spark.read.schema(scored_schema)
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    return reader.format(fmt).load(path)


def draft_appeals_once(requests: DataFrame, client_factory, out_path: str, max_partitions: int = 4) -> DataFrame:
    """Draft appeals, write the drafts once to a new folder and return them read back.

    Every later read uses the written drafts, so model calls happen in one
    job only (plus the retries of failed tasks), never again per action.
    """
    from carelens.operators.appeals import draft_appeals

    write_table(draft_appeals(requests, client_factory, max_partitions), out_path)
    return requests.sparkSession.read.parquet(out_path)
