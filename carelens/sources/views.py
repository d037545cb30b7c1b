"""Publishing the clean layer as named SQL views.

The eight views let SQL users query the clean layer with ``spark.sql``.
Publishing replaces earlier views of the same names, so it can be re-run.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators import cleaning, collapse, union
from carelens.plans import layer

CLEAN_VIEWS = (
    "vw_clean_inpatient",
    "vw_clean_snf",
    "vw_clean_hha",
    "vw_clean_hospice",
    "vw_clean_dme",
    "vw_clean_pde",
    "vw_clean_beneficiary",
    "vw_all_provider_claims",
)


def clean_layer_frames(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The lazy DataFrame behind each clean view."""
    claims = layer.claims_by_setting(spark, data_dir)
    return {
        "vw_clean_inpatient": claims["inpatient"],
        "vw_clean_snf": claims["snf"],
        "vw_clean_hha": claims["hha"],
        "vw_clean_hospice": claims["hospice"],
        "vw_clean_dme": claims["dme"],
        "vw_clean_pde": layer.drug_events(spark, data_dir),
        "vw_clean_beneficiary": union.beneficiary_snapshots(layer.snapshots(spark, data_dir)),
        "vw_all_provider_claims": union.institutional_claims(claims),
    }


def publish_clean_layer(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                        run_id: str | None = None) -> DataFrame:
    """Create or replace the eight clean views and report each view's row count.

    Without ``store_dir`` the views are lazy plans over the raw extracts,
    recomputed by every query. With ``store_dir`` each view is first written
    once as Parquet under ``<store_dir>/<view>/run_id=<run>`` and the view
    reads the written table, so a day's reports share one collapse of the
    raw lines instead of repeating it.
    """
    run_id = run_id or f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    stored = {}
    for name, df in clean_layer_frames(spark, data_dir).items():
        if store_dir:
            if name == "vw_all_provider_claims":  # from the tables just written, not from the raw lines again
                df = union.institutional_claims({s: stored[f"vw_clean_{s}"] for s in union.INSTITUTIONAL_SETTINGS})
            path = f"{store_dir.rstrip('/')}/{name}/run_id={run_id}"
            df.write.mode("errorifexists").parquet(path)
            df = stored[name] = spark.read.parquet(path)
        df.createOrReplaceTempView(name)
    counts = [spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("view_name"), "row_count") for name in CLEAN_VIEWS]
    return reduce(lambda a, b: a.unionByName(b), counts)


def clean_layer_present(spark: SparkSession) -> bool:
    """True when at least one clean view is published in this session."""
    return any(spark.catalog.tableExists(name) for name in CLEAN_VIEWS)


def denied_claims_view(spark: SparkSession) -> DataFrame:
    """Denied institutional claims, read through the published union view."""
    return cleaning.denied_claims(spark.table("vw_all_provider_claims"))


# SQL statement of the published row counts over the raw tables, used to check them.
PUBLISHED_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"
    for name, sql in (
        ("vw_clean_inpatient", collapse.INPATIENT_CLAIMS_SQL),
        ("vw_clean_snf", collapse.SNF_CLAIMS_SQL),
        ("vw_clean_hha", collapse.HHA_CLAIMS_SQL),
        ("vw_clean_hospice", collapse.HOSPICE_CLAIMS_SQL),
        ("vw_clean_dme", collapse.DME_CLAIMS_SQL),
        ("vw_clean_pde", cleaning.CLEAN_DRUG_EVENTS_SQL),
        ("vw_clean_beneficiary", "SELECT * FROM beneficiary_years"),
        ("vw_all_provider_claims", union.INSTITUTIONAL_CLAIMS_SQL),
    )
)
