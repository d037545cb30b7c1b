"""Jobs that follow beneficiaries and payments over time and look ahead."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators import collapse, denial_model, runout, union
from carelens.plans import layer
from carelens.session import materialize, new_folder
from carelens.sources.tables import RawTables
from carelens.streaming import activity

#: Claims that start before this day are history for the denial model.
SCORED_FROM = date(2023, 1, 1)


def active_beneficiaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate beneficiaries with a claim in the last 12 months, for each month.

    The history is summarised once; the newest month is then added from its
    own claims, as each following month would be.
    """
    store = new_folder(spark, "active-beneficiaries")
    claims = materialize(layer.institutional(spark, data_dir).select("bene_id", "clm_from_dt"))
    newest = F.lit(claims.agg(F.trunc(F.max(F.when(F.col("bene_id").isNotNull(), F.col("clm_from_dt"))), "month")).first()[0])
    activity.add_claims(claims.filter(F.col("clm_from_dt") < newest), store, 0)
    activity.add_claims(claims.filter(F.col("clm_from_dt") >= newest), store, 1)
    return activity.active_beneficiaries(spark, store)


def payment_runout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid so far, expected and final payments of each service month up to the end of 2023."""
    raw = RawTables(spark, data_dir)
    return runout.payment_runout(runout.payment_delays({setting: raw.lines(setting) for setting in union.INSTITUTIONAL_SETTINGS}))


def predict_denials(spark: SparkSession, data_dir: str, scored_from: date = SCORED_FROM) -> DataFrame:
    """How likely the denial of each newer institutional claim is, by a model fitted to the older ones."""
    raw, more = RawTables(spark, data_dir), denial_model.MORE_COLUMNS
    by_setting = {setting: collapse.collapse_claims(raw.lines(setting), setting, more) for setting in union.INSTITUTIONAL_SETTINGS}
    claims = materialize(union.tag_union(by_setting, (*union.INSTITUTIONAL_COLUMNS, *more)))
    folder = new_folder(spark, "denial-model")
    denial_model.fit_denial_model(claims.filter(F.col("clm_from_dt") < F.lit(scored_from)), folder)
    return denial_model.score_denials(claims.filter(F.col("clm_from_dt") >= F.lit(scored_from)), folder)
