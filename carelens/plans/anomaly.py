"""Anomaly jobs: features, the isolation forest, scores and labels for inpatient claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators import anomaly_model, audits, features
from carelens.operators import isolation_forest as iforest
from carelens.plans import layer
from carelens.session import materialize, new_folder

CONTAMINATION = 0.03
SEED = 42
N_TREES = 100
MAX_SAMPLES = 256


def provider_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inpatient claims flagged when their provider has fewer than three claims."""
    return features.provider_history(layer.claims(spark, data_dir, "inpatient"))


def provider_payment_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each inpatient claim's payment minus its provider's mean payment."""
    return features.provider_payment_deviation(layer.claims(spark, data_dir, "inpatient"))


def claim_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four anomaly features, for claims where all four are known."""
    return features.claim_features(provider_payment_deviation(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of the four anomaly features, which are materialized: their means and every later pass read them."""
    return features.standardize_features(materialize(claim_features(spark, data_dir)))


def fit_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grown forest as a node table (tree, node, feature, threshold, children, size, depth)."""
    z = standardize_features(spark, data_dir)
    model = iforest.fit_isolation_forest(z, features.Z_NAMES, n_trees=N_TREES,
                                         max_samples=MAX_SAMPLES, seed=SEED)
    return spark.createDataFrame(model.nodes, iforest.NODE_SCHEMA)


def score_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation score of every feature-complete inpatient claim."""
    z = standardize_features(spark, data_dir)
    model = iforest.fit_isolation_forest(z, features.Z_NAMES, n_trees=N_TREES,
                                         max_samples=MAX_SAMPLES, seed=SEED)
    return iforest.score_anomalies(z, model).select("bene_id", "clm_id", "anomaly_raw_score")


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features, forest, scores and labels at 3% contamination for every claim."""
    return iforest.detect_anomalies(claim_features(spark, data_dir), features.FEATURES,
                                    CONTAMINATION, SEED, N_TREES, MAX_SAMPLES)


def score_new_claims(spark: SparkSession, data_dir: str, since: str = "2023-01-01", model_dir: str | None = None) -> DataFrame:
    """Anomaly labels of the inpatient claims from ``since`` on, by a model fitted to those before.

    The model is written to ``model_dir``, by default a new folder beside the
    checkpoints; ``anomaly_model.score_claims`` applies it to later deliveries.
    """
    columns = ("bene_id", "clm_id", "prvdr_num", "clm_from_dt", "clm_pmt_amt", "clm_utlztn_day_cnt", "line_item_count")
    claims = materialize(layer.claims(spark, data_dir, "inpatient").select(*columns))
    start, folder = F.to_date(F.lit(since)), model_dir or new_folder(spark, "anomaly-model")
    anomaly_model.fit_model(claims.filter(F.col("clm_from_dt") < start), folder, CONTAMINATION, SEED, N_TREES, MAX_SAMPLES)
    return anomaly_model.score_claims(claims.filter(F.col("clm_from_dt") >= start), folder)


def feature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts describing the feature preparation."""
    return audits.feature_audit(provider_payment_deviation(spark, data_dir))
