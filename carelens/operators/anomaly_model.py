"""An anomaly model kept in files: fitted once on past claims, applied to newer ones.

The folder holds three Parquet tables: ``baselines`` (each provider's claim
count and payments), ``trees`` (the forest's nodes) and ``settings`` (the
scaling of the features, the sample size and the severity threshold).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from carelens.operators import features
from carelens.operators import isolation_forest as iforest
from carelens.operators.quantiles import exact_quantile
from carelens.session import materialize, release

SETTINGS_SCHEMA = "psi int, n_trees int, threshold double, means array<double>, deviations array<double>"


def fit_model(history: DataFrame, folder: str, contamination: float = 0.03, seed: int = 42,
              n_trees: int = 100, max_samples: int = 256) -> None:
    """Fit on collapsed inpatient claims and write the model to ``folder``, which must be new."""
    spark, folder = history.sparkSession, folder.rstrip("/")
    features.provider_baselines(history).write.parquet(f"{folder}/baselines")
    known = materialize(features.claim_features(
        features.provider_payment_deviation(history, spark.read.parquet(f"{folder}/baselines"))))
    scales = features.scaling(known, features.FEATURES)
    z = features.standardize(known, features.FEATURES, features.Z_NAMES, scales)
    model = iforest.fit_isolation_forest(z, features.Z_NAMES, n_trees=n_trees, max_samples=max_samples, seed=seed)
    scored = materialize(iforest.score_anomalies(z, model, "_score").selectExpr("-_score AS _neg"))
    threshold = exact_quantile(scored, "_neg", contamination)
    release(known, scored)
    spark.createDataFrame(model.nodes, iforest.NODE_SCHEMA).write.parquet(f"{folder}/trees")
    means, deviations = map(list, zip(*scales))
    spark.createDataFrame([(model.psi, n_trees, threshold, means, deviations)], SETTINGS_SCHEMA).write.parquet(f"{folder}/settings")


def score_claims(claims: DataFrame, folder: str) -> DataFrame:
    """Features, severity, flag and risk category of each claim by the model in ``folder``.

    Nothing is refitted, so a claim's row doesn't depend on the others.
    Claims that lack a feature, or whose provider had too few claims when the
    model was fitted, are left out.
    """
    spark, folder = claims.sparkSession, folder.rstrip("/")
    settings = spark.read.parquet(f"{folder}/settings").first()
    trees = spark.read.parquet(f"{folder}/trees").toPandas()  # at most 2 * psi nodes for each tree
    model = iforest.IsolationForestModel(trees, features.Z_NAMES, settings.psi, settings.n_trees)
    known = features.claim_features(features.provider_payment_deviation(claims, spark.read.parquet(f"{folder}/baselines")))
    copies = known.select("*", *(known[c].alias(f"_{c}") for c in features.FEATURES))
    z = features.standardize(copies, [f"_{c}" for c in features.FEATURES], features.Z_NAMES,
                             list(zip(settings.means, settings.deviations)))
    scored = iforest.score_anomalies(z, model, "_score").drop(*features.Z_NAMES)
    return iforest.label_by_threshold(scored, "_score", settings.threshold or 0.0)
