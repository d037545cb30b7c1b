"""How likely a claim's denial is, from what is known when it is submitted.

The model is a logistic regression over the claim's setting, provider,
diagnosis, length, charges and number of lines. It is kept in files, so that
newer claims are scored without fitting it again. Payments, non-payment codes and
processing dates are never looked at, except for the outcome of past claims.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.operators.cleaning import is_denied
from carelens.operators.collapse import DATE_KIND, TEXT_KIND

#: Raw columns that the model needs beside those of the institutional claims.
MORE_COLUMNS = {"clm_thru_dt": DATE_KIND, "prncpal_dgns_cd": TEXT_KIND}
CODES, AMOUNTS = ("claim_type", "provider", "diagnosis", "diagnosis_group"), ("charged", "uncharged", "days", "lines")
#: Slots for the hashed codes; a claim that has none of the known ones is judged by the rest.
HASHED_FEATURES = 1 << 16


def submitted_features(claims: DataFrame) -> DataFrame:
    """``claims`` with the model's inputs, none of them null."""
    charged = F.col("clm_tot_chrg_amt").cast("double")
    return claims.select(
        "*",
        F.coalesce("prvdr_num", F.lit("none")).alias("provider"),
        F.coalesce("prncpal_dgns_cd", F.lit("none")).alias("diagnosis"),
        F.coalesce(F.substring("prncpal_dgns_cd", 1, 3), F.lit("none")).alias("diagnosis_group"),
        F.log1p(F.greatest(F.coalesce(charged, F.lit(0.0)), F.lit(0.0))).alias("charged"),
        charged.isNull().cast("double").alias("uncharged"),
        F.log1p(F.greatest(F.coalesce(F.date_diff("clm_thru_dt", "clm_from_dt"), F.lit(0)), F.lit(0)).cast("double")).alias("days"),
        F.log1p(F.col("line_item_count").cast("double")).alias("lines"))


def fit_denial_model(history: DataFrame, folder: str, penalty: float = 1e-3) -> None:
    """Fit on all of ``history`` and store the model in ``folder``, which must be new.

    All weights share one ``penalty``, so that a code with few claims moves a
    likelihood little: inputs must not be scaled by how rare they are.
    Only sums over the claims reach the driver in each step, one for each feature.
    """
    past = submitted_features(history).withColumn("outcome", is_denied().cast("double"))
    hashed = FeatureHasher(inputCols=[*CODES, *AMOUNTS], outputCol="inputs", numFeatures=HASHED_FEATURES)
    model = LogisticRegression(featuresCol="inputs", labelCol="outcome", probabilityCol="likelihood", regParam=penalty, standardization=False, maxIter=50)
    if past.isEmpty():
        raise ValueError("there are no past claims to learn from")
    Pipeline(stages=[hashed, model]).fit(past.select("outcome", *CODES, *AMOUNTS)).write().save(folder)


def score_denials(claims: DataFrame, folder: str) -> DataFrame:
    """Each of ``claims`` with its real outcome and its likelihood of denial by the model in ``folder``."""
    scored = PipelineModel.load(folder).transform(submitted_features(claims))
    return scored.select("claim_type", "bene_id", "clm_id", is_denied().alias("denied"), vector_to_array("likelihood")[1].alias("denial_probability"))
