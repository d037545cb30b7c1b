"""Feature preparation for the inpatient anomaly model.

Each claim gets its provider's claim count and its payment's deviation from
the provider's mean payment. Claims without a provider share one
``UNKNOWN_PROVIDER`` baseline. Providers with fewer than three claims give
no baseline, so their claims carry no deviation and drop out of the model.

Provider statistics are computed with a grouped aggregate (partial
aggregation, no hot reducer) and joined back to the claims, instead of a
window partitioned by provider, which would put a provider holding a third
of all claims into one task. AQE turns the join into a broadcast when the
measured statistics are small and otherwise splits the hot provider's
partition (skew join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.reuse import keep_columns, kept
from carelens.operators.collapse import INPATIENT_CLAIMS_SQL

UNKNOWN_PROVIDER = "UNKNOWN_PROVIDER"
MIN_PROVIDER_CLAIMS = 3
FEATURES = ("clm_pmt_amt", "clm_utlztn_day_cnt", "line_item_count", "provider_payment_deviation")
Z_NAMES = ("z_pmt", "z_days", "z_lines", "z_deviation")


def _provider_stats(claims: DataFrame) -> DataFrame:
    # the claim columns are referenced so both sides of the join share one collapse
    return kept(claims.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("provider_claim_count"),
        F.sum("_pay").alias("_pay_sum"),
        F.count("_pay").alias("_pay_n"),
        *keep_columns("bene_id", "clm_id", "clm_utlztn_day_cnt", "line_item_count"),
    ))


def _with_provider(inpatient: DataFrame) -> DataFrame:
    return inpatient.select(
        "bene_id",
        "clm_id",
        F.coalesce("prvdr_num", F.lit(UNKNOWN_PROVIDER)).alias("provider_id"),
        F.col("clm_pmt_amt").alias("_pay"),
        "clm_utlztn_day_cnt",
        "line_item_count",
    )


def provider_baselines(inpatient: DataFrame) -> DataFrame:
    """What the payment deviation needs to know of each provider's claims."""
    return _provider_stats(_with_provider(inpatient))


def provider_payment_deviation(inpatient: DataFrame, baselines: DataFrame | None = None) -> DataFrame:
    """Inpatient claims with provider history flag and payment deviation.

    Providers are judged by ``inpatient`` itself, or by the
    :func:`provider_baselines` of other claims; claims whose provider has
    none there are left out.
    """
    claims = _with_provider(inpatient)
    joined = claims.join(_provider_stats(claims) if baselines is None else baselines, "provider_id")
    low = F.col("provider_claim_count") < MIN_PROVIDER_CLAIMS
    pay = F.col("_pay").cast("double")
    mean_pay = F.col("_pay_sum").cast("double") / F.col("_pay_n")
    return joined.select(
        "bene_id",
        "clm_id",
        "provider_id",
        pay.alias("clm_pmt_amt"),
        "clm_utlztn_day_cnt",
        "line_item_count",
        "provider_claim_count",
        low.alias("low_provider_history"),
        F.when(~low & F.col("_pay").isNotNull(), pay - mean_pay).alias("provider_payment_deviation"),
    )


def provider_history(inpatient: DataFrame) -> DataFrame:
    """Inpatient claims flagged when their provider has fewer than three claims."""
    return provider_payment_deviation(inpatient).drop("provider_payment_deviation")


def claim_features(deviations: DataFrame) -> DataFrame:
    """The four model features as doubles, for claims where all four are known."""
    complete = deviations.dropna(subset=list(FEATURES))
    return complete.select("bene_id", "clm_id", *[F.col(c).cast("double").alias(c) for c in FEATURES])


def scaling(df: DataFrame, columns) -> list[tuple[float | None, float | None]]:
    """Mean and population deviation of each column, from one aggregate row; null without rows."""
    stats = df.agg(*[F.avg(c) for c in columns], *[F.stddev_pop(c) for c in columns]).first()
    return list(zip(stats[:len(columns)], stats[len(columns):]))


def standardize(df: DataFrame, columns, names, by: list[tuple[float | None, float | None]] | None = None) -> DataFrame:
    """Z-scores by the :func:`scaling` of ``df`` itself or that given; a constant column gives 0."""
    others = [c for c in df.columns if c not in columns]
    zs = []
    for c, name, (mean, sd) in zip(columns, names, by or scaling(df, columns)):
        if sd == 0:
            zs.append(F.lit(0.0).alias(name))
        else:
            zs.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).cast("double").alias(name))
    return df.select(*others, *zs)


def standardize_features(features: DataFrame) -> DataFrame:
    """Z-scores of the four anomaly features: bene_id, clm_id, z_pmt, z_days, z_lines, z_deviation."""
    return standardize(features.select("bene_id", "clm_id", *FEATURES), FEATURES, Z_NAMES)


# SQL statements of the feature tables over the raw tables, used to check them.
PROVIDER_PAYMENT_DEVIATION_SQL = f"""
WITH ip AS (SELECT bene_id, clm_id, coalesce(prvdr_num, 'UNKNOWN_PROVIDER') AS provider_id, clm_pmt_amt AS pay,
                   clm_utlztn_day_cnt, line_item_count FROM ({INPATIENT_CLAIMS_SQL})),
ps AS (SELECT provider_id, count(*) AS provider_claim_count, sum(pay) AS s, count(pay) AS n
       FROM ip GROUP BY provider_id)
SELECT bene_id, clm_id, ip.provider_id, CAST(pay AS DOUBLE) AS clm_pmt_amt, clm_utlztn_day_cnt,
       CAST(line_item_count AS BIGINT) AS line_item_count, CAST(provider_claim_count AS BIGINT) AS provider_claim_count,
       provider_claim_count < 3 AS low_provider_history,
       CASE WHEN provider_claim_count >= 3 AND pay IS NOT NULL
            THEN CAST(pay AS DOUBLE) - CAST(s AS DOUBLE) / n END AS provider_payment_deviation
FROM ip JOIN ps ON ip.provider_id = ps.provider_id
"""

PROVIDER_HISTORY_SQL = f"""
SELECT bene_id, clm_id, provider_id, clm_pmt_amt, clm_utlztn_day_cnt, line_item_count, provider_claim_count,
       low_provider_history
FROM ({PROVIDER_PAYMENT_DEVIATION_SQL})
"""

CLAIM_FEATURES_SQL = f"""
SELECT bene_id, clm_id, clm_pmt_amt, CAST(clm_utlztn_day_cnt AS DOUBLE) AS clm_utlztn_day_cnt,
       CAST(line_item_count AS DOUBLE) AS line_item_count, provider_payment_deviation
FROM ({PROVIDER_PAYMENT_DEVIATION_SQL})
WHERE clm_pmt_amt IS NOT NULL AND clm_utlztn_day_cnt IS NOT NULL AND line_item_count IS NOT NULL
  AND provider_payment_deviation IS NOT NULL
"""

STANDARDIZE_FEATURES_SQL = f"""
WITH f AS ({CLAIM_FEATURES_SQL}),
s AS (SELECT avg(clm_pmt_amt) AS m1, stddev_pop(clm_pmt_amt) AS s1, avg(clm_utlztn_day_cnt) AS m2,
             stddev_pop(clm_utlztn_day_cnt) AS s2, avg(line_item_count) AS m3, stddev_pop(line_item_count) AS s3,
             avg(provider_payment_deviation) AS m4, stddev_pop(provider_payment_deviation) AS s4 FROM f)
SELECT bene_id, clm_id,
       CASE WHEN s1 = 0 THEN 0.0 ELSE (clm_pmt_amt - m1) / s1 END AS z_pmt,
       CASE WHEN s2 = 0 THEN 0.0 ELSE (clm_utlztn_day_cnt - m2) / s2 END AS z_days,
       CASE WHEN s3 = 0 THEN 0.0 ELSE (line_item_count - m3) / s3 END AS z_lines,
       CASE WHEN s4 = 0 THEN 0.0 ELSE (provider_payment_deviation - m4) / s4 END AS z_deviation
FROM f, s
"""
