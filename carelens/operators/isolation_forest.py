"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) on Spark.

* **Sample.** Each tree is grown on ``psi = min(max_samples, n)`` distinct
  rows. A pool of ``n_trees * psi`` rows is chosen as the rows with the
  smallest seeded hash of their key: a uniform random sample that does not
  depend on partitioning, selected with a bounded top-k, so only the pool
  (at most 25,600 rows by default) reaches the driver.
* **Fit.** Trees are grown in parallel, one task per group of tree ids
  (``mapInPandas`` over ``spark.range(n_trees)``). Each tree draws its rows
  from the pool with its own seeded generator and splits on a random
  non-constant feature at a uniform point between its bounds, down to depth
  ``ceil(log2 psi)``. The output is a node table of at most
  ``n_trees * (2 * psi - 1)`` rows.
* **Score.** The node table is broadcast and every row is scored in Arrow
  batches: path length ``h = depth + c(leaf size)`` averaged over trees,
  score ``2 ** (-mean h / c(psi))``.
* **Label.** Severity is ``-score - q`` with ``q`` the contamination quantile
  of ``-score``; a claim is flagged when its severity is below 0.

Scores are a pure function of the data, the seed and the parameters: the
same on every run and under any partitioning.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import sys

from carelens.operators.features import standardize
from carelens.operators.quantiles import approx_quantile, exact_quantile
from carelens.session import materialize, release, ship_with_tasks

ship_with_tasks(sys.modules[__name__])

EULER_GAMMA = 0.5772156649
FLAGGED, NORMAL = -1, 1
FLAGGED_LABEL, NORMAL_LABEL = "High Risk / Fraud Flag", "Normal Claim"
NODE_SCHEMA = ("tree int, node int, feature int, threshold double, left int, right int, "
               "size int, depth int")
NODE_SCHEMA_COLUMNS = ["tree", "node", "feature", "threshold", "left", "right", "size", "depth"]


def average_path_length(m) -> np.ndarray:
    """c(m): mean path length of an unsuccessful search in a BST of m points."""
    m = np.asarray(m, dtype="float64")
    out = np.zeros_like(m)
    big = m > 2
    out[m == 2] = 1.0
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    return out


@dataclass(frozen=True)
class IsolationForestModel:
    """Grown trees as a node table; ``feature == -1`` marks a leaf."""

    nodes: pd.DataFrame
    feature_cols: tuple[str, ...]
    psi: int
    n_trees: int


def grow_tree(pool: np.ndarray, psi: int, max_depth: int, rng: np.random.Generator) -> list[tuple]:
    """Grow one isolation tree on ``psi`` rows drawn from ``pool``; returns node tuples."""
    rows = rng.choice(len(pool), size=psi, replace=False)
    nodes: list[list] = []
    stack = []

    def add(idx, depth):
        nodes.append([-1, 0.0, -1, -1, len(idx), depth])
        stack.append((len(nodes) - 1, idx, depth))
        return len(nodes) - 1

    add(rows, 0)
    while stack:
        nid, idx, depth = stack.pop()
        if depth >= max_depth or len(idx) <= 1:
            continue
        sub = pool[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if len(candidates) == 0:
            continue
        f = int(rng.choice(candidates))
        t = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < t
        left = add(idx[go_left], depth + 1)
        right = add(idx[~go_left], depth + 1)
        nodes[nid][0], nodes[nid][1], nodes[nid][2], nodes[nid][3] = f, t, left, right
    return [tuple(n) for n in nodes]


def _pool(df: DataFrame, key_cols, feature_cols, size: int, seed: int) -> np.ndarray:
    """The ``size`` rows with the smallest seeded key hash, in hash order (bounded top-k)."""
    hashed = df.select(*key_cols, *feature_cols).withColumn(
        "_h", F.xxhash64(F.lit(seed), *[F.col(k) for k in key_cols]))
    rows = hashed.orderBy("_h", *key_cols).limit(size).select(*feature_cols).toPandas()
    return rows.to_numpy(dtype="float64")


def fit_isolation_forest(df: DataFrame, feature_cols, key_cols=("bene_id", "clm_id"),
                         n_trees: int = 100, max_samples: int = 256, seed: int = 42) -> IsolationForestModel:
    """Grow ``n_trees`` isolation trees on rows of ``df``."""
    feature_cols = tuple(feature_cols)
    n = df.count()
    psi = min(max_samples, n)
    if psi == 0:
        return IsolationForestModel(pd.DataFrame(columns=NODE_SCHEMA_COLUMNS), feature_cols, 0, n_trees)
    pool = _pool(df, key_cols, feature_cols, min(n, n_trees * psi), seed)
    max_depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(pool)

    def grow(batches):
        for pdf in batches:
            out = []
            for tree in pdf["id"].tolist():
                rng = np.random.default_rng([seed, int(tree)])
                for node_id, node in enumerate(grow_tree(shared.value, psi, max_depth, rng)):
                    out.append((int(tree), node_id, *node))
            yield pd.DataFrame(out, columns=NODE_SCHEMA_COLUMNS)

    trees = spark.range(n_trees).repartition(min(n_trees, spark.sparkContext.defaultParallelism))
    nodes = trees.mapInPandas(grow, NODE_SCHEMA).toPandas()
    nodes = nodes.sort_values(["tree", "node"]).reset_index(drop=True)
    shared.unpersist()
    return IsolationForestModel(nodes, feature_cols, psi, n_trees)



def _tree_arrays(nodes: pd.DataFrame):
    out = []
    for _, t in nodes.groupby("tree", sort=True):
        t = t.sort_values("node")
        out.append(tuple(t[c].to_numpy() for c in ("feature", "threshold", "left", "right", "size", "depth")))
    return out


def path_lengths(x: np.ndarray, trees) -> np.ndarray:
    """Sum over trees of the path length of every row of ``x``."""
    total = np.zeros(len(x))
    rows = np.arange(len(x))
    for feature, threshold, left, right, size, depth in trees:
        node = np.zeros(len(x), dtype="int64")
        while True:
            f = feature[node]
            internal = f >= 0
            if not internal.any():
                break
            value = x[rows, np.where(internal, f, 0)]
            nxt = np.where(value < threshold[node], left[node], right[node])
            node = np.where(internal, nxt, node)
        total += depth[node] + average_path_length(size[node])
    return total


def score_anomalies(df: DataFrame, model: IsolationForestModel,
                    score_col: str = "anomaly_raw_score") -> DataFrame:
    """Add the isolation score (in (0, 1], higher is easier to isolate) to every row."""
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(_tree_arrays(model.nodes))
    c_psi = float(average_path_length([model.psi])[0]) if model.psi else 0.0
    n_trees = model.n_trees
    features = list(model.feature_cols)

    def score(batches):
        trees = shared.value
        for pdf in batches:
            x = pdf[features].to_numpy(dtype="float64")
            if c_psi > 0:
                s = np.power(2.0, -(path_lengths(x, trees) / n_trees) / c_psi)
            else:
                s = np.full(len(x), 0.5)
            yield pdf.assign(**{score_col: s})

    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in df.schema.fields)}, " \
             f"`{score_col}` double"
    return df.mapInPandas(score, schema)


def label_anomalies(scored: DataFrame, score_col: str, contamination: float = 0.03,
                    approximate: bool = False, keep_score: bool = False) -> DataFrame:
    """Severity, flag and risk category from per-row anomaly scores.

    ``severity = -score - q`` where ``q`` is the ``contamination`` quantile of
    ``-score``: exact (linear interpolation) by default, or
    ``percentile_approx`` with ``approximate=True`` for very large inputs.
    """
    if not 0 < contamination <= 0.5:
        raise ValueError("contamination must be in (0, 0.5]")
    neg = (-F.col(score_col)).alias("_neg")
    values = scored.select(neg)
    q = (approx_quantile(values, "_neg", contamination) if approximate
         else exact_quantile(values, "_neg", contamination))
    return label_by_threshold(scored, score_col, q if q is not None else 0.0, keep_score)


def label_by_threshold(scored: DataFrame, score_col: str, q: float, keep_score: bool = False) -> DataFrame:
    """Severity ``-score - q``, flag and risk category for a quantile ``q`` that is known already."""
    severity = -F.col(score_col) - F.lit(q)
    flagged = severity < 0
    out = scored.withColumns({
        "anomaly_severity": severity,
        "anomaly_score": F.when(flagged, F.lit(FLAGGED)).otherwise(F.lit(NORMAL)).cast("int"),
        "risk_category": F.when(flagged, F.lit(FLAGGED_LABEL)).otherwise(F.lit(NORMAL_LABEL)),
    })
    return out if keep_score else out.drop(score_col)


def top_flagged_claims(labeled: DataFrame, limit: int = 20) -> DataFrame:
    """The most severe flagged rows, by ascending severity then claim id."""
    return (
        labeled.filter(F.col("anomaly_score") == FLAGGED)
        .orderBy(F.asc("anomaly_severity"), F.asc("clm_id"))
        .limit(limit)
    )


def anomaly_summary(labeled: DataFrame) -> DataFrame:
    """Claims scored and flagged, flagged share, flagged payments, mean severity."""
    flagged = F.col("anomaly_score") == FLAGGED
    agg = labeled.agg(
        F.count(F.lit(1)).alias("claims_scored"),
        F.count_if(flagged).alias("claims_flagged"),
        F.coalesce(F.sum(F.when(flagged, F.col("clm_pmt_amt"))), F.lit(0.0)).cast("double").alias(
            "flagged_exposure"),
        F.avg("anomaly_severity").alias("mean_severity"),
    )
    return agg.select(
        "claims_scored",
        "claims_flagged",
        F.when(F.col("claims_scored") > 0,
               F.lit(100.0) * F.col("claims_flagged") / F.col("claims_scored")).otherwise(F.lit(0.0)).alias(
            "flagged_share_pct"),
        "flagged_exposure",
        "mean_severity",
    )


def detect_anomalies(df: DataFrame, feature_cols, contamination: float = 0.03, seed: int = 42,
                     n_trees: int = 100, max_samples: int = 256,
                     key_cols=("bene_id", "clm_id"), approximate: bool = False) -> DataFrame:
    """Standardize, fit, score and label: ``df`` with severity, flag and risk category.

    The unscaled input columns are kept. The input, its z-scores and the
    scored rows are each materialized once (checkpoint folder, else cache),
    because several passes read them.
    """
    feature_cols = list(feature_cols)
    z_cols = [f"_z_{c}" for c in feature_cols]
    # the features are read by the statistics, the count, the sample and the scoring
    base = materialize(df)
    with_z = materialize(standardize_keep(base, feature_cols, z_cols))
    model = fit_isolation_forest(with_z, z_cols, key_cols, n_trees, max_samples, seed)
    scored = materialize(score_anomalies(with_z, model, "_raw_score").drop(*z_cols))
    release(with_z, base)
    return label_anomalies(scored, "_raw_score", contamination, approximate)


def standardize_keep(df: DataFrame, columns, names) -> DataFrame:
    """``df`` with added z-score columns (population deviation; 0 for a constant column)."""
    copies = [f"_orig_{c}" for c in columns]
    renamed = df.withColumns({cp: F.col(c) for cp, c in zip(copies, columns)})
    out = standardize(renamed, copies, names)
    return out.select(*df.columns, *names)
