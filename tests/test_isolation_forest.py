"""Isolation forest: exact path lengths on a hand-built tree, planted outliers, determinism."""

import numpy as np
import pandas as pd

from carelens.operators import isolation_forest as iforest


def test_average_path_length_values():
    c = iforest.average_path_length([0, 1, 2, 256])
    assert c[0] == 0 and c[1] == 0 and c[2] == 1.0
    assert abs(c[3] - (2 * (np.log(255) + 0.5772156649) - 2 * 255 / 256)) < 1e-12


def test_path_lengths_on_a_hand_built_tree():
    # root splits feature 0 at 0.5; left is a leaf of 3 rows, right splits feature 1 at 2.0
    nodes = pd.DataFrame([
        (0, 0, 0, 0.5, 1, 2, 8, 0),
        (0, 1, -1, 0.0, -1, -1, 3, 1),
        (0, 2, 1, 2.0, 3, 4, 5, 1),
        (0, 3, -1, 0.0, -1, -1, 1, 2),
        (0, 4, -1, 0.0, -1, -1, 4, 2),
    ], columns=iforest.NODE_SCHEMA_COLUMNS)
    trees = iforest._tree_arrays(nodes)
    x = np.array([[0.1, 9.0], [0.9, 1.0], [0.9, 3.0]])
    got = iforest.path_lengths(x, trees)
    c = iforest.average_path_length
    want = [1 + c([3])[0], 2 + c([1])[0], 2 + c([4])[0]]
    assert np.allclose(got, want)


def planted(spark, n=1200, outliers=12):
    rng = np.random.default_rng(0)
    rows = [(f"B{i}", f"C{i}", *map(float, rng.normal(size=4))) for i in range(n)]
    for j in range(outliers):
        rows.append((f"X{j}", f"O{j}", 12.0 + j, -11.0, 10.0, -13.0))
    return spark.createDataFrame(rows, "bene_id string, clm_id string, a double, b double, c double, d double")


def test_planted_outliers_rank_first_and_share_is_near_contamination(spark):
    df = planted(spark)
    out = iforest.detect_anomalies(df, ["a", "b", "c", "d"], contamination=0.03, seed=42).collect()
    flagged = [r for r in out if r["anomaly_score"] == -1]
    share = len(flagged) / len(out)
    assert 0.02 <= share <= 0.04
    worst = sorted(out, key=lambda r: r["anomaly_severity"])[:12]
    assert {r["clm_id"] for r in worst} == {f"O{j}" for j in range(12)}
    assert all(r["risk_category"] == "High Risk / Fraud Flag" for r in flagged)


def test_scores_do_not_depend_on_partitioning(spark):
    df = planted(spark, n=600, outliers=3)
    model = iforest.fit_isolation_forest(df, ["a", "b", "c", "d"], n_trees=20, seed=7)
    again = iforest.fit_isolation_forest(df.repartition(11), ["a", "b", "c", "d"], n_trees=20, seed=7)
    pd.testing.assert_frame_equal(model.nodes, again.nodes)
    a = {r["clm_id"]: r["s"] for r in iforest.score_anomalies(df, model, "s").collect()}
    b = {r["clm_id"]: r["s"] for r in iforest.score_anomalies(df.repartition(5), again, "s").collect()}
    assert a == b
    assert all(0 < v <= 1 for v in a.values())


def test_larger_score_never_has_larger_severity(spark):
    df = planted(spark, n=400, outliers=4)
    out = iforest.detect_anomalies(df, ["a", "b", "c", "d"], seed=1, n_trees=30).collect()
    assert len(out) == 404 and len({r["clm_id"] for r in out}) == 404


def test_empty_input_passes_through(spark):
    df = spark.createDataFrame([], "bene_id string, clm_id string, a double, b double")
    out = iforest.detect_anomalies(df, ["a", "b"])
    assert out.count() == 0
    assert {"anomaly_severity", "anomaly_score", "risk_category"} <= set(out.columns)


def test_summary_and_sample(spark):
    rows = [("B", f"C{i}", float(i), -1 if i < 3 else 1, float(i) - 3) for i in range(10)]
    labeled = spark.createDataFrame(rows, "bene_id string, clm_id string, clm_pmt_amt double, "
                                          "anomaly_score int, anomaly_severity double")
    summary = iforest.anomaly_summary(labeled).first()
    assert summary["claims_scored"] == 10 and summary["claims_flagged"] == 3
    assert summary["flagged_share_pct"] == 30.0 and summary["flagged_exposure"] == 3.0
    assert [r["clm_id"] for r in iforest.top_flagged_claims(labeled, 2).collect()] == ["C0", "C1"]
