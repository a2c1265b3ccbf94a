"""Tests for isolation forest anomaly detection."""

import numpy as np

from gapscope.operators import isolation
from gapscope.plans import anomalies
from gapscope.plans.inputs_sql import POINTS, SNAPSHOTS, standardize_sql
from tests import brute_force
from tests.support import (
    local,
    run_sql,
    read_stored_frame,
    read_stored_rows,
    make_vector_df,
)


def rank_correlation_with_reference_forest(scores, vectors):
    ranks = [
        np.argsort(np.argsort(values))
        for values in (scores, -brute_force.isolation_depths(vectors))
    ]
    return np.corrcoef(*ranks)[0, 1]


def test_injected_outliers_score_highest_within_cohort(spark):
    vectors = np.random.default_rng(0).normal(size=(1200, 5))
    vectors[600:] += 12
    vectors[[3, 700]] = vectors[[701, 4]]
    vectors[100:300] = vectors[99]
    df = make_vector_df(spark, vectors, cohort=np.arange(1200) // 600)
    forests = isolation.fit_isolation_forests(df, ["key"], {0: 600, 1: 600})
    scores = local(isolation.with_anomaly_scores(df, forests), "key").anomaly_score
    assert (scores[:600].idxmax(), scores[600:].idxmax()) == (3, 700)
    assert scores[99:300].nunique() == 1
    assert [len(forest.trees) for forest in forests.values()] == [100, 100]


def test_flags_nodes_scoring_above_90th_percentile(spark, medium_dir, tmp_path):
    result = local(
        anomalies.isolation_forest_scores(spark, medium_dir, tmp_path), "node"
    )
    vectors = np.array(
        run_sql(f"SELECT x FROM {POINTS} ORDER BY node", medium_dir)["x"].to_pylist()
    )
    is_anomaly = result.anomaly_score > np.percentile(result.anomaly_score, 90)
    assert result.anomaly_flag.tolist() == np.where(is_anomaly, -1, 1).tolist()
    assert result.anomaly_score.between(0, 1).all()
    assert rank_correlation_with_reference_forest(result.anomaly_score, vectors) > 0.8
    assert (
        read_stored_frame(tmp_path, "anomalies", "node").node.tolist()
        == result.node[is_anomaly].tolist()
    )
    assert read_stored_rows(tmp_path, "anomaly_count") == [
        {"n_anomalies": is_anomaly.sum()}
    ]


def test_flags_about_ten_percent_of_historical_snapshots(spark, medium_dir):
    result = local(
        anomalies.history_anomaly_flags_approx(spark, medium_dir), "node", "week_start"
    )
    standardized = run_sql(
        f"SELECT x FROM {standardize_sql(SNAPSHOTS)} ORDER BY node, week_start",
        medium_dir,
    )
    is_anomaly = result.anomaly_flag == -1
    assert is_anomaly.equals(result.anomaly_score > result.score_cut)
    assert abs(is_anomaly.sum() - len(result) / 10) <= len(result) / 1000 + 2
    assert (
        rank_correlation_with_reference_forest(
            result.anomaly_score, np.array(standardized["x"].to_pylist())
        )
        > 0.8
    )
