"""Tests that run the training jobs on the sample tables with production settings."""

import json

import pytest

from gapscope.columns import FEATURE_COLUMNS
from gapscope.plans import classification, features_sql
from tests import brute_force
from tests.support import local, run_sql, read_stored_frame


@pytest.mark.parametrize(
    ("job", "lowest", "highest"),
    [
        (classification.random_forest_risk, 0.95, 1),
        (classification.logistic_regression_risk, 0.95, 1),
        (classification.driver_only_risk, 0.75, 0.92),
        (classification.network_early_stop_risk, 0.9, 1),
        (classification.network_step_decay_risk, 0.9, 1),
    ],
)
def test_held_out_accuracy(spark, medium_dir, tmp_path, job, lowest, highest):
    predictions = local(job(spark, medium_dir, tmp_path))
    test = predictions[predictions.split_name == "test"]
    accuracy = (test.predicted_label == test.risk_label).mean()
    assert lowest <= accuracy <= highest
    [metadata_path] = tmp_path.glob("*/run.json")
    assert json.loads(metadata_path.read_text())["accuracy"] == pytest.approx(accuracy)


def test_job_settings_are_applied_and_recorded(spark, small_dir, tmp_path):
    loss_curve_df = classification.boosting_loss_curve(
        spark, small_dir, tmp_path, {"n_iterations": 3, "max_depth": 1}
    )
    settings = json.loads((tmp_path / "softmax_boosting/run.json").read_text())[
        "settings"
    ]
    assert (
        loss_curve_df.count(),
        settings["n_iterations"],
        settings["trees"]["max_depth"],
    ) == (3, 3, 1)


def test_boosting_accuracy_loss_curve_and_feature_importances(
    spark, medium_dir, tmp_path
):
    predictions = local(
        classification.softmax_boosting_risk(spark, medium_dir, tmp_path)
    )
    assert (predictions.predicted_label == predictions.risk_label)[
        predictions.split_name == "test"
    ].mean() >= 0.95

    losses = read_stored_frame(tmp_path, "softmax_boosting/loss_curve", "round_no")[
        ["train_log_loss", "test_log_loss"]
    ]
    assert len(losses) == 200
    assert (
        losses.iloc[0].between(0.8, 1.1).all()
        and losses.iloc[-1].between(0, 0.15).all()
    )
    assert losses.train_log_loss.is_monotonic_decreasing

    importances = read_stored_frame(
        tmp_path, "softmax_boosting/feature_importance", "importance_rank"
    )
    assert importances.feature_name[0] == "demand_coverage"
    assert importances.importance.sum() == pytest.approx(1)


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir"])
def test_logistic_weights_converge_to_optimum(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    snapshots = run_sql(features_sql.FEATURE_VECTORS, data_dir).to_pandas().dropna()
    vectors = snapshots[list(FEATURE_COLUMNS)].to_numpy()
    label_codes = snapshots.risk_label.factorize(sort=True)[0]
    vectors = (vectors - vectors.mean(axis=0)) / vectors.std(axis=0)
    min_objective, expected_probabilities = brute_force.logistic_optimum(
        vectors, label_codes
    )

    fitted = local(classification.logistic_regression_weights(spark, data_dir))
    weights = fitted.pivot(index="risk_label", columns="term", values="weight")
    logits = (
        vectors @ weights[list(FEATURE_COLUMNS)].to_numpy().T
        + weights.intercept.to_numpy()
    )
    assert min_objective - 1e-6 <= fitted.objective[0] <= 1.001 * min_objective
    assert weights.intercept.sum() == pytest.approx(0, abs=1e-9)
    assert (
        logits.argmax(axis=1) == expected_probabilities.argmax(axis=1)
    ).mean() >= 0.99


def test_reloaded_model_scores_raw_nodes(spark, medium_dir):
    nodes = local(classification.model_save_reload_score(spark, medium_dir))
    assert nodes.predicted_label.notna().equals(nodes.is_scored)
    assert not nodes.is_scored.all()
    assert (nodes.dropna().predicted_label == nodes.dropna().risk_label).mean() > 0.95


def test_boosted_trees_on_unaugmented_nodes(spark, medium_dir, tmp_path):
    nodes = local(classification.boosted_trees_node_risk(spark, medium_dir, tmp_path))
    is_correct = nodes.predicted_label == nodes.risk_label
    assert (
        is_correct[nodes.in_train].mean() >= 0.95
        and is_correct[nodes.in_test].mean() >= 0.85
    )
    assert nodes.label_code.value_counts().index.tolist() == [0, 1, 2]
    all_nodes = read_stored_frame(medium_dir, "fulfilment_nodes.parquet").node
    assert sorted(
        [*nodes.node, *read_stored_frame(tmp_path, "set_aside").node]
    ) == sorted(all_nodes)


def test_resumed_training_produces_continuous_loss_curve(spark, small_dir, tmp_path):
    loss_curve = local(
        classification.network_training_resume(spark, small_dir, tmp_path), "epoch_no"
    )
    assert loss_curve.attempt_no.tolist() == [1] * 50 + [2] * 50
    assert loss_curve.best_loss.equals(loss_curve.train_loss.cummin())
    assert loss_curve.train_loss.iloc[-1] < loss_curve.train_loss.iloc[0]
    assert local(
        classification.network_training_resume(spark, small_dir, tmp_path), "epoch_no"
    ).equals(loss_curve)
