"""Tests for model comparison, persistence, selection and inference jobs."""

import json
from datetime import timedelta

import numpy as np
import pytest

from gapscope.columns import FEATURE_COLUMNS
from gapscope.functions.arrays import numpy_softmax
from gapscope.plans import availability_sql, features_sql, forecasting
from tests import brute_force
from tests.support import (
    local,
    node_row,
    report_row,
    run_sql,
    read_stored_frame,
    write_tables,
)

LABELS = np.array(["HIGH", "LOW", "MEDIUM"])
PROBABILITY_COLUMNS = ["p_high", "p_low", "p_medium"]


def reference_probabilities(train, test):
    """Fit an exact logistic regression on ``train`` and return its class probabilities for ``test``."""
    features = [pdf[list(FEATURE_COLUMNS)].to_numpy() for pdf in (train, test)]
    train_scaled, test_scaled = (
        (vectors - features[0].mean(axis=0)) / features[0].std(axis=0)
        for vectors in features
    )
    weights = brute_force.logistic_weights(
        train_scaled, LABELS.searchsorted(train.risk_label)
    )
    return numpy_softmax(test_scaled @ weights[:, :-1].T + weights[:, -1])


def test_forecast_and_backtest_match_reference_model(spark, medium_dir, tmp_path):
    forecasts = local(
        forecasting.next_week_risk_forecast(spark, medium_dir, tmp_path), "node"
    )
    features = (
        run_sql(features_sql.FEATURE_VECTORS, medium_dir)
        .to_pandas()
        .rename(columns={"risk_label": "current"})
    )
    labels = (
        run_sql(availability_sql.RISK_LABELS, medium_dir)
        .to_pandas()
        .dropna(subset="risk_label")
    )
    pairs = features.merge(
        labels.assign(week_start=labels.week_start - timedelta(7))[
            ["node", "week_start", "risk_label"]
        ]
    )
    is_latest = pairs.week_start == pairs.week_start.max()
    holdout = pairs[is_latest]
    predicted = LABELS[
        reference_probabilities(pairs[~is_latest], pairs[is_latest]).argmax(axis=1)
    ]
    assert set(forecasts.n_pairs) == {len(pairs)}
    assert forecasts.baseline_accuracy[0] == pytest.approx(
        (holdout.current == holdout.risk_label).mean()
    )
    assert forecasts.backtest_accuracy[0] == pytest.approx(
        (predicted == holdout.risk_label).mean(), abs=0.01
    )

    nodes = local(forecasting.load_current_nodes(spark, medium_dir), "node").dropna(
        subset=FEATURE_COLUMNS
    )
    assert forecasts.forecast_label.dropna().index.equals(nodes.index)
    assert (
        forecasts.forecast_label.dropna()
        == LABELS[reference_probabilities(pairs, nodes).argmax(axis=1)]
    ).mean() >= 0.99
    assert len(read_stored_frame(tmp_path, "backtest_predictions")) == len(holdout)


def test_forecast_returns_only_baseline_for_single_class_training_data(spark, tmp_path):
    reports = [
        report_row(1, "A", 0, gap_pct=None),
        report_row(2, "A", 1, gap_pct=50.0),
        report_row(3, "A", 3),
    ]
    data_dir = write_tables(
        tmp_path, node_reports=reports, fulfilment_nodes=[node_row("A", gap_pct=80.0)]
    )
    assert forecasting.next_week_risk_forecast(spark, data_dir).collect() == [
        ("A", "HIGH", *[None] * 4, 1, None, 0.0)
    ]
