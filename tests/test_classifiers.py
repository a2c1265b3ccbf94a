"""Trainer tests on small synthetic datasets: numerics, held-out accuracy, persistence, stopping and resuming."""

from dataclasses import replace

import numpy as np
import pytest

from gapscope.execution import create_small_dataframe
from gapscope.models.risk_model import RiskModel
from gapscope.models.scorers import LayerScorer, LinearScorer
from gapscope.operators.passes import CachedBlocks
from gapscope.operators.scaling import Scaler
from gapscope.operators.training_sets import TrainingSet
from tests.support import make_vector_df

CLASSES = ["HIGH", "LOW", "MEDIUM"]


def make_blobs(n_samples, separation=5.0):
    rng = np.random.default_rng(0)
    label_codes = rng.integers(3, size=n_samples)
    return (
        rng.normal(size=(n_samples, 3)) + separation * np.eye(3)[label_codes],
        label_codes,
    )


def training_set(spark, vectors, label_codes):
    """Build a TrainingSet with the last 20% of rows as the test split."""
    rows = [
        (
            key,
            CLASSES[label_code],
            "train" if key < 0.8 * len(label_codes) else "test",
            vector,
        )
        for key, (vector, label_code) in enumerate(zip(vectors.tolist(), label_codes))
    ]
    df = create_small_dataframe(
        spark,
        rows,
        "key int, risk_label string, split_name string, features array<double>",
    )
    return TrainingSet.of(df.repartition(3), ["key"], Scaler.identity(["a", "b", "c"]))


def test_large_logits_produce_finite_probabilities(spark):
    weights = [[1e6], [-1e6], [1e6]]
    bias = [0.0, 0.0, 0.0]
    df = make_vector_df(spark, [[1e9]])
    layer = {"layer_kind": "dense", "weights": weights, "bias": bias}
    for scorer in (LinearScorer(weights, bias), LayerScorer([layer])):
        [row] = RiskModel(Scaler.identity(["a"]), CLASSES, scorer).predict(df).collect()
        assert (row.probability, row.predicted_label) == ([0.5, 0.0, 0.5], "HIGH")
