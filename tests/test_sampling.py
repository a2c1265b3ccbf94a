"""Tests that samples and splits have exact sizes, the expected distribution, and do not depend on partitioning."""

import math

import numpy as np
import pandas as pd
import pytest

from gapscope.columns import FEATURE_COLUMNS
from gapscope.execution import create_small_dataframe
from gapscope.operators.sampling import (
    bootstrap,
    allocate_test_counts,
    hold_out_last,
    split_stratified,
    split_bernoulli,
)
from gapscope.operators.training_sets import TrainingSet
from gapscope.plans import features_sql, sampling
from gapscope.plans.inputs_sql import NODES
from gapscope.sources.storage import Folder
from tests.awkward_tables import EDGE_CASE_NODE_CODES
from tests.support import local, run_sql, read_stored_frame

KEY = ["node", "week_start"]
COLUMNS = list(FEATURE_COLUMNS)


@pytest.fixture(scope="module")
def labelled(medium_dir):
    snapshots = run_sql(features_sql.FEATURE_VECTORS, medium_dir).to_pandas()
    return snapshots.dropna().sort_values(KEY, ignore_index=True)


def assert_is_gaussian_noise(noise):
    tolerance = 1 / math.sqrt(noise.size)
    assert abs(noise.mean()) < 0.75 * tolerance
    assert abs(noise.std() - 0.15) < 0.6 * tolerance
    assert abs((np.abs(noise) <= 0.15).mean() - 0.68269) < 3 * tolerance
    assert np.abs(
        np.corrcoef(noise.T) - np.eye(noise.shape[1])
    ).max() < 4.5 / math.sqrt(len(noise))


def assert_stratified_counts(pdf, share=0.2):
    test_counts = pdf[pdf.split_name == "test"].risk_label.value_counts().to_dict()
    assert test_counts == allocate_test_counts(
        pdf.risk_label.value_counts().to_dict(), share
    )


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        (
            {"HIGH": 100, "LOW": 150, "MEDIUM": 250},
            {"HIGH": 20, "LOW": 30, "MEDIUM": 50},
        ),
        ({"MEDIUM": 2, "LOW": 2, "HIGH": 2}, {"HIGH": 1, "LOW": 1, "MEDIUM": 0}),
        ({"HIGH": 1, "LOW": 14}, {"HIGH": 0, "LOW": 3}),
        ({}, {}),
    ],
)
def test_allocation_uses_largest_remainder_method(sizes, quotas):
    assert allocate_test_counts(sizes) == quotas


def test_sampling_is_independent_of_partitioning_and_row_order(spark, as_if_large):
    input_df = spark.range(600).selectExpr(
        "id", "IF(id % 3 = 0, 'HIGH', 'LOW') AS risk_label"
    )
    repartitioned_dfs = [
        input_df.coalesce(1),
        input_df.sort("id", ascending=False).repartition(7),
    ]
    for sample_fn in (
        lambda df: bootstrap(df, ["id"], 500),
        lambda df: split_stratified(df, ["id"]).rows,
    ):
        first, second = (sorted(sample_fn(df).collect()) for df in repartitioned_dfs)
        assert first == second


def test_stratified_split_handles_edge_case_keys_and_rejects_unlabelled_rows(spark):
    df = create_small_dataframe(
        spark,
        [(code, code[:1]) for code in EDGE_CASE_NODE_CODES],
        "node string, risk_label string",
    )
    assert_stratified_counts(
        local(split_stratified(df, ["node"], test_share=1).rows), share=1
    )
    with pytest.raises(ValueError, match="without a risk_label"):
        split_stratified(df.replace("A", None, "risk_label"), ["node"])


def test_empty_test_split_falls_back_to_full_table(spark):
    with pytest.warns(UserWarning, match="whole table"):
        rows = split_bernoulli(spark.range(3), ["id"], test_share=1e-9).collect()
    assert all(row.in_train and row.in_test for row in rows)


def test_holds_out_last_15_percent_for_validation(spark):
    validation = local(
        hold_out_last(spark.range(400), ["id"]).where("is_validation"), "id"
    )
    assert validation.id.tolist() == list(range(340, 400))


def test_bootstrap_sample(spark, medium_dir, labelled):
    samples = local(sampling.bootstrap_sample(spark, medium_dir), "sample_id")
    n = len(labelled)
    assert samples.sample_id.tolist() == list(range(n))
    assert len(samples.merge(labelled, on=[*KEY, "risk_label"])) == n
    assert abs(
        len(samples.drop_duplicates(KEY)) / n - (1 - 1 / math.e)
    ) < 2 / math.sqrt(n)


def test_gaussian_jitter(spark, medium_dir):
    result = local(sampling.gaussian_jitter(spark, medium_dir), "node", "feature_name")
    assert_is_gaussian_noise(
        (result.noisy_value - result.scaled_value)
        .to_numpy()
        .reshape(-1, len(FEATURE_COLUMNS))
    )


def test_stratified_split(spark, medium_dir, labelled, tmp_path):
    result = local(sampling.stratified_split(spark, medium_dir, tmp_path), *KEY)
    assert result[KEY].equals(labelled[KEY])
    assert_stratified_counts(result)
    is_test = result.split_name == "test"
    assert (
        result.label_test_rows == is_test.groupby(result.risk_label).transform("sum")
    ).all()
    weekly_counts = is_test.groupby(result.week_start).agg(["sum", "size"])
    assert (
        np.abs(weekly_counts["sum"] - weekly_counts["size"] / 5)
        < 2 * np.sqrt(weekly_counts["size"])
    ).all()
    split_counts = (
        read_stored_frame(tmp_path, "split_counts")
        .set_index(["split_name", "risk_label"])
        .n_rows
    )
    assert (
        split_counts.to_dict()
        == result.groupby(["split_name", "risk_label"]).size().to_dict()
    )


def test_random_split(spark, medium_dir):
    result = local(sampling.random_split(spark, medium_dir))
    assert (result.in_train != result.in_test).all()
    assert abs(result.in_test.sum() - len(result) / 5) < 2 * math.sqrt(len(result))


def test_history_scaler_is_fitted_on_train_split(spark, medium_dir, labelled, tmp_path):
    result = local(sampling.history_training_set(spark, medium_dir, tmp_path), *KEY)
    train = labelled[COLUMNS][result.split_name == "train"]
    pd.testing.assert_frame_equal(
        result[COLUMNS], (labelled[COLUMNS] - train.mean()) / train.std(ddof=0)
    )
    assert_stratified_counts(result)
    assert set(zip(result.risk_label, result.label_code)) == {
        ("HIGH", 0),
        ("LOW", 1),
        ("MEDIUM", 2),
    }

    saved = TrainingSet.load(Folder(spark, str(tmp_path)))
    assert (saved.n_train, saved.rows.count()) == (len(train), len(result))
    assert saved.scaler.means == pytest.approx(train.mean().tolist())
    assert read_stored_frame(tmp_path, "set_aside").merge(result, on=KEY).empty


def test_augmented_samples_preserve_source_node_labels(spark, medium_dir):
    samples = local(sampling.augmented_training_set(spark, medium_dir), "sample_id")
    scaled = (
        run_sql(features_sql.STANDARDIZED_NODES, medium_dir)
        .to_pandas()
        .set_index("node")
    )
    labels = (
        run_sql(f"FROM {NODES}", medium_dir)
        .to_pandas()
        .set_index("node")
        .risk_label[scaled.index]
        .dropna()
    )
    assert samples.sample_id.tolist() == list(range(50 * len(labels)))
    assert samples.risk_label.tolist() == labels[samples.node].tolist()
    assert 32 < samples.node.value_counts().var() < 70
    assert_stratified_counts(samples)
    assert_is_gaussian_noise(
        samples[COLUMNS].to_numpy() - scaled.loc[samples.node].to_numpy()
    )


def test_leak_free_training_set_excludes_test_nodes_from_scaler_fit_and_augmentation(
    spark, medium_dir
):
    samples = local(sampling.leak_free_training_set(spark, medium_dir), "sample_id")
    nodes = (
        run_sql(f"FROM {NODES}", medium_dir)
        .to_pandas()
        .set_index("node")[[*COLUMNS, "risk_label"]]
        .dropna()
    )
    train, test = (samples[samples.split_name == split] for split in ("train", "test"))
    train_features = nodes.drop(test.node)[COLUMNS]
    scaled = (nodes[COLUMNS] - train_features.mean()) / train_features.std(ddof=0)

    assert set(train.node) <= set(train_features.index)
    assert train.sample_id.tolist() == list(range(50 * len(train_features)))
    assert test.sample_id.tolist() == list(
        range(len(train), len(train) + math.ceil(len(nodes) / 5))
    )
    assert test.node.tolist() == sorted(test.node)
    assert test[COLUMNS].to_numpy() == pytest.approx(scaled.loc[test.node].to_numpy())
    assert_is_gaussian_noise(
        train[COLUMNS].to_numpy() - scaled.loc[train.node].to_numpy()
    )
