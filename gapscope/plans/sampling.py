"""Jobs for sampling, train/test splitting and training set preparation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline, lit

from gapscope.columns import FEATURE_COLUMNS, NODE_KEY, SNAPSHOT_KEY
from gapscope.execution import materialize, create_small_dataframe
from gapscope.functions.vectors import map_lookup
from gapscope.operators.features import find_incomplete_rows, has_all_features
from gapscope.operators.labels import encode_label
from gapscope.operators.sampling import (
    bootstrap,
    hold_out_last,
    add_gaussian_noise,
    split_stratified,
    split_bernoulli,
)
from gapscope.operators.training_sets import (
    augment_then_split,
    split_then_augment,
    split_then_scale,
)
from gapscope.plans.inputs import (
    HISTORY_ORDER,
    TRAINING_COLUMNS,
    load_current_nodes,
    load_history,
    load_labelled_history,
    load_scaled_nodes,
)
from gapscope.sources.storage import Folder


def bootstrap_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the labelled snapshots with replacement, preserving the row count and each snapshot's label."""
    population = _load_labels(spark, data_dir)
    return bootstrap(population, SNAPSHOT_KEY, population.count()).select(
        "sample_id", *population.columns
    )


def gaussian_jitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's scaled features before and after Gaussian noise augmentation."""
    nodes, _ = load_scaled_nodes(spark, data_dir)
    noisy_nodes = add_gaussian_noise(
        nodes.withColumn("scaled", col("features")), NODE_KEY, len(FEATURE_COLUMNS)
    )
    feature_values = arrays_zip(lit(list(FEATURE_COLUMNS)), "scaled", "features")
    return noisy_nodes.select(
        *NODE_KEY,
        inline(feature_values).alias("feature_name", "scaled_value", "noisy_value"),
    )


def stratified_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the labelled history exactly 80/20, stratified by label. Writes ``split_counts``."""
    split = split_stratified(_load_labels(spark, data_dir), HISTORY_ORDER)
    split_sizes = {"train": split.train_sizes, "test": split.test_sizes}
    counts = [
        (name, label, n_rows)
        for name, sizes in split_sizes.items()
        for label, n_rows in sizes.items()
    ]
    Folder.for_output(spark, output_dir).write_table(
        "split_counts",
        create_small_dataframe(
            spark, counts, "split_name string, risk_label string, n_rows bigint"
        ),
    )
    return split.rows.withColumn(
        "label_test_rows", map_lookup(split.test_sizes, "risk_label").cast("bigint")
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign about 20% of snapshots to the test set. Assignments are stable across corrections and new weeks."""
    return split_bernoulli(
        load_history(spark, data_dir).select(*SNAPSHOT_KEY), SNAPSHOT_KEY
    )


def validation_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the labelled snapshots in week and node order, and hold out the last 15% for validation."""
    return hold_out_last(
        _load_labels(spark, data_dir).select(*SNAPSHOT_KEY), HISTORY_ORDER
    )


def augmented_training_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Augment this week's nodes to 50 noisy samples per labelled node, then apply a stratified split.

    Writes ``train`` and ``test``, and saves the scaling parameters and class names to ``training_set.json``.
    """
    dataset = augment_then_split(
        load_current_nodes(spark, data_dir).filter(has_all_features()), NODE_KEY
    )
    dataset.save(Folder.for_output(spark, output_dir))
    return dataset.flattened("sample_id", *NODE_KEY, "risk_label", "split_name")


def leak_free_training_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split this week's nodes before augmenting them to prevent data leakage from the test set.

    Writes ``train`` and ``test``, and saves the scaling parameters and class names to ``training_set.json``.
    """
    dataset = split_then_augment(
        load_current_nodes(spark, data_dir).filter(has_all_features(TRAINING_COLUMNS)),
        NODE_KEY,
    )
    dataset.save(Folder.for_output(spark, output_dir))
    return dataset.flattened("sample_id", "split_name", *NODE_KEY, "risk_label")


def history_training_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare historical snapshots for training with label encoding, a stratified split and feature scaling.

    The scaler is fitted on the training split only. Writes ``train``, ``test`` and ``training_set.json``,
    and saves the excluded incomplete snapshots to ``set_aside``.
    """
    store = Folder.for_output(spark, output_dir)
    snapshots = materialize(
        load_history(spark, data_dir).select(*SNAPSHOT_KEY, *TRAINING_COLUMNS)
    )
    store.write_table(
        "set_aside", find_incomplete_rows(snapshots, SNAPSHOT_KEY, TRAINING_COLUMNS)
    )
    dataset = split_then_scale(
        snapshots.filter(has_all_features(TRAINING_COLUMNS)), HISTORY_ORDER
    )
    dataset.save(store)
    label_code = encode_label(dataset.class_names).alias("label_code")
    return dataset.flattened(*SNAPSHOT_KEY, "risk_label", label_code, "split_name")


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        load_labelled_history(spark, data_dir).select(*SNAPSHOT_KEY, "risk_label")
    )
