"""Load the derived input tables shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapscope.columns import FEATURE_COLUMNS, NODE_KEY, SNAPSHOT_KEY
from gapscope.execution import materialize
from gapscope.operators.features import has_all_features, with_measures
from gapscope.operators.scaling import Scaler
from gapscope.operators.snapshots import weekly_snapshots
from gapscope.operators.training_sets import TrainingSet, split_then_scale
from gapscope.sources.tables import read_table

# Columns that must be non-null for a row to be used in classifier training.
TRAINING_COLUMNS = (*FEATURE_COLUMNS, "risk_label")

# Sort snapshots chronologically so that the most recent ones are held out for validation.
HISTORY_ORDER = ("week_start", "node")


def load_current_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load this week's nodes with their derived measures and risk labels."""
    return with_measures(read_table(spark, data_dir, "fulfilment_nodes"))


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one snapshot per node and past week, with its derived measures and risk label."""
    return with_measures(weekly_snapshots(read_table(spark, data_dir, "node_reports")))


def load_usable_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshots that have all ten features."""
    return load_history(spark, data_dir).filter(has_all_features())


def load_labelled_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshots that have all ten features and a risk label."""
    return load_history(spark, data_dir).filter(has_all_features(TRAINING_COLUMNS))


def load_split_history(spark: SparkSession, data_dir: str) -> TrainingSet:
    """Load the labelled history as a stratified 80/20 split, scaled using the training split's statistics."""
    return split_then_scale(load_labelled_history(spark, data_dir), HISTORY_ORDER)


def load_scaled_nodes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Scaler]:
    """Return this week's feature-complete nodes with ``risk_label`` and standardised ``features``, and the scaler."""
    usable_nodes = load_current_nodes(spark, data_dir).filter(has_all_features())
    scaler = Scaler.fit(usable_nodes)
    return (
        usable_nodes.select(*NODE_KEY, "risk_label", scaler.vector().alias("features")),
        scaler,
    )


def load_scaled_history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Scaler]:
    """Return all feature-complete snapshots with ``features`` standardised across all weeks, and the scaler."""
    usable_snapshots = materialize(
        load_usable_history(spark, data_dir).select(*SNAPSHOT_KEY, *FEATURE_COLUMNS)
    )
    scaler = Scaler.fit(usable_snapshots)
    return (
        usable_snapshots.select(*SNAPSHOT_KEY, scaler.vector().alias("features")),
        scaler,
    )


def load_planner_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the planners' deduplicated segment assignments, with one row per scheme and node."""
    return read_table(spark, data_dir, "node_segments").distinct()
