"""Detect anomalous nodes and snapshots with isolation forests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from gapscope.columns import NODE_KEY, SNAPSHOT_KEY
from gapscope.functions.randomness import DEFAULT_SEED
from gapscope.operators import isolation
from gapscope.operators.joins import join_lookup
from gapscope.operators.points import with_cohort
from gapscope.operators.scaling import Scaler
from gapscope.plans.inputs import (
    load_scaled_history,
    load_scaled_nodes,
    load_usable_history,
)
from gapscope.sources.saved_models import SavedModels
from gapscope.sources.storage import Folder


def isolation_forest_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contamination: float = isolation.CONTAMINATION,
    n_trees: int = 100,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute anomaly scores for this week's nodes and flag the highest (10% by default) with -1.

    Writes the flagged nodes to ``anomalies`` and their count to ``anomaly_count``.
    """
    scored_df = _fit_and_score(
        *load_scaled_nodes(spark, data_dir), NODE_KEY, n_trees=n_trees, seed=seed
    )
    flagged_df = isolation.flag_anomalies(scored_df, ["cohort"], contamination).drop(
        "cohort"
    )
    Folder.for_output(spark, output_dir).write_tables(
        **isolation.build_anomaly_tables(flagged_df, NODE_KEY)
    )
    return flagged_df


def history_anomaly_flags_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit one isolation forest on all weeks and flag approximately the top 10% of snapshots by anomaly score.

    Writes the flagged snapshots to ``anomalies`` and their count to ``anomaly_count``.
    """
    scored_df = _fit_and_score(*load_scaled_history(spark, data_dir), SNAPSHOT_KEY)
    flagged_df = isolation.flag_anomalies_approx(scored_df.drop("cohort"))
    Folder.for_output(spark, output_dir).write_tables(
        **isolation.build_anomaly_tables(flagged_df, SNAPSHOT_KEY)
    )
    return flagged_df


def saved_isolation_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score snapshots with the saved isolation forest and return each week's top 10% with their count."""
    models = SavedModels(spark, data_dir)
    scaled_df = load_usable_history(spark, data_dir).withColumn(
        "features", models.scaler("isolation_forest").vector()
    )
    scored_df = isolation.with_anomaly_scores(
        with_cohort(scaled_df), {0: models.isolation_forest()}
    )
    flagged_df = isolation.flag_anomalies(
        scored_df.select(*SNAPSHOT_KEY, "anomaly_score"), ["week_start"]
    )
    anomalies = flagged_df.filter(col("anomaly_flag") == isolation.ANOMALY)
    counts = anomalies.groupBy("week_start").agg(count("*").alias("n_anomalies"))
    return join_lookup(anomalies, counts, ["week_start"]).select(
        *SNAPSHOT_KEY, "anomaly_score", "n_anomalies"
    )


def _fit_and_score(
    rows: DataFrame, scaler: Scaler, keys: tuple[str, ...], **settings: int
) -> DataFrame:
    rows = with_cohort(rows)
    forests = isolation.fit_isolation_forests(
        rows, keys, {0: scaler.n_rows} if scaler.n_rows else {}, **settings
    )
    return isolation.with_anomaly_scores(rows, forests).select(
        "cohort", *keys, "anomaly_score"
    )
