"""Forecast next week's gap risk from this week's metrics."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gapscope.columns import FEATURE_COLUMNS, SNAPSHOT_KEY
from gapscope.execution import run_concurrently, materialize
from gapscope.models.mllib import LogisticRegression
from gapscope.models.risk_model import (
    PREDICTION_COLUMNS,
    PROBABILITY_COLUMNS,
    RiskModel,
    with_null_predictions,
)
from gapscope.models.training import RUN_RECORD_FILE, Trainer, invalidate_run
from gapscope.operators.features import has_all_features
from gapscope.operators.training_sets import scale_given_split
from gapscope.plans.inputs import HISTORY_ORDER, load_current_nodes, load_history
from gapscope.sources.storage import Folder


def next_week_risk_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = 1.0,
) -> DataFrame:
    """Forecast each node's risk label for next week and backtest against a persistence (no-change) baseline.

    A logistic regression is trained on all feature-complete snapshots paired with the same node's label seven days
    later. A second model is fitted with the latest week's pairs held out and is evaluated on them. Writes ``model``,
    ``backtest_predictions``, ``forecasts``, and ``run.json`` with the settings and both accuracies. Each model needs
    at least two classes to be fitted; otherwise its predictions and metrics are null.
    """
    output = Folder.for_output(spark, output_dir)
    trainer = LogisticRegression(penalty=penalty)
    invalidate_run(output)
    pairs = _build_next_week_pairs(load_history(spark, data_dir))
    n_pairs = pairs.count()
    model, accuracies = run_concurrently(
        spark, partial(_fit, trainer, pairs), partial(_backtest, trainer, pairs, output)
    )
    nodes = load_current_nodes(spark, data_dir)
    if model:
        model.save(output.child("model"))
    forecasts = (
        model.transform(nodes) if model else with_null_predictions(nodes)
    ).select(
        "node",
        "risk_label",
        *PROBABILITY_COLUMNS.values(),
        col("predicted_label").alias("forecast_label"),
        lit(n_pairs).cast("bigint").alias("n_pairs"),
        *(lit(value).cast("double").alias(name) for name, value in accuracies.items()),
    )
    forecasts = output.write_table("forecasts", forecasts)
    output.write_document(
        RUN_RECORD_FILE, {"settings": asdict(trainer), "n_pairs": n_pairs, **accuracies}
    )
    return forecasts


def _build_next_week_pairs(snapshots: DataFrame) -> DataFrame:
    """Return feature-complete snapshots with their ``current_label`` and next week's ``risk_label`` as the target."""
    snapshots = materialize(
        snapshots.select(*SNAPSHOT_KEY, "risk_label", *FEATURE_COLUMNS)
    )
    current_features = snapshots.filter(has_all_features()).withColumnRenamed(
        "risk_label", "current_label"
    )
    next_week_labels = snapshots.dropna(subset="risk_label").selectExpr(
        "node", "week_start - 7 AS week_start", "risk_label"
    )
    return materialize(
        current_features.join(next_week_labels.hint("merge"), list(SNAPSHOT_KEY))
    )


def _fit(trainer: Trainer, pairs: DataFrame) -> RiskModel | None:
    dataset = scale_given_split(
        pairs.withColumn("split_name", lit("train")), HISTORY_ORDER
    )
    return (
        trainer.fit(dataset).model(dataset)
        if len(dataset.trained_classes) > 1
        else None
    )


def _backtest(
    trainer: Trainer, pairs: DataFrame, output: Folder
) -> dict[str, float | None]:
    is_latest_week = col("week_start") == pairs.agg(F.max("week_start")).first()[0]
    model = _fit(trainer, pairs.filter(~is_latest_week))
    holdout = pairs.filter(is_latest_week)
    if model:
        holdout = model.predict(holdout.withColumn("features", model.scaler.vector()))
    else:
        holdout = with_null_predictions(holdout)
    holdout = holdout.select(
        *SNAPSHOT_KEY, "current_label", "risk_label", *PREDICTION_COLUMNS
    )
    accuracies = output.write_table("backtest_predictions", holdout).selectExpr(
        "avg(int(predicted_label = risk_label)) AS backtest_accuracy",
        "avg(int(current_label <=> risk_label)) AS baseline_accuracy",
    )
    return accuracies.first().asDict()
