"""Evaluate the logged runs of earlier experiments. Duplicate log rows are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gapscope.columns import CLASSIFIER_NAMES
from gapscope.operators import curves, metrics
from gapscope.operators.leaderboards import (
    IS_SCORED,
    build_experiment_leaderboard,
    compute_run_confusion_counts,
)
from gapscope.sources.storage import Folder
from gapscope.sources.tables import read_table

_RESULTS_SCHEMA = (
    "experiment string, classification_accuracy map<string, double>, best_model string"
)


def run_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's accuracy and its majority-class baseline accuracy."""
    runs, prediction_log = _read_runs_and_prediction_log(spark, data_dir)
    accuracies = metrics.accuracy(
        compute_run_confusion_counts(runs, prediction_log), ["run_id"]
    )
    return (
        runs.select("run_id")
        .join(accuracies, "run_id", "left")
        .fillna(0, ["n_samples", "n_correct"])
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's per-class precision, recall, F1 and support, plus accuracy and macro and weighted averages."""
    return metrics.class_report(
        compute_run_confusion_counts(*_read_runs_and_prediction_log(spark, data_dir)),
        ["run_id"],
    )


def run_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's multiclass log loss, or null for runs with no logged probabilities."""
    runs, prediction_log = _read_runs_and_prediction_log(spark, data_dir)
    samples = prediction_log.selectExpr(
        "run_id", "sample_id", "true_code", "get(probability, true_code) AS chance"
    ).distinct()
    class_losses = metrics.aggregate_log_loss(
        samples, ["run_id", "true_code"], "chance"
    ).join(runs, "run_id")
    run_losses = (
        class_losses.filter(IS_SCORED)
        .groupBy("run_id")
        .agg(
            expr("sum(n_samples) AS n_samples"),
            expr("sum(total_loss) / sum(n_samples) AS log_loss"),
        )
    )
    return (
        runs.select("run_id")
        .join(run_losses, "run_id", "left")
        .fillna(0, ["n_samples"])
    )


def training_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate logged batch losses into per-epoch training and validation loss, with the running minimum loss."""
    return curves.with_best_loss(
        curves.aggregate_epoch_losses(read_table(spark, data_dir, "batch_losses"))
    )


def training_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each network run: minimum and final loss, best epoch, and whether early-stopping patience ran out."""
    return curves.summarise_runs(
        curves.aggregate_epoch_losses(read_table(spark, data_dir, "batch_losses"))
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each experiment's models by the accuracy of their latest finished run."""
    return build_experiment_leaderboard(
        *_read_runs_and_prediction_log(spark, data_dir)
    ).selectExpr(
        "experiment",
        "model_name",
        "run_id",
        "n_samples",
        "accuracy",
        "model_rank",
        "model_rank = 1 AS is_top",
    )


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each experiment's most accurate model, breaking ties by earliest start time."""
    top_ranked = build_experiment_leaderboard(
        *_read_runs_and_prediction_log(spark, data_dir)
    ).filter("model_rank = 1")
    best_models = top_ranked.groupBy("experiment").agg(
        expr(
            "min_by(struct(model_name, run_id, accuracy), struct(started_at, run_id)) AS winner"
        ),
        expr("int(count(*)) AS n_tied"),
    )
    return best_models.select("experiment", "winner.*", "n_tied")


def experiment_results_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one JSON document per experiment, with each classifier's accuracy and the best model.

    The documents are written to ``experiment_results`` as JSON Lines, then read back to build the result.
    """
    runs, prediction_log = _read_runs_and_prediction_log(spark, data_dir)
    results = (
        build_experiment_leaderboard(runs, prediction_log)
        .groupBy("experiment")
        .agg(
            expr(
                "map_from_entries(sort_array(collect_list(struct(model_name, accuracy)))) AS accuracies"
            ),
            expr("max(IF(is_best, model_name, NULL)) AS best_model"),
        )
    )
    documents = (
        runs.select("experiment")
        .distinct()
        .join(results, "experiment", "left")
        .selectExpr(
            "experiment",
            "coalesce(accuracies, map()) AS classification_accuracy",
            "best_model",
        )
    )
    output = Folder.for_output(spark, output_dir)
    output.write_table("experiment_results", documents, "json")
    return output.read_table("experiment_results", _RESULTS_SCHEMA, "json").selectExpr(
        "experiment",
        "size(classification_accuracy) AS n_models",
        *(
            f"classification_accuracy['{name}'] AS {name}_accuracy"
            for name in CLASSIFIER_NAMES
        ),
        "best_model",
    )


def _read_runs_and_prediction_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "model_runs"), read_table(
        spark, data_dir, "prediction_log"
    )
