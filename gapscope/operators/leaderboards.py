"""Rank models and features. Window functions here run over aggregated data, with one row per model or feature."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, expr, get, rank, row_number

from gapscope.execution import create_small_dataframe
from gapscope.operators.metrics import accuracy, compute_confusion_counts
from gapscope.operators.snapshots import latest_rows

# A logged sample is scored only if its true code is a valid index into its run's classes.
IS_SCORED = "true_code >= 0 AND true_code < size(class_names)"


def compute_run_confusion_counts(runs_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return confusion counts for each logged run, decoded with that run's ``class_names``.

    The log is aggregated before the join to avoid skew when one run accounts for most of its rows.
    """
    samples_df = log_df.select(
        "run_id", "sample_id", "true_code", "predicted_code"
    ).distinct()
    counts_df = compute_confusion_counts(
        samples_df, ["run_id"], "true_code", "predicted_code"
    )
    decoded_df = counts_df.join(
        runs_df.select("run_id", "class_names"), "run_id"
    ).withColumns(
        {
            name: get("class_names", col(name))
            for name in ("true_label", "predicted_label")
        }
    )
    return decoded_df.dropna(subset="true_label")


def rank_models(
    scores_df: DataFrame, group_cols: Sequence[str], tiebreak_cols: Sequence[str]
) -> DataFrame:
    """Add ``model_rank``, which tied models share, and ``is_best``, with ties broken by ``tiebreak_cols``.

    Accuracy (``n_correct / n_samples``) is compared to 36 decimal places, because distinct fractions
    with very large counts could round to the same double.
    """
    scale = "1000000000000000000BD"
    accuracy_parts = [
        f"n_correct * {scale} div n_samples",
        f"bigint(n_correct * {scale} % n_samples) * {scale} div n_samples",
    ]
    accuracy_desc = [expr(part).desc() for part in accuracy_parts]
    window = Window.partitionBy(*group_cols)
    return scores_df.withColumns(
        {
            "model_rank": rank().over(window.orderBy(*accuracy_desc)),
            "is_best": row_number().over(window.orderBy(*accuracy_desc, *tiebreak_cols))
            == 1,
        }
    )


def build_experiment_leaderboard(runs_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Rank the models in each experiment, using each model's latest finished run that has scored samples."""
    finished_df = runs_df.filter("run_status = 'finished'")
    scored_df = finished_df.join(
        accuracy(compute_run_confusion_counts(finished_df, log_df), ["run_id"]),
        "run_id",
    )
    latest_df = latest_rows(
        scored_df, ["experiment", "model_name"], ["started_at", "run_id"]
    )
    return rank_models(latest_df, ["experiment"], ["started_at", "run_id"])


def compute_gain_importance(splits_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank all features by mean split gain, given one ``feature_no, gain`` row per split."""
    gains_df = splits_df.groupBy("feature_no").agg(
        count("*").alias("n_splits"), avg("gain").alias("mean_gain")
    )
    names_df = create_small_dataframe(
        splits_df.sparkSession,
        enumerate(features),
        "feature_no int, feature_name string",
    )
    all_features_df = names_df.join(gains_df, "feature_no", "left").fillna(0)
    ranked_df = all_features_df.agg(
        expr(
            "sort_array(collect_list(struct(-mean_gain, feature_no, feature_name, n_splits, mean_gain))) AS rows"
        ),
        expr("sum(mean_gain) AS total"),
    )
    return ranked_df.selectExpr(
        "total", "posexplode(rows) AS (position, feature)"
    ).selectExpr(
        "feature.feature_name",
        "feature.n_splits",
        "feature.mean_gain",
        "coalesce(try_divide(feature.mean_gain, total), 0D) AS importance",
        "position + 1 AS importance_rank",
    )
