"""Classification metrics.

Predictions are first aggregated into confusion counts, with at most ``n_classes ** 2`` rows per group. Metrics are
computed from those counts, so groups with many predictions do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, inline

from gapscope.functions.vectors import row_log_loss


def compute_confusion_counts(
    df: DataFrame, group_cols: Sequence[str], label_col: str, prediction_col: str
) -> DataFrame:
    """Count each group's rows by ``true_label`` and ``predicted_label``, as ``n_rows``."""
    labels = [
        col(label_col).alias("true_label"),
        col(prediction_col).alias("predicted_label"),
    ]
    return df.groupBy(*group_cols, *labels).agg(count("*").alias("n_rows"))


def accuracy(confusion_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return ``n_samples``, ``n_correct``, ``accuracy`` and the largest class's ``majority_share`` per group."""
    per_class_df = confusion_df.groupBy(*group_cols, "true_label").agg(
        expr("sum(n_rows) AS support"),
        expr("sum(IF(predicted_label = true_label, n_rows, 0)) AS hits"),
    )
    return per_class_df.groupBy(*group_cols).agg(
        expr("sum(support) AS n_samples"),
        expr("sum(hits) AS n_correct"),
        expr("sum(hits) / sum(support) AS accuracy"),
        expr("max(support) / sum(support) AS majority_share"),
    )


def class_report(confusion_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return precision, recall, F1 and support for each class in the ``class_names`` column.

    Summary rows 'accuracy', 'macro avg' and 'weighted avg' follow the class rows. A zero denominator yields 0.
    """
    exploded_df = confusion_df.withColumn("row_name", explode("class_names"))
    counts_df = exploded_df.groupBy(*group_cols, "row_name").agg(
        expr("sum(IF(true_label = row_name, n_rows, 0)) AS support"),
        expr("sum(IF(predicted_label = row_name, n_rows, 0)) AS claimed"),
        expr(
            "sum(IF(true_label = row_name AND predicted_label = row_name, n_rows, 0)) AS hits"
        ),
    )
    formulas = {
        "precision_score": "try_divide(hits, claimed)",
        "recall_score": "try_divide(hits, support)",
        "f1_score": "try_divide(2 * hits, claimed + support)",
    }
    per_class_df = counts_df.withColumns(
        {name: expr(f"coalesce({sql}, 0D)") for name, sql in formulas.items()}
    )

    def build_summary_sql(row_name: str, scores: Sequence[str]) -> str:
        aliased_scores = ", ".join(
            f"{score} AS {name}" for score, name in zip(scores, formulas)
        )
        return f"struct('{row_name}' AS row_name, {aliased_scores}, sum(support) AS support)"

    summaries = [
        build_summary_sql(
            "accuracy", ["double(NULL)", "double(NULL)", "sum(hits) / sum(support)"]
        ),
        build_summary_sql("macro avg", [f"avg({name})" for name in formulas]),
        build_summary_sql(
            "weighted avg",
            [f"sum({name} * support) / sum(support)" for name in formulas],
        ),
    ]
    rows_sql = f"concat(collect_list(struct(row_name, {', '.join(formulas)}, support)), array({', '.join(summaries)}))"
    return (
        per_class_df.groupBy(*group_cols)
        .agg(expr(rows_sql).alias("rows"))
        .select(*group_cols, inline("rows"))
    )


def aggregate_log_loss(
    df: DataFrame, group_cols: Sequence[str], prob_col: str
) -> DataFrame:
    """Return ``n_samples`` and ``total_loss`` per group, given the predicted probability of each row's true class.

    Rows whose probability is null or outside [0, 1] are excluded.
    """
    valid_df = df.filter(col(prob_col).between(0, 1))
    return valid_df.groupBy(*group_cols).agg(
        count("*").alias("n_samples"),
        F.sum(row_log_loss(col(prob_col))).alias("total_loss"),
    )
