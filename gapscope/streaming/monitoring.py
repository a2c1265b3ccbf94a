"""Streaming jobs that maintain tables of uploads, alerts, scores, node states and model accuracy.

None of the jobs sets a watermark, so corrections and duplicates are handled however late they arrive.
State is keyed by report, node or sample, which avoids skew when one node or run dominates the input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, to_date, trunc

from gapscope.columns import MEASURE_COLUMNS, SNAPSHOT_KEY
from gapscope.execution import run_concurrently
from gapscope.functions.measures import alert_level
from gapscope.models.risk_model import PREDICTION_COLUMNS
from gapscope.operators.features import with_measures
from gapscope.operators.leaderboards import IS_SCORED
from gapscope.operators.snapshots import (
    HAS_SNAPSHOT_KEY,
    REPORT_ORDER_COLUMNS,
    latest_rows,
)
from gapscope.sources.saved_models import SavedModels
from gapscope.sources.storage import Folder
from gapscope.sources.tables import read_stream, read_table
from gapscope.sources.uploads import accepted_rows, parse_uploads, select_rejected_rows
from gapscope.sources.upserts import ChangeLogTable, UpsertTable
from gapscope.streaming.label_ledger import append_batch_deltas, aggregate_count_deltas
from gapscope.streaming.sinks import append_stream, apply_stream


def stream_upload_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest uploaded node files as they arrive, adding measures and a risk label to each row.

    Appends valid rows to ``accepted_rows``, and rejected lines and documents to ``quarantine``.
    """
    store = Folder.for_output(spark, output_dir)
    parsed = parse_uploads(
        read_stream(spark, data_dir, "node_uploads", files_per_batch)
    )

    def label_accepted_rows(df: DataFrame) -> DataFrame:
        enriched = with_measures(accepted_rows(df))
        return enriched.select(
            "upload_id",
            "row_no",
            "week_start",
            "node",
            "gap_pct",
            *MEASURE_COLUMNS,
            "risk_label",
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            partial(
                store.write_batch,
                "accepted_rows",
                label_accepted_rows(batch_df),
                batch_id,
            ),
            partial(
                store.write_batch,
                "quarantine",
                select_rejected_rows(batch_df),
                batch_id,
            ),
        )

    apply_stream(parsed, store, "uploads", process_batch)
    return store.read_table("accepted_rows", label_accepted_rows(parsed).schema)


def stream_risk_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit one alert for each incoming report whose alert level is orange or red. Appends to ``alerts``."""
    reports = with_measures(
        read_stream(spark, data_dir, "node_reports", files_per_batch)
    )
    alerts = reports.withColumn("alert_level", alert_level()).filter(
        "node IS NOT NULL AND alert_level != 'green'"
    )
    alerts = alerts.select(
        "report_id",
        *SNAPSHOT_KEY,
        "gap_pct",
        "alert_level",
        "risk_label",
        *MEASURE_COLUMNS,
    )
    return append_stream(
        alerts.dropDuplicates(["report_id"]),
        Folder.for_output(spark, output_dir),
        "alerts",
    )


def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score each incoming report with the saved step-decay network, and assign it to a saved segment.

    Appends one row per input row to ``scored_reports``; reports that cannot be scored get nulls.
    """
    models = SavedModels(spark, data_dir)
    reports = read_stream(spark, data_dir, "node_reports", files_per_batch)
    scored = models.classifier("network_step_decay").transform(
        models.segments().transform(reports)
    )
    scored = scored.select(
        "report_id", *SNAPSHOT_KEY, *PREDICTION_COLUMNS, "cluster_no"
    )
    return append_stream(scored, Folder.for_output(spark, output_dir), "scored_reports")


def stream_latest_node_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each node's latest week, gap and risk label as reports and corrections arrive.

    Appends one row per node in each micro-batch to the change log referenced by ``node_state.json``.
    """
    reports = with_measures(
        read_stream(spark, data_dir, "node_reports", files_per_batch).filter(
            HAS_SNAPSHOT_KEY
        )
    )
    reports = reports.select(
        *SNAPSHOT_KEY, *REPORT_ORDER_COLUMNS, "gap_pct", *MEASURE_COLUMNS, "risk_label"
    )
    deduplicate = partial(
        latest_rows, keys=["node"], recency=["week_start", *REPORT_ORDER_COLUMNS]
    )
    state = ChangeLogTable(
        Folder.for_output(spark, output_dir), "node_state", reports.schema, deduplicate
    )
    apply_stream(reports, state.folder, state.name, state.upsert)
    return state.read().drop("reported_at")


def stream_weekly_risk_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain weekly node counts per risk label in ``risk_counts`` as corrections move nodes between labels.

    Each micro-batch logs its new latest reports to ``winning_reports`` and its count deltas to ``count_changes``.
    """
    store = Folder.for_output(spark, output_dir)
    reports = with_measures(
        read_stream(spark, data_dir, "node_reports", files_per_batch).filter(
            HAS_SNAPSHOT_KEY
        )
    )
    reports = reports.select(
        *SNAPSHOT_KEY, *REPORT_ORDER_COLUMNS, "gap_pct", "risk_label"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch_deltas(store, batch_df, batch_id)
        store.write_table("risk_counts", aggregate_count_deltas(store))

    apply_stream(reports, store, "risk_counts", process_batch)
    return store.read_table("risk_counts", aggregate_count_deltas(store).schema)


def stream_run_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each run's accuracy per UTC day in ``daily_accuracy`` as its predictions are logged.

    The underlying counts per run, day and true class are stored in ``class_tallies``.
    """
    runs = read_table(spark, data_dir, "model_runs").select(
        "run_id", "model_name", "class_names"
    )
    predictions = read_stream(spark, data_dir, "prediction_log", files_per_batch).drop(
        "probability"
    )
    samples = predictions.dropDuplicates(["run_id", "sample_id"]).withColumn(
        "log_date", to_date("logged_at")
    )
    # Aggregate before joining to the runs, because streaming queries cannot split skewed join partitions.
    group_keys = ["run_id", "log_date", "true_code"]
    class_counts = (
        samples.dropna(subset="true_code")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("n_samples"),
            expr("count_if(predicted_code = true_code) AS n_correct"),
        )
    )
    class_counts = class_counts.withColumn("log_month", trunc("log_date", "month"))
    store = Folder.for_output(spark, output_dir)
    counts_table = UpsertTable(store, "class_tallies", class_counts.schema, "log_month")

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Counts only increase, so the row with the larger n_samples is the latest version.
        updated_partitions = counts_table.upsert(
            batch_df, partial(latest_rows, keys=group_keys, recency=["n_samples"])
        )
        store.write_partitions(
            "daily_accuracy",
            _compute_daily_accuracy(updated_partitions, runs),
            "log_month",
        )

    apply_stream(class_counts, store, "daily_accuracy", process_batch)
    return store.read_table(
        "daily_accuracy", _compute_daily_accuracy(counts_table.read(), runs).schema
    ).drop("log_month")


def _compute_daily_accuracy(class_counts: DataFrame, runs: DataFrame) -> DataFrame:
    scored = class_counts.join(runs, "run_id").filter(IS_SCORED)
    return scored.groupBy("run_id", "log_date", "model_name", "log_month").agg(
        expr("sum(n_samples) AS n_samples"),
        expr("sum(n_correct) AS n_correct"),
        expr("sum(n_correct) / sum(n_samples) AS accuracy"),
    )
