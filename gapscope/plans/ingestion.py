"""Ingest uploads, validate reports, and incrementally update the stored snapshot history."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, floor, least, lit

from gapscope.columns import RAW_METRIC_COLUMNS, SNAPSHOT_KEY
from gapscope.execution import run_concurrently, materialize
from gapscope.operators import snapshots
from gapscope.operators.features import nullify_non_finite_metrics
from gapscope.operators.validation import with_rule_violations
from gapscope.sources.storage import Folder
from gapscope.sources.tables import read_table, read_table_files, list_table_files
from gapscope.sources.uploads import accepted_rows, parse_uploads, select_rejected_rows
from gapscope.sources.upserts import UpsertTable

_MERGE_PROGRESS = "merge_progress.json"


def csv_upload_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the lines of uploaded CSV node tables that match the declared schema.

    Writes valid lines to ``accepted_rows``, and the rest to ``quarantine`` with their raw text and rejection reason.
    """
    return _ingest(
        spark, data_dir, Folder.for_output(spark, output_dir), "csv", "line_no"
    )


def json_upload_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse uploaded column-oriented JSON node tables into typed rows.

    Writes valid rows to ``accepted_rows``, and rejected documents and rows to ``quarantine`` with a rejection reason.
    """
    return _ingest(
        spark, data_dir, Folder.for_output(spark, output_dir), "json", "row_no"
    )


def upload_load_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each uploaded file's accepted and rejected row counts and whether it was readable.

    Writes the ``upload_audit`` table.
    """
    uploads = read_table(spark, data_dir, "node_uploads")
    counts = (
        parse_uploads(uploads)
        .groupBy("upload_id")
        .agg(
            expr("count_if(reject_reason IS NULL) AS n_accepted"),
            expr(
                "count_if(reject_reason IS NOT NULL AND row_no IS NOT NULL) AS n_rejected"
            ),
            expr("count(DISTINCT IF(reject_reason IS NULL, node, NULL)) AS n_nodes"),
            expr("bool_or(row_no IS NULL) AS is_unreadable"),
        )
    )
    status_expr = "CASE WHEN is_unreadable THEN 'unreadable' WHEN n_rejected > 0 THEN 'dirty' ELSE 'clean' END"
    audit = uploads.select("upload_id").join(counts, "upload_id", "left").fillna(0)
    audit = audit.withColumn("load_status", expr(status_expr)).drop("is_unreadable")
    return Folder.for_output(spark, output_dir).write_table("upload_audit", audit)


def report_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per report and violated data quality rule.

    Writes valid reports to ``sound_reports``, invalid reports and their violations to ``quarantine``, and
    violation counts per rule to ``rule_counts``.
    """
    output = Folder.for_output(spark, output_dir)
    checked_reports = materialize(
        with_rule_violations(read_table(spark, data_dir, "node_reports").distinct())
    )
    quarantined = output.write_table(
        "quarantine", checked_reports.filter("size(broken_rules) > 0")
    )
    violations = quarantined.select(
        "report_id", explode("broken_rules").alias("rule_name"), *SNAPSHOT_KEY
    )
    output.write_tables(
        sound_reports=checked_reports.filter("size(broken_rules) = 0").drop(
            "broken_rules"
        ),
        rule_counts=violations.groupBy("rule_name").agg(count("*").alias("n_reports")),
    )
    return violations


def weekly_snapshot_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Upsert reports in arrival order into a history with one snapshot per node and week.

    Maintains ``snapshots``, partitioned by week, and writes reports with a missing node or week to
    ``quarantine``. Processed files are logged in ``merged_files``, so a rerun with the same ``output_dir``
    reads only new or changed files, regardless of how old their reports are.
    """
    output = Folder.for_output(spark, output_dir)
    stored = UpsertTable(
        output,
        "snapshots",
        read_table(spark, data_dir, "node_reports").schema,
        "week_start",
    )
    merge_no = (output.read_document(_MERGE_PROGRESS) or {}).get("n_merges", 0)
    pending_files = materialize(
        _exclude_logged_rows(
            list_table_files(spark, data_dir, "node_reports"),
            output,
            "merged_files",
            merge_no,
        )
    )
    # Spark already holds the file listing on the driver, so collecting the paths is not a bottleneck.
    if paths := [row.path for row in pending_files.select("path").collect()]:
        reports = nullify_non_finite_metrics(
            read_table_files(spark, data_dir, "node_reports", paths)
        )
        missing_key_reports = _exclude_logged_rows(
            reports.filter(f"NOT ({snapshots.HAS_SNAPSHOT_KEY})"),
            output,
            "quarantine",
            merge_no,
        )
        run_concurrently(
            spark,
            lambda: output.write_batch(
                "quarantine", materialize(missing_key_reports), merge_no
            ),
            partial(
                _merge_reports,
                reports.filter(snapshots.HAS_SNAPSHOT_KEY),
                stored,
                n_batches,
            ),
        )
        output.write_batch("merged_files", pending_files, merge_no)
        output.write_document(_MERGE_PROGRESS, {"n_merges": merge_no + 1})
    return stored.read().select(*SNAPSHOT_KEY, "report_id", *RAW_METRIC_COLUMNS)


def upload_snapshot_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the planners' uploaded corrections to the snapshot history and relabel the affected rows.

    Snapshots and corrections are both upserted into ``corrected_snapshots``, which is partitioned by week.
    This preserves corrections from earlier runs and rewrites only the partitions that change. Rejected lines
    and documents are written to ``quarantine``.
    """
    output = Folder.for_output(spark, output_dir)
    reported_rows = snapshots.weekly_snapshots(
        read_table(spark, data_dir, "node_reports")
    )
    reported_rows = snapshots.snapshots_to_history_rows(
        nullify_non_finite_metrics(reported_rows)
    )
    stored = UpsertTable(
        output, "corrected_snapshots", reported_rows.schema, "week_start"
    )
    parsed_rows = materialize(
        parse_uploads(read_table(spark, data_dir, "node_uploads"))
    )
    changes = reported_rows.unionByName(
        snapshots.uploads_to_history_rows(accepted_rows(parsed_rows))
    )

    def apply_changes() -> None:
        stored.upsert(
            materialize(snapshots.filter_effective_changes(changes, stored.read())),
            snapshots.resolve_corrections,
        )

    run_concurrently(
        spark,
        apply_changes,
        partial(output.write_table, "quarantine", select_rejected_rows(parsed_rows)),
    )
    return stored.read().select(
        *SNAPSHOT_KEY, "merge_action", "upload_id", *RAW_METRIC_COLUMNS, "risk_label"
    )


def _ingest(
    spark: SparkSession, data_dir: str, output: Folder, file_format: str, position: str
) -> DataFrame:
    uploads = read_table(spark, data_dir, "node_uploads").filter(
        col("file_format") == file_format
    )
    parsed_rows = materialize(parse_uploads(uploads))
    valid_rows = accepted_rows(parsed_rows).select(
        "upload_id", "row_no", "week_start", "node", *RAW_METRIC_COLUMNS
    )
    return output.write_tables(
        accepted_rows=valid_rows.withColumnRenamed("row_no", position),
        quarantine=select_rejected_rows(parsed_rows).withColumnRenamed(
            "row_no", position
        ),
    )["accepted_rows"]


def _exclude_logged_rows(
    rows: DataFrame, output: Folder, log: str, merge_no: int
) -> DataFrame:
    """Return the distinct rows not already recorded in the ``log`` table by a completed merge."""
    logged_rows = output.read_table(
        log, rows.withColumn("batch_no", lit(merge_no)).schema
    )
    return rows.subtract(
        logged_rows.filter(col("batch_no") < merge_no).drop("batch_no")
    )


def _merge_reports(reports: DataFrame, stored: UpsertTable, n_batches: int) -> None:
    """Batch reports into equal-width arrival time intervals and upsert the batches in order.

    The upsert is idempotent, so an interrupted run can safely replay the batches.
    """
    received_micros = expr(
        "timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01', received_at)"
    )
    [(min_micros, max_micros)] = reports.agg(
        F.min(received_micros), F.max(received_micros)
    ).collect()
    if min_micros is None:
        return
    batched_reports = reports.withColumn(
        "span",
        floor(
            (received_micros - min_micros)
            / ((max_micros - min_micros) // n_batches + 1)
        ),
    )
    latest_reports = materialize(
        snapshots.latest_rows(
            batched_reports, [*SNAPSHOT_KEY, "span"], snapshots.REPORT_ORDER_COLUMNS
        )
    )
    for batch_index in range(n_batches):
        batch = latest_reports.filter(least("span", lit(n_batches - 1)) == batch_index)
        stored.upsert(batch.drop("span"), snapshots.weekly_snapshots)
