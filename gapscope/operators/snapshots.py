"""Deduplicate reports and merge corrections into one row per node and week."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last, expr, isnull, max_by, struct

from gapscope.columns import RAW_METRIC_COLUMNS, SNAPSHOT_KEY
from gapscope.functions.measures import risk_band
from gapscope.operators.ranking import top_n_per_group

HAS_SNAPSHOT_KEY = "node IS NOT NULL AND week_start IS NOT NULL"

# Sort key for a node's reports within a week; the highest value is the latest report.
REPORT_ORDER_COLUMNS = ("reported_at", "report_id")

# Sort key for all versions of a corrected snapshot; uploads always take precedence over reports.
VERSION_ORDER_COLUMNS = ("uploaded_at", "upload_id", "row_no", *REPORT_ORDER_COLUMNS)


def latest_rows(
    frame: DataFrame, keys: Sequence[str], recency: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``recency``. Nulls are treated as oldest."""
    return top_n_per_group(
        frame, keys, [desc_nulls_last(name) for name in recency], 1, "_rank"
    ).drop("_rank")


def weekly_snapshots(reports: DataFrame) -> DataFrame:
    """Return the latest report for each node and week, dropping reports with a null node or week."""
    return latest_rows(
        reports.filter(HAS_SNAPSHOT_KEY), SNAPSHOT_KEY, REPORT_ORDER_COLUMNS
    )


def snapshots_to_history_rows(snapshots: DataFrame) -> DataFrame:
    """Convert snapshots to the corrected history schema, with null upload metadata."""
    return snapshots.selectExpr(
        *SNAPSHOT_KEY,
        "'kept' AS merge_action",
        "bigint(NULL) AS upload_id",
        "CAST(NULL AS timestamp_ntz) AS uploaded_at",
        "int(NULL) AS row_no",
        *REPORT_ORDER_COLUMNS,
        *RAW_METRIC_COLUMNS,
    ).withColumn("risk_label", risk_band())


def uploads_to_history_rows(upload_rows: DataFrame) -> DataFrame:
    """Convert accepted upload rows to the corrected history schema."""
    return upload_rows.selectExpr(
        *SNAPSHOT_KEY,
        "'inserted' AS merge_action",
        "upload_id",
        "received_at AS uploaded_at",
        "row_no",
        "CAST(NULL AS timestamp_ntz) AS reported_at",
        "bigint(NULL) AS report_id",
        *RAW_METRIC_COLUMNS,
    ).withColumn("risk_label", risk_band())


def filter_effective_changes(changes: DataFrame, history: DataFrame) -> DataFrame:
    """Return the snapshots and corrections that would change the stored corrected ``history``."""
    stored_versions = history.select(
        *SNAPSHOT_KEY,
        struct(*VERSION_ORDER_COLUMNS).alias("stored_version"),
        col("merge_action").alias("stored_action"),
    )
    is_newer = isnull("stored_version") | (
        struct(*VERSION_ORDER_COLUMNS) > col("stored_version")
    )
    is_first_report = expr("merge_action = 'kept' AND stored_action = 'inserted'")
    return (
        changes.join(stored_versions, list(SNAPSHOT_KEY), "left")
        .filter(is_newer | is_first_report)
        .select(*changes.columns)
    )


def resolve_corrections(rows: DataFrame) -> DataFrame:
    """Upsert the latest correction for each node and week, overwriting all metrics, even with nulls.

    ``merge_action`` records whether a report ever existed for the key, so reapplying the same
    corrections is idempotent.
    """
    payload_cols = [
        name for name in rows.columns if name not in (*SNAPSHOT_KEY, "merge_action")
    ]
    latest_df = rows.groupBy(*SNAPSHOT_KEY).agg(
        max_by(struct(*payload_cols), struct(*VERSION_ORDER_COLUMNS)).alias("winner"),
        expr("bool_or(merge_action != 'inserted') AS was_reported"),
    )
    action_sql = "CASE WHEN winner.upload_id IS NULL THEN 'kept' WHEN was_reported THEN 'updated' ELSE 'inserted' END"
    return latest_df.selectExpr(
        *SNAPSHOT_KEY, f"{action_sql} AS merge_action", "winner.*"
    )
