"""Weekly counts per risk label, maintained incrementally from per-batch deltas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from gapscope.columns import SNAPSHOT_KEY
from gapscope.execution import collect_bounded, materialize
from gapscope.functions.measures import NO_LABEL
from gapscope.operators.snapshots import weekly_snapshots
from gapscope.sources.storage import Folder
from gapscope.sources.upserts import MAX_PARTITIONS

# Sum gaps as decimals so that a retraction cancels the original value exactly.
_CHANGES_SCHEMA = "week_start date, risk_label string, n_nodes bigint, gap_sum decimal(38, 18), batch_no bigint"


def append_batch_deltas(store: Folder, reports: DataFrame, batch_no: int) -> None:
    """Append new or updated snapshots to ``winning_reports`` and their count deltas to ``count_changes``.

    Both tables are append-only, with new partitions for each batch, and only the weeks in the batch are read.
    Stored state is read from earlier batches only, so reprocessing a batch is idempotent.
    """
    incoming_df = materialize(
        weekly_snapshots(reports).withColumn("batch_no", lit(batch_no).cast("bigint"))
    )
    weeks = collect_bounded(
        incoming_df.select("week_start").distinct(), MAX_PARTITIONS, "weeks"
    )[0].to_pylist()
    history_df = store.read_table("winning_reports", incoming_df.schema)
    history_df = history_df.filter(
        col("week_start").isin(weeks) & (col("batch_no") < batch_no)
    )
    previous_df = materialize(
        weekly_snapshots(history_df.join(incoming_df, list(SNAPSHOT_KEY), "left_semi"))
    )
    latest_df = materialize(weekly_snapshots(previous_df.unionByName(incoming_df)))
    store.write_batch(
        "winning_reports",
        latest_df.join(previous_df, "report_id", "left_anti"),
        batch_no,
        ["week_start"],
    )

    signed_df = latest_df.withColumn("sign", lit(1)).unionByName(
        previous_df.withColumn("sign", lit(-1))
    )
    deltas = signed_df.groupBy("week_start", "risk_label").agg(
        expr("sum(sign) AS n_nodes"),
        expr(
            "sum(CAST(IF(risk_label IS NULL, NULL, sign * gap_pct) AS decimal(28, 18))) AS gap_sum"
        ),
    )
    store.write_batch("count_changes", deltas, batch_no)


def aggregate_count_deltas(store: Folder) -> DataFrame:
    """Aggregate all stored deltas into ``week_start, risk_label, n_nodes, mean_gap_pct``."""
    deltas = store.read_table("count_changes", _CHANGES_SCHEMA).fillna(
        {"risk_label": NO_LABEL}
    )
    totals = deltas.groupBy("week_start", "risk_label").agg(
        expr("sum(n_nodes) AS n_nodes"),
        expr("try_divide(double(sum(gap_sum)), sum(n_nodes)) AS mean_gap_pct"),
    )
    return totals.filter("n_nodes > 0")
