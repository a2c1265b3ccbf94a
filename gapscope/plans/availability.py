"""Availability measures, risk labels and alert levels for current and historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_if, desc

from gapscope.columns import MEASURE_COLUMNS, SNAPSHOT_KEY
from gapscope.functions.measures import (
    NO_LABEL,
    alert_level,
    main_loss_driver,
    risk_band,
)
from gapscope.operators.features import has_all_features, with_measures
from gapscope.operators.ranking import top_n_per_group
from gapscope.plans.inputs import load_current_nodes, load_history
from gapscope.sources.storage import Folder
from gapscope.sources.tables import read_nodes, read_table


def node_risk_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Report this week's gap, availability measures and risk label for every fulfilment node.

    Reads ``fulfilment_nodes.<file_format>`` and writes the table ``node_risk_report``.
    """
    nodes = read_nodes(spark, f"{data_dir}/fulfilment_nodes.{file_format}", file_format)
    report = with_measures(nodes).select(
        "node", "gap_pct", *MEASURE_COLUMNS, "risk_label"
    )
    return Folder.for_output(spark, output_dir).write_table("node_risk_report", report)


def gap_alert_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an alert level to each node's current gap: red above 78, orange above 70, otherwise green."""
    return load_current_nodes(spark, data_dir).select(
        "node", "gap_pct", alert_level().alias("alert_level")
    )


def availability_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four availability measures for all reports, including superseded ones."""
    measures_df = with_measures(read_table(spark, data_dir, "node_reports"))
    return measures_df.select("report_id", *SNAPSHOT_KEY, *MEASURE_COLUMNS).distinct()


def risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two risk labels per weekly snapshot: one leaves a gap of 0 unlabelled, the other labels it LOW."""
    label_with_zero = risk_band(include_lowest=True).alias("risk_label_with_zero")
    return load_history(spark, data_dir).select(
        *SNAPSHOT_KEY, "gap_pct", "risk_label", label_with_zero
    )


def weekly_top_gap_nodes(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return each week's ``top`` labelled nodes by gap, with the main loss driver for each."""
    labelled_df = load_history(spark, data_dir).dropna(subset="risk_label")
    top_nodes = top_n_per_group(
        labelled_df, ["week_start"], [desc("gap_pct"), asc("node")], top, "gap_rank"
    )
    return top_nodes.select(
        "week_start",
        "gap_rank",
        "node",
        "gap_pct",
        "risk_label",
        main_loss_driver().alias("main_driver"),
    )


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each week's nodes per risk label, and how many of them have all features for training."""
    snapshots = load_history(spark, data_dir).fillna({"risk_label": NO_LABEL})
    counts = snapshots.groupBy("week_start", "risk_label").agg(
        count("*").alias("n_nodes"), count_if(has_all_features()).alias("n_usable")
    )
    week_total = F.sum("n_nodes").over(Window.partitionBy("week_start"))
    return counts.withColumn("label_share", col("n_nodes") / week_total)
