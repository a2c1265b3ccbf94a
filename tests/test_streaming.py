"""Streaming jobs produce the same results regardless of arrival order, batch boundaries and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from gapscope.cli import JOBS
from gapscope.sources.storage import Folder
from tests import awkward_tables
from tests.support import (
    append_rows,
    assert_matches_sql,
    list_data_files,
    report_row,
    inject_crash,
    read_stored_rows,
    week,
    write_tables,
)

STREAMED_TABLES = {
    "stream_upload_ingest": "node_uploads",
    "stream_risk_alerts": "node_reports",
    "stream_model_scoring": "node_reports",
    "stream_latest_node_state": "node_reports",
    "stream_weekly_risk_counts": "node_reports",
    "stream_run_accuracy": "prediction_log",
}


def write_first_batch(job_name, small_dir, tmp_path):
    """Write a third of the shuffled source rows; return the data directory and the two remaining batches."""
    tables = awkward_tables.make_all_tables()
    rows = tables[STREAMED_TABLES[job_name]]
    random.Random(0).shuffle(rows)
    data_dir = write_tables(
        tmp_path / "data", small_dir, **{**tables, STREAMED_TABLES[job_name]: rows[::3]}
    )
    return data_dir, [rows[1::3], rows[2::3]]


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_restarted_stream_processes_backlog(spark, small_dir, tmp_path, name):
    data_dir, remaining_batches = write_first_batch(name, small_dir, tmp_path)
    JOBS[name](spark, data_dir, tmp_path / "output")
    for rows in remaining_batches:
        append_rows(data_dir, STREAMED_TABLES[name], rows)
    assert_matches_sql(
        JOBS[name](spark, data_dir, tmp_path / "output", files_per_batch=1),
        name,
        data_dir,
    )


@pytest.mark.parametrize(
    ("name", "write", "table"),
    [
        ("stream_weekly_risk_counts", "write_batch", "count_changes"),
        ("stream_weekly_risk_counts", "write_table", "risk_counts"),
        ("stream_latest_node_state", "write_document", "node_state.json"),
        ("stream_upload_ingest", "write_batch", "quarantine"),
        ("stream_run_accuracy", "write_partitions", "daily_accuracy"),
    ],
)
def test_batch_replay_after_partial_failure_is_idempotent(
    spark, small_dir, tmp_path, monkeypatch, name, write, table
):
    data_dir, remaining_batches = write_first_batch(name, small_dir, tmp_path)
    JOBS[name](spark, data_dir, tmp_path / "output")
    append_rows(data_dir, STREAMED_TABLES[name], remaining_batches[0])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_crash(
            patch,
            Folder,
            write,
            lambda store, artifact_name, *_: artifact_name == table,
        )
        JOBS[name](spark, data_dir, tmp_path / "output")
    assert_matches_sql(JOBS[name](spark, data_dir, tmp_path / "output"), name, data_dir)


def test_correction_removes_node_from_previous_risk_label(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", node_reports=[report_row(1, "A", gap_pct=90.1)]
    )
    JOBS["stream_weekly_risk_counts"](spark, data_dir, tmp_path / "output")
    append_rows(
        data_dir,
        "node_reports",
        [report_row(2, "A", gap_pct=60.3), report_row(1, "A", gap_pct=90.1)],
    )
    counts_df = JOBS["stream_weekly_risk_counts"](spark, data_dir, tmp_path / "output")
    assert counts_df.collect() == [(week(0), "LOW", 1, 60.3)]


def test_small_batch_writes_only_changed_nodes_until_log_compaction(spark, tmp_path):
    def ingest_and_verify(first_id, nodes):
        append_rows(
            data_dir,
            "node_reports",
            [report_row(first_id + n, node) for n, node in enumerate(nodes)],
        )
        state_df = JOBS["stream_latest_node_state"](spark, data_dir, output_dir)
        assert_matches_sql(state_df, "stream_latest_node_state", data_dir)
        return state_df

    data_dir = write_tables(tmp_path / "data")
    output_dir = tmp_path / "output"
    ingest_and_verify(0, "ABCD")
    files_before = list_data_files(output_dir)
    ingest_and_verify(10, "A")
    assert files_before < list_data_files(output_dir)
    assert [
        row["node"]
        for row in read_stored_rows(output_dir, "node_state_log_a/batch_no=1")
    ] == ["A"]
    for first_id, nodes in [(20, "ABCD"), (30, "ABCDE")]:
        assert spark.read.parquet(
            *ingest_and_verify(first_id, nodes).inputFiles()
        ).count() == len(nodes)


def test_batch_reads_only_affected_week_partitions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", node_reports=[report_row(1, "A", 0), report_row(2, "A", 1)]
    )
    JOBS["stream_weekly_risk_counts"](spark, data_dir, tmp_path / "output")
    [other_week_file] = list_data_files(
        tmp_path / f"output/winning_reports/week_start={week(0)}"
    )
    other_week_file.write_text("Spoilt for the test: reading this file would fail.")
    append_rows(data_dir, "node_reports", [report_row(3, "A", 1, gap_pct=99.0)])
    counts_df = JOBS["stream_weekly_risk_counts"](spark, data_dir, tmp_path / "output")
    assert_matches_sql(counts_df, "stream_weekly_risk_counts", data_dir)


def test_rejected_uploads_are_quarantined(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", node_uploads=awkward_tables.uploads())
    JOBS["stream_upload_ingest"](spark, data_dir, tmp_path)
    reasons = {row["reject_reason"] for row in read_stored_rows(tmp_path, "quarantine")}
    assert {
        "not_a_number",
        "missing_node",
        "invalid_json",
        "empty_file",
        "unknown_format",
    } <= reasons
