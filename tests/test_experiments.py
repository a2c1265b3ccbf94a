"""End-to-end tests for output consistency and crash recovery."""

import json
import math

import numpy as np
import pytest

from gapscope import cli
from gapscope.plans import classification
from gapscope.plans.inputs_sql import POINTS
from tests.support import (
    list_data_files,
    local,
    run_sql,
    read_stored_frame,
    week,
    write_tables,
)


def test_leak_free_comparison_evaluates_all_models_on_same_unaugmented_nodes(
    spark, small_dir, tmp_path
):
    leaderboard = local(
        classification.leak_free_classifier_comparison(spark, small_dir, tmp_path)
    )
    n_nodes = run_sql(f"FROM {POINTS} WHERE risk_label IS NOT NULL", small_dir).num_rows
    n_test = math.ceil(n_nodes / 5)
    assert set(zip(leaderboard.n_train, leaderboard.n_test)) == {
        (50 * (n_nodes - n_test), n_test)
    }
    for model_name, accuracy in zip(leaderboard.model_name, leaderboard.accuracy):
        predictions = read_stored_frame(tmp_path, f"{model_name}/test_predictions")
        assert accuracy == pytest.approx(
            (predictions.predicted_label == predictions.risk_label).mean()
        )
        assert accuracy > predictions.risk_label.value_counts(normalize=True).max()


def test_cli_runs_job_with_given_settings(spark, small_dir, tmp_path):
    cli.main(
        [
            "weekly_top_gap_nodes",
            "--input",
            small_dir,
            "--output",
            str(tmp_path),
            "--top",
            "2",
        ]
    )
    assert set(read_stored_frame(tmp_path, "result").gap_rank) == {1, 2}


def test_cli_writes_result_only_once(spark, small_dir, tmp_path):
    cli.main(
        ["node_risk_report", "--input", small_dir, "--output", f"{tmp_path}/this week"]
    )
    assert {path.parent.name for path in list_data_files(tmp_path)} == {
        "node_risk_report"
    }


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.JOBS) <= set(capsys.readouterr().out.split())
