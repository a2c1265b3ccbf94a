"""Tests for physical plan properties that affect performance on a large cluster."""

import re

import pytest

from gapscope.plans import availability, run_logs
from gapscope.sources.tables import read_table
from gapscope.sources.uploads import parse_uploads


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def list_plan_operators(plan):
    """Return the plan's operator names in bottom-up order, starting from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_alert_levels_read_two_columns_without_shuffle(spark, small_dir, plan_of):
    plan = plan_of(availability.gap_alert_levels(spark, small_dir))
    assert "ReadSchema: struct<node:string,gap_pct:double>" in plan
    assert "Exchange" not in list_plan_operators(plan)


def test_snapshots_apply_pruning_pushdown_and_group_limit_before_single_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(availability.risk_labels(spark, small_dir))
    assert "PushedFilters: [IsNotNull(node), IsNotNull(week_start)]" in plan
    assert "demand_selection" not in plan
    assert list_plan_operators(plan).count("Exchange") == 1
    assert list_plan_operators(plan).index("WindowGroupLimit") < list_plan_operators(
        plan
    ).index("Exchange")


def test_weekly_top_nodes_apply_partial_limit_before_shuffle(spark, small_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        availability.weekly_top_gap_nodes(spark, small_dir)
    )


def test_uploads_are_parsed_once_without_python_udfs_or_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(
        parse_uploads(read_table(spark, small_dir, "node_uploads")).filter(
            "reject_reason IS NULL"
        )
    )
    assert plan.count("from_json(") == 1
    assert not re.search("Exchange|Python", plan)


def test_accuracy_does_not_read_probabilities(spark, small_dir, plan_of):
    assert "probability" not in plan_of(run_logs.run_accuracy(spark, small_dir))
