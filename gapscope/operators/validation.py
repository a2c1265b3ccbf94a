"""Data quality rules for node reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact

from gapscope.columns import (
    COUNT_COLUMNS,
    RAW_METRIC_COLUMNS,
    PERCENTAGE_COLUMNS,
    SNAPSHOT_KEY,
)
from gapscope.functions.vectors import array_from_exprs
from gapscope.operators.features import nullify_non_finite_metrics

# Gaps are reported to one decimal, so allow 0.05 plus floating-point error from the gap implied by the counts.
GAP_TOLERANCE = 0.051


def _any_of(columns: Sequence[str], condition: str) -> str:
    return " OR ".join(f"{name} {condition}" for name in columns)


# Maps each rule name to its violation predicate. The stock sum uses decimal arithmetic to avoid overflow.
RULES = {
    "missing_key": _any_of(SNAPSHOT_KEY, "IS NULL"),
    "missing_figure": _any_of(RAW_METRIC_COLUMNS, "IS NULL"),
    "negative_count": _any_of(COUNT_COLUMNS, "< 0"),
    "zero_denominator": _any_of(("demand_selection", "total_cardinality_oh"), "= 0"),
    "percent_range": _any_of(PERCENTAGE_COLUMNS, "NOT BETWEEN 0 AND 100"),
    "stock_identity": "total_cardinality_oh != CAST(demand_contr_avail AS decimal(20)) + no_demand_avail",
    "gap_identity": (
        f"abs(gap_pct - 100 * (1 - try_divide(demand_contr_avail, demand_selection))) > {GAP_TOLERANCE}D"
    ),
}


def with_rule_violations(reports: DataFrame) -> DataFrame:
    """Add ``broken_rules``, empty for a valid report. A predicate that evaluates to null is not a violation."""
    violations = array_from_exprs(
        f"IF({condition}, '{name}', NULL)" for name, condition in RULES.items()
    )
    return nullify_non_finite_metrics(reports).withColumn(
        "broken_rules", array_compact(violations)
    )
