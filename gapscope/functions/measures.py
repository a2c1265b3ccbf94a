"""Row-wise availability measures and risk bands. All are stateless, so they also work on streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from gapscope.columns import LOSS_DRIVERS, SUMMED_LOSS_DRIVERS

# Risk band bin edges (gap percentages) and their labels.
RISK_EDGES = (0, 70, 78, 100)
RISK_BANDS = ("LOW", "MEDIUM", "HIGH")

# Placeholder for a missing risk label when counting rows by label.
NO_LABEL = "NONE"


def _finite_sql(column: str) -> str:
    # Spark sorts NaN above infinity, so one comparison covers both.
    return f"IF(abs({column}) < double('inf'), {column}, NULL)"


# SQL expressions that derive each feature from the raw metrics. They are persisted with saved models.
FEATURE_FORMULAS = {
    "avail_rate": "try_divide(demand_contr_avail, total_cardinality_oh)",
    "demand_coverage": "try_divide(demand_contr_avail, demand_selection)",
    "no_demand_ratio": "try_divide(no_demand_avail, total_cardinality_oh)",
    **{name: _finite_sql(name) for name in LOSS_DRIVERS},
    "total_loss_pct": " + ".join(map(_finite_sql, SUMMED_LOSS_DRIVERS)),
}


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(_finite_sql(column))


def avail_rate() -> Column:
    """Return the fraction of on-hand products that have demand."""
    return expr(FEATURE_FORMULAS["avail_rate"])


def demand_coverage() -> Column:
    """Return the fraction of products with demand that are on hand."""
    return expr(FEATURE_FORMULAS["demand_coverage"])


def no_demand_ratio() -> Column:
    """Return the fraction of on-hand products that have no demand."""
    return expr(FEATURE_FORMULAS["no_demand_ratio"])


def total_loss() -> Column:
    """Return the sum of the five ``SUMMED_LOSS_DRIVERS``, or null if any is null or non-finite."""
    return expr(FEATURE_FORMULAS["total_loss_pct"])


def risk_band(
    column: str = "gap_pct",
    edges: Sequence[float] = RISK_EDGES,
    bands: Sequence[str] = RISK_BANDS,
    include_lowest: bool = False,
) -> Column:
    """Bin the gap into a risk band. Intervals are right-closed; out-of-range values map to null."""
    if len(edges) != len(bands) + 1:
        raise ValueError("Bands need exactly one more edge than names.")
    label = when(expr(f"{column} {'<' if include_lowest else '<='} {edges[0]}"), None)
    for upper, band in zip(edges[1:], bands):
        label = label.when(expr(f"{column} <= {upper}"), band)
    return label


def alert_level(
    column: str = "gap_pct",
    orange_threshold: float = RISK_EDGES[1],
    red_threshold: float = RISK_EDGES[2],
) -> Column:
    """Map the gap to a red, orange or green alert level. Unlike risk bands, the levels have no outer bounds."""
    gap = finite_or_null(column)
    return (
        when(gap > red_threshold, "red")
        .when(gap > orange_threshold, "orange")
        .when(gap.isNotNull(), "green")
    )


def main_loss_driver(loss_drivers: Sequence[str] = LOSS_DRIVERS) -> Column:
    """Return the name of the largest non-null loss driver, breaking ties by list order."""
    when_clauses = " ".join(f"WHEN {name} THEN '{name}'" for name in loss_drivers)
    return expr(f"CASE array_max(array({', '.join(loss_drivers)})) {when_clauses} END")
