"""Derive measures, risk labels and model features from the eleven reported metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, expr, when

from gapscope.columns import FEATURE_COLUMNS, PERCENTAGE_COLUMNS
from gapscope.functions import measures
from gapscope.functions.vectors import array_from_exprs, with_column_no_inline
from gapscope.operators.scaling import Scaler


def nullify_non_finite_metrics(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite percentages with null."""
    return df.withColumns(
        {name: measures.finite_or_null(name) for name in PERCENTAGE_COLUMNS}
    )


def with_measures(df: DataFrame) -> DataFrame:
    """Add ``risk_label`` and the four availability measures that complete the ten features."""
    measures_df = df.withColumns(
        {
            "avail_rate": measures.avail_rate(),
            "demand_coverage": measures.demand_coverage(),
            "no_demand_ratio": measures.no_demand_ratio(),
            "total_loss_pct": measures.total_loss(),
            "risk_label": measures.risk_band(),
        }
    )
    return nullify_non_finite_metrics(measures_df)


def has_all_features(features: Sequence[str] = FEATURE_COLUMNS) -> Column:
    """Return a predicate for rows with no null features. Nothing is imputed, so models use only complete rows."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in features))


def find_incomplete_rows(
    df: DataFrame, keys: Sequence[str], required_cols: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Return the keys of rows with nulls in required columns, listing those columns in ``missing``."""
    missing_cols = array_compact(
        array_from_exprs(
            f"IF({name} IS NULL, '{name}', NULL)" for name in required_cols
        )
    )
    return df.filter(~has_all_features(required_cols)).select(
        *keys, missing_cols.alias("missing")
    )


def with_model_features(
    metrics_df: DataFrame, formulas: Mapping[str, str], scaler: Scaler
) -> DataFrame:
    """Add the scaled ``features`` vector derived from a model's formulas, or null if any feature is missing."""
    derived_df = metrics_df.withColumns(
        {name: expr(formulas.get(name, name)) for name in scaler.columns}
    )
    return with_column_no_inline(
        derived_df, "features", when(has_all_features(scaler.columns), scaler.vector())
    )
