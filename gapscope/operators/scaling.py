"""Scale features to mean 0 and population standard deviation 1.

MLlib's ``StandardScaler`` divides by the sample standard deviation instead, which changes every distance.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count

from gapscope.columns import FEATURE_COLUMNS
from gapscope.execution import materialize
from gapscope.functions.vectors import (
    OVERFLOW_THRESHOLD,
    DOWNSCALE_FACTOR,
    array_from_exprs,
    double_sql,
)
from gapscope.operators.joins import join_lookup


@dataclass(frozen=True)
class Scaler:
    """Means and standard deviations of named columns. A zero-variance column is scaled to 0."""

    columns: Sequence[str]
    means: Sequence[float | None]
    sds: Sequence[float | None]
    n_rows: int | None = None

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> Scaler:
        """Compute column statistics in one aggregation, or two on overflow. They are None for empty input."""
        [stats] = df.agg(*_build_stats_exprs(columns), count("*")).collect()
        if not all(math.isfinite(value or 0) for value in (*stats[0], *stats[1])):
            [stats] = df.agg(
                *_build_stats_exprs(columns, with_huge_values=True), count("*")
            ).collect()
        return cls(list(columns), *stats)

    @classmethod
    def identity(cls, columns: Sequence[str] = FEATURE_COLUMNS) -> Scaler:
        """Return a scaler that assembles the columns into a vector without scaling them."""
        return cls(list(columns), [0.0] * len(columns), [1.0] * len(columns))

    def vector(self) -> Column:
        """Return the scaled columns as one ``array<double>``."""
        return array_from_exprs(
            f"({name} - {double_sql(mean)}) / {double_sql(sd)}" if sd else "0D"
            for name, mean, sd in zip(self.columns, self.means, self.sds, strict=True)
        )

    def subset(self, columns: Sequence[str]) -> Scaler:
        """Return a scaler with the same statistics, restricted to ``columns``."""
        indices = [self.columns.index(name) for name in columns]
        return Scaler(
            list(columns),
            [self.means[i] for i in indices],
            [self.sds[i] for i in indices],
            self.n_rows,
        )


def standardize_within(
    df: DataFrame, group_by: Sequence[str], columns: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Add a ``features`` vector of the columns standardised within each group.

    The statistics are aggregated and joined back, because a window would process each group in a single task.
    """
    stats = materialize(df.groupBy(*group_by).agg(*_build_stats_exprs(columns)))
    if not stats.filter(
        "exists(concat(_means, _sds), value -> abs(value) >= double('inf'))"
    ).isEmpty():
        stats = materialize(
            df.groupBy(*group_by).agg(
                *_build_stats_exprs(columns, with_huge_values=True)
            )
        )
    scaled_features = array_from_exprs(
        f"IF(_sds[{i}] = 0, 0D, ({name} - _means[{i}]) / _sds[{i}])"
        for i, name in enumerate(columns)
    )
    return (
        join_lookup(df, stats, group_by, is_stored=True)
        .withColumn("features", scaled_features)
        .drop("_means", "_sds")
    )


def _build_stats_exprs(
    columns: Sequence[str], with_huge_values: bool = False
) -> list[Column]:
    def build_agg_sql(func: str, name: str) -> str:
        rescaled_sql = f"{func}({name} * {double_sql(DOWNSCALE_FACTOR)}) / {double_sql(DOWNSCALE_FACTOR)}"
        direct_sql = f"{func}({name})"
        return (
            f"IF(max(abs({name})) > {double_sql(OVERFLOW_THRESHOLD)}, {rescaled_sql}, {direct_sql})"
            if with_huge_values
            else direct_sql
        )

    # Rounding error can give a constant column a tiny standard deviation, and scaling would amplify that error.
    sds = array_from_exprs(
        f"IF(min({name}) = max({name}), 0D, {build_agg_sql('stddev_pop', name)})"
        for name in columns
    )
    return [
        array_from_exprs(build_agg_sql("avg", name) for name in columns).alias(
            "_means"
        ),
        sds.alias("_sds"),
    ]
