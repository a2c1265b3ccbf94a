"""Expressions over fixed-width ``array<double>`` columns.

Expressions are unrolled per element because higher-order array functions do not support whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    greatest,
    lit,
    log,
    map_from_arrays,
    try_element_at,
)

# Probabilities are clipped to this minimum before taking the log, so a zero probability gives a finite loss.
PROBABILITY_FLOOR = 1e-15

# Sums of squares may overflow above OVERFLOW_THRESHOLD, so such values are first scaled exactly by DOWNSCALE_FACTOR.
OVERFLOW_THRESHOLD = 1e140
DOWNSCALE_FACTOR = 2.0**-600


def double_sql(value: float) -> str:
    """Format a double as a SQL expression that round-trips exactly."""
    return f"double('{float(value)!r}')"


def array_from_exprs(exprs: Iterable[str]) -> Column:
    """Build an array column from SQL expressions."""
    return expr(f"array({', '.join(exprs)})")


def with_column_no_inline(df: DataFrame, name: str, column: Column) -> DataFrame:
    """Like ``withColumn``, but prevent inlining of a large expression that is referenced many times downstream.

    When Spark pushes a filter below a projection, it inlines the expression at every reference, so the plan grows
    exponentially over nested projections. A single-element generator acts as a barrier to predicate pushdown.
    """
    return df.withColumn(name, explode(array(column)))


def unpack_vector(vector_col: str, names: Sequence[str]) -> list[Column]:
    """Split a vector into one named column per element."""
    return [expr(f"{vector_col}[{i}] AS {name}") for i, name in enumerate(names)]


def mean_vector(vector_col: str, width: int) -> Column:
    """Return an aggregate expression for the element-wise mean."""
    return array_from_exprs(f"avg({vector_col}[{i}])" for i in range(width))


def squared_distance(left_col: str, right_col: str, width: int) -> Column:
    """Compute the squared Euclidean distance between two vector columns."""
    return expr(
        " + ".join(f"pow({left_col}[{i}] - {right_col}[{i}], 2)" for i in range(width))
    )


def affine_transform(
    vector_col: str, weights: Sequence[Sequence[float]], biases: Sequence[float]
) -> Column:
    """Compute ``weights @ vector + biases``, with one row of weights per output."""
    outputs = []
    for row, bias in zip(weights, biases, strict=True):
        products = (
            f"{vector_col}[{i}] * {double_sql(weight)}" for i, weight in enumerate(row)
        )
        outputs.append(" + ".join([*products, double_sql(bias)]))
    return array_from_exprs(outputs)


def softmax(logits_col: str, width: int) -> Column:
    """Compute a numerically stable softmax of a logits column."""
    terms = [f"exp({logits_col}[{i}] - array_max({logits_col}))" for i in range(width)]
    return array_from_exprs(f"{term} / ({' + '.join(terms)})" for term in terms)


def argmax(vector_col: str) -> Column:
    """Return the zero-based index of the first maximum."""
    return expr(f"int(array_position({vector_col}, array_max({vector_col})) - 1)")


def argmin(vector_col: str) -> Column:
    """Return the zero-based index of the first minimum."""
    return expr(f"int(array_position({vector_col}, array_min({vector_col})) - 1)")


def row_log_loss(probability: Column) -> Column:
    """Compute the per-row log loss from the predicted probability of the true class."""
    return -log(greatest(probability, lit(PROBABILITY_FLOOR)))


def map_lookup(mapping: Mapping, key_col: str) -> Column:
    """Look up ``key_col`` in a small Python mapping, returning null for missing keys."""
    if not mapping:
        return lit(None)
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), key_col
    )
