"""Count labels and convert between class names and integer codes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit

from gapscope.execution import collect_bounded
from gapscope.functions.vectors import map_lookup

MAX_CLASSES = 1000

ClassOrder = Literal["alphabet", "frequency"]


def count_by_class(df: DataFrame, label_col: str = "risk_label") -> dict[str, int]:
    """Return the row count for each non-null label."""
    counts_df = df.filter(col(label_col).isNotNull()).groupBy(label_col).count()
    return {
        row[label_col]: row["count"]
        for row in collect_bounded(counts_df, MAX_CLASSES, "classes").to_pylist()
    }


def order_classes(
    class_counts: Mapping[str, int], order: ClassOrder = "alphabet"
) -> list[str]:
    """Sort classes alphabetically, or by descending frequency with ties broken alphabetically."""
    if order == "alphabet":
        return sorted(class_counts)
    if order == "frequency":
        return sorted(class_counts, key=lambda name: (-class_counts[name], name))
    raise ValueError(f"Unknown class order: {order}")


def encode_label(class_names: Sequence[str], label_col: str = "risk_label") -> Column:
    """Return the label's index in ``class_names``, or null for an unknown label."""
    return map_lookup(
        {name: code for code, name in enumerate(class_names)}, label_col
    ).cast("int")


def decode_label(class_names: Sequence[str], code: Column) -> Column:
    """Return the class name at index ``code``, or null if the index is null or out of range."""
    return get(lit(list(class_names)).cast("array<string>"), code)
