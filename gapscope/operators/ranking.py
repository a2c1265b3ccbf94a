"""Exact ranks and order statistics, computed without sorting a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from gapscope.execution import materialize, create_small_dataframe
from gapscope.operators.joins import join_lookup

# Maximum number of candidate rows per group that a single task may sort.
MAX_SORT_ROWS = 20_000
_HISTOGRAM_BUCKETS = 4096

# monotonically_increasing_id stores the partition id above this many low-order bits.
_POSITION_BITS = 33


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based rank in ``output_col``.

    For small ``n`` Spark plans this with a partial ``WindowGroupLimit`` before the shuffle: every input task
    emits at most ``n`` rows per group, regardless of group size. Using a hash of the group as the first
    partition key lets the sorts compare one integer instead of similar strings.
    """
    rank = row_number().over(
        Window.partitionBy(xxhash64(*group_by), *group_by).orderBy(*order_by)
    )
    return df.withColumn(output_col, rank).filter(f"{output_col} <= {n}")


def with_sort_position(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a unique id that increases with ``order_by`` but is not necessarily consecutive.

    The result is checkpointed because range boundaries are resampled on every evaluation.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(sorted_df.withColumn(output_col, monotonically_increasing_id()))


def with_row_index(
    df: DataFrame, order_by: Sequence[str], output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive 0-based row index that restarts for each ``within`` group.

    Rows are range-partitioned and sorted, then each partition's indices are offset by the preceding row count.
    """
    sorted_df = with_sort_position(df, [*within, *order_by], output_col)
    sorted_df = sorted_df.withColumn("_part", shiftright(output_col, _POSITION_BITS))
    partition_sizes = sorted(sorted_df.groupBy("_part").count().collect())
    starts = accumulate((size for _, size in partition_sizes), initial=0)
    offsets = [
        (part, start - (part << _POSITION_BITS))
        for (part, _), start in zip(partition_sizes, starts)
    ]
    offsets_df = create_small_dataframe(
        df.sparkSession, offsets, "_part bigint, _shift bigint"
    )
    indexed_df = sorted_df.join(broadcast(offsets_df), "_part")
    indexed_df = indexed_df.withColumn(output_col, expr(f"{output_col} + _shift"))
    if within:
        group_starts = indexed_df.groupBy(*within).agg(
            F.min(output_col).alias("_first")
        )
        indexed_df = join_lookup(indexed_df, group_starts, within).withColumn(
            output_col, expr(f"{output_col} - _first")
        )
    return indexed_df.select(*df.columns, output_col)


def compute_order_statistic(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    rank: Column,
    sortable_rows: int = MAX_SORT_ROWS,
) -> DataFrame:
    """Return the ``order_by`` values at a given rank in each group, as the struct column ``cut``.

    ``rank`` is 1-based and may reference the ``group_by`` columns and the group size ``n_rows``. The first
    ``order_by`` column must be a finite double; any others are tie-breakers. Histograms narrow the range
    containing the rank until few enough candidates remain to sort. ``df`` is scanned several times.
    """
    value_col = order_by[0]
    range_aggs = [
        count("*").alias("n_rows"),
        F.min(value_col).alias("_low"),
        F.max(value_col).alias("_high"),
    ]
    ranges = (
        df.groupBy(*group_by).agg(*range_aggs).withColumn("_rank", rank.cast("bigint"))
    )
    while True:
        ranges = materialize(ranges)
        candidates = join_lookup(df, ranges, group_by, is_stored=True).filter(
            f"{value_col} BETWEEN _low AND _high"
        )
        if ranges.filter(f"n_rows > {sortable_rows} AND _low < _high").isEmpty():
            break
        bucket = expr(
            f"width_bucket({value_col}, _low, _high, {_HISTOGRAM_BUCKETS}) AS _bucket"
        )
        ranges = _select_rank_bucket(
            candidates.groupBy(*group_by, "_rank", bucket).agg(*range_aggs),
            group_by,
            ["_bucket"],
        )
        ranges = ranges.drop("_bucket")
    value_counts = candidates.groupBy(*group_by, "_rank", *order_by).agg(
        count("*").alias("n_rows")
    )
    return _select_rank_bucket(value_counts, group_by, order_by).select(
        *group_by, struct(*order_by).alias("cut")
    )


def _select_rank_bucket(
    buckets: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Select the bucket containing ``_rank`` and make the rank relative to that bucket."""
    n_preceding = F.sum("n_rows").over(
        Window.partitionBy(*group_by).orderBy(*order_by)
    ) - col("n_rows")
    return buckets.withColumn("_rank", col("_rank") - n_preceding).filter(
        "_rank BETWEEN 1 AND n_rows"
    )
