"""Global running totals without an unpartitioned window, which would move all rows into a single partition."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import LongType, StructField, StructType

from gapscope.execution import materialize
from gapscope.llm.batches import lengths_to_offsets


def with_running_total(
    df: DataFrame, order_by: Sequence[str], value_col: str, out_col: str
) -> tuple[DataFrame, int]:
    """Add the sum of ``value_col`` over all preceding rows as ``out_col``; return the result and the grand total.

    Rows are range-partitioned, so a skewed leading key is spread across tasks as long as later sort columns
    distinguish its rows. The driver collects one subtotal per partition. ``value_col`` must not contain nulls.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    )
    sorted_df = sorted_df.withColumn(out_col, spark_partition_id())
    subtotals = dict(sorted(sorted_df.groupBy(out_col).agg(F.sum(value_col)).collect()))
    *offsets, total = accumulate(subtotals.values(), initial=0)
    partition_offsets = dict(zip(subtotals, offsets))

    def add_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            totals = running_total + lengths_to_offsets(batch[value_col].to_numpy())
            offset = partition_offsets[batch[out_col][0].as_py()]
            yield batch.drop_columns([out_col]).append_column(
                out_col, pa.array(offset + totals[:-1])
            )
            running_total = totals[-1]

    return (
        sorted_df.mapInArrow(
            add_totals, StructType([*df.schema, StructField(out_col, LongType())])
        ),
        total,
    )
