"""Repeated passes over a table, for iterative algorithms whose update step cannot be expressed in SQL.

The table is converted once into bounded blocks of NumPy arrays and cached on the executors. Each pass sends
the current parameters to the executors, summarises every block, and tree-reduces the fixed-size summaries.
Blocks lost with an executor are recomputed from the source, which callers checkpoint.

The blocks are an RDD: they are opaque to Catalyst, and this avoids planning a query for each of hundreds of passes.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from gapscope.session import get_checkpoint_dir

BLOCK_ROWS = 32_768

# Maximum number of summaries merged by a single task or by the driver.
FAN_IN = 32

# Number of updates between checkpoints, which bounds the cost of recomputing a lost block.
CHECKPOINT_EVERY = 8


def add_summaries(left: Any, right: Any) -> Any:
    """Add two numbers or arrays, or recursively add two dictionaries of them by key."""
    if not isinstance(left, dict):
        return left + right
    return {
        **left,
        **right,
        **{
            key: add_summaries(left[key], right[key])
            for key in left.keys() & right.keys()
        },
    }


def serialise_once(func: Callable) -> Callable:
    """Wrap a function reused across many passes so that it is pickled once and unpickled once per task."""
    pickled_func, cache = cloudpickle.dumps(func), []

    def wrapper(*args: Any) -> Any:
        if not cache:
            cache.append(pickle.loads(pickled_func))
        return cache[0](*args)

    return wrapper


class CachedBlocks:
    """Context manager that caches a table as ``prepare(chunk)`` for each chunk of up to ``block_rows`` rows."""

    def __init__(
        self,
        df: DataFrame,
        prepare: Callable[[pa.Table], Any],
        block_rows: int = BLOCK_ROWS,
        storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK,
    ):
        def serialise_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in _rechunk_batches(batches, block_rows):
                yield pa.record_batch(
                    {"block": [pickle.dumps(prepare(chunk), pickle.HIGHEST_PROTOCOL)]}
                )

        get_checkpoint_dir(df.sparkSession)
        blocks = df.mapInArrow(serialise_blocks, "block binary").rdd.map(
            lambda row: pickle.loads(row.block)
        )
        self._versions = [blocks.persist(storage_level)]
        self._n_updates = 0
        self._n_partitions = blocks.getNumPartitions()
        self._storage = storage_level

    def __enter__(self) -> CachedBlocks:
        return self

    def __exit__(self, *exc_info) -> None:
        self._release(keep=0)

    def fold(
        self,
        summarise: Callable[[Any], Any],
        merge: Callable[[Any, Any], Any] = add_summaries,
    ) -> Any:
        """Merge ``summarise(block)`` over all blocks in a deterministic order. Return None if there are no blocks."""

        def summarise_partition(
            partition_id: int, blocks: Iterator
        ) -> Iterator[tuple[int, Any]]:
            summaries = map(summarise, blocks)
            first = next(summaries, None)
            if first is not None:
                yield partition_id, reduce(merge, summaries, first)

        def merge_in_order(indexed_summaries: Iterable[tuple[int, Any]]) -> Any:
            return reduce(
                merge,
                (
                    summary
                    for _, summary in sorted(indexed_summaries, key=itemgetter(0))
                ),
            )

        summary_rdd = self._versions[-1].mapPartitionsWithIndex(summarise_partition)
        n_partitions = self._n_partitions
        while n_partitions > FAN_IN:
            n_partitions = math.ceil(n_partitions / FAN_IN)
            summary_rdd = (
                summary_rdd.keyBy(lambda entry: entry[0] // FAN_IN)
                .groupByKey(n_partitions)
                .mapValues(merge_in_order)
            )
        partial_summaries = summary_rdd.collect()
        self._release(keep=1)
        return merge_in_order(partial_summaries) if partial_summaries else None

    def update(self, transform: Callable[[Any], Any]) -> None:
        """Replace every block with ``transform(block)``, evaluated lazily during the next pass."""
        self._versions.append(self._versions[-1].map(transform).persist(self._storage))
        self._n_updates += 1
        if self._n_updates % CHECKPOINT_EVERY == 0:
            self._versions[-1].checkpoint()

    def _release(self, keep: int) -> None:
        while len(self._versions) > keep:
            self._versions.pop(0).unpersist()


def _rechunk_batches(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        buffer = (
            pa.table(batch)
            if buffer is None
            else pa.concat_tables([buffer, pa.table(batch)])
        )
        while buffer.num_rows >= n_rows:
            yield buffer.slice(0, n_rows)
            buffer = buffer.slice(n_rows)
    if buffer is not None and buffer.num_rows:
        yield buffer
