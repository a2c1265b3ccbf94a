"""Helpers for jobs with multiple actions: reliable checkpoints, bounded collects and concurrent branches."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, partial, reduce
from threading import Lock, local
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gapscope.session import get_checkpoint_dir


class _CheckpointRegistry(local):
    """Thread-local checkpoint paths for the active scope, if any. Pickles as an empty registry when sent to a task."""

    folders: list[str] | None = None

    def __reduce__(self) -> tuple:
        return type(self), ()


_CHECKPOINT_REGISTRY = _CheckpointRegistry()

# Stored as a Spark local property so that concurrent branches inherit it.
_CORE_LIMIT_KEY = "gapscope.coreLimit"


class CheckpointScope:
    """Track checkpoints created by :func:`materialize` in a ``with`` block and its concurrent branches.

    Spark retains checkpoints indefinitely unless configured otherwise, so loops delete those of completed iterations.
    With nested scopes, a checkpoint belongs to the innermost one.
    """

    def __init__(self, spark: SparkSession):
        self._spark, self._folders = spark, []

    def __enter__(self) -> CheckpointScope:
        self._outer, _CHECKPOINT_REGISTRY.folders = (
            _CHECKPOINT_REGISTRY.folders,
            self._folders,
        )
        return self

    def __exit__(self, *exc_info) -> None:
        _CHECKPOINT_REGISTRY.folders = self._outer

    def remove(self) -> None:
        """Delete the tracked checkpoints. DataFrames that depend on them can no longer be read."""
        while self._folders:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folders.pop())
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                path, True
            )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared checkpoint directory so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    checkpoint_df = df.checkpoint()
    if _CHECKPOINT_REGISTRY.folders is not None:
        _CHECKPOINT_REGISTRY.folders.append(
            checkpoint_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpoint_df


def materialize_iteration(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the result of one iteration and return it with its row count.

    A checkpoint inherits its plan's size estimate, which every join multiplies. Caching first replaces
    the estimate with the actual size, so that it cannot compound across iterations.
    """
    df.persist()
    try:
        n_rows = df.count()
        return materialize(df.select("*")), n_rows
    finally:
        df.unpersist()


def collect_bounded(df: DataFrame, limit: int, row_description: str) -> pa.Table:
    """Collect a summary or model to the driver, raising ``ValueError`` if it exceeds ``limit`` rows."""
    table = df.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ValueError(f"Expected at most {limit} {row_description}, found more.")
    return table


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a single-partition DataFrame of statistics or model parameters, readable without a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def choose_task_count(
    spark: SparkSession, n_units: int, min_per_task: int, max_per_task: int
) -> int:
    """Choose a task count for ``n_units`` of work: one per core given enough work, more if needed to cap task size."""
    parallelism = min(spark.sparkContext.defaultParallelism, n_units // min_per_task)
    return max(1, parallelism, math.ceil(n_units / max_per_task))


def choose_wave_aligned_task_count(
    spark: SparkSession, n_units: int, min_per_task: int, max_per_task: int
) -> int:
    """Like :func:`choose_task_count`, but rounded up to full task waves to avoid idle cores at the end of each pass."""
    n_tasks = choose_task_count(spark, n_units, min_per_task, max_per_task)
    n_cores = spark.sparkContext.defaultParallelism
    if core_limit := spark.sparkContext.getLocalProperty(_CORE_LIMIT_KEY):
        n_tasks = max(min(n_tasks, int(core_limit)), math.ceil(n_units / max_per_task))
    return (
        n_tasks
        if n_tasks <= n_cores
        else min(n_units, n_cores * math.ceil(n_tasks / n_cores))
    )


@contextmanager
def limited_cores(spark: SparkSession, n_cores: int) -> Iterator[None]:
    """Cap :func:`choose_wave_aligned_task_count` at ``n_cores`` in this block and its concurrent branches.

    The cap is exceeded only to respect the maximum task size.
    """
    previous_limit = spark.sparkContext.getLocalProperty(_CORE_LIMIT_KEY)
    spark.sparkContext.setLocalProperty(_CORE_LIMIT_KEY, str(n_cores))
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(_CORE_LIMIT_KEY, previous_limit)


def run_concurrently(spark: SparkSession, *branches: Callable[[], Any]) -> list:
    """Run independent branches of a job concurrently and return their results in order.

    Iterative fits leave executors idle between passes; the other branches use that capacity.
    """
    inherit = inheritable_thread_target
    init_registry = partial(
        setattr, _CHECKPOINT_REGISTRY, "folders", _CHECKPOINT_REGISTRY.folders
    )
    with ThreadPoolExecutor(max(1, len(branches)), initializer=init_registry) as pool:
        futures = [pool.submit(inherit(spark)(branch)) for branch in branches]
        return [future.result() for future in futures]


def compute_once(func: Callable[[], Any]) -> Callable[[], Any]:
    """Memoize ``func`` across threads: the first caller computes the result while the others block."""
    lock, cached_func = Lock(), cache(func)

    def get_or_compute() -> Any:
        with lock:
            return cached_func()

    return get_or_compute
