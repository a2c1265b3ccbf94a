"""Conversions between Arrow and NumPy for executor-side code."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length, non-null Arrow lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(1, len(vectors)))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct integer with the indices where it occurs."""
    order = np.argsort(values, kind="stable")
    unique_values, starts = np.unique(values[order], return_index=True)
    return zip(unique_values.tolist(), np.split(order, starts[1:]))


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather along the last axis. Indices must be valid: ``mode="wrap"`` is much faster but raises no bounds errors."""
    return values.take(indices, axis=-1, mode="wrap")


def numpy_softmax(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    """Compute a numerically stable softmax along ``axis``."""
    weights = np.exp(logits - logits.max(axis=axis, keepdims=True))
    weights /= weights.sum(axis=axis, keepdims=True)
    return weights


def map_vectors(func: Callable[[np.ndarray], np.ndarray], vector_col: str) -> Column:
    """Apply a matrix-to-matrix function to a vector column in batches. Null vectors stay null."""

    @arrow_udf("array<double>")
    def transform_batch(vectors: pa.Array) -> pa.Array:
        if vectors.null_count == len(vectors):
            return pa.nulls(len(vectors), pa.list_(pa.float64()))
        valid_mask = vectors.is_valid().to_numpy(zero_copy_only=False)
        results = from_matrix(func(to_matrix(vectors.drop_null())))
        return results.take(pa.array(valid_mask.cumsum() - 1, mask=~valid_mask))

    return transform_batch(vector_col)
