"""Arrow and NumPy utilities for processing batches of full texts on executors."""

from __future__ import annotations

import ctypes
import sys
import uuid
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Bytes of text that a task processes at once. Temporary arrays take roughly 20 times as much memory.
SLICE_BYTES = 2 << 20


def sanitized_text() -> Column:
    """Return the ``text`` column used by all operators: nulls become empty strings and invalid UTF-8 becomes U+FFFD.

    Spark and Parquet allow invalid UTF-8 in strings, and a single bad byte would fail the Python task that decodes it.
    """
    return coalesce(make_valid_utf8("text"), lit(""))


def with_text_columns(
    docs: DataFrame, func: Callable[[pa.Array], dict], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to size-bounded slices of :func:`sanitized_text`.

    Only the text is serialized to Python workers. Existing columns with the same names are replaced.
    """
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct_type))

    def to_struct_array(columns: dict) -> pa.StructArray:
        return pa.StructArray.from_arrays(
            [pa.array(columns[f.name], f.type) for f in fields], fields=fields
        )

    @arrow_udf(struct_type)
    def compute_columns(texts: pa.Array) -> pa.Array:
        release_memory()
        return pa.concat_arrays(
            [to_struct_array(func(chunk)) for chunk in iter_text_slices(texts)]
        )

    # Mark the UDF nondeterministic, or Spark would evaluate it again for any filter on its result.
    temp_col = f"_{uuid.uuid4().hex}"
    docs = docs.withColumn(
        temp_col, compute_columns.asNondeterministic()(sanitized_text())
    )
    return docs.withColumns(
        {field.name: col(temp_col)[field.name] for field in fields}
    ).drop(temp_col)


def release_memory() -> None:
    """Release freed memory to the operating system.

    Python workers are reused across workloads, so the Arrow and glibc (used by NumPy) allocators would otherwise each
    retain their peak allocation.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def iter_text_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[pa.Array]:
    """Yield slices of about ``SLICE_BYTES``. Individual texts are never split, and nulls become empty strings."""
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        for rows in slice_by_size(
            pc.binary_length(chunk).fill_null(0).to_numpy(), SLICE_BYTES
        ):
            yield chunk[rows].fill_null("")


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield contiguous slices whose total size, excluding the last element, is below ``limit``."""
    starts = np.flatnonzero(run_start_mask(lengths_to_offsets(sizes)[:-1] // limit))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its offset within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def distinct_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate pairs of non-negative integers below 2**31."""
    packed = np.sort(major.astype(np.int64) << 32 | minor)
    packed = packed[run_start_mask(packed)]
    return packed >> 32, packed & 0xFFFFFFFF


def group_into_lists(
    values: np.ndarray | pa.Array, group_ids: np.ndarray, n_groups: int
) -> pa.ListArray:
    """Collect ``values`` into one list for each of ``n_groups`` groups. ``group_ids`` must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(n_groups + 1)).astype(np.int32), values
    )


def binary_to_bytes(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat byte view of a string or binary array, along with the offsets of its elements."""
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int32)
    array = array.cast(pa.binary())
    _, offset_buffer, data = array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(array) + 1, 4 * array.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """View ``values`` as an Arrow binary array whose elements are delimited by ``offsets``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(array: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a binary array. Inverse of :func:`pack_binary`."""
    data, offsets = binary_to_bytes(array.combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize
