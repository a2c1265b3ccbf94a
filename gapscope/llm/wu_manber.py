"""Multi-pattern byte string search (Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching", 1994).

The block of bytes ending at a cursor is looked up in the shift table, which gives how far the cursor can advance
without missing a match. When the shift is zero, the block's hash selects a bucket of patterns, which are filtered by
prefix and verified by direct comparison. The text is split into lanes whose cursors advance in lockstep, so each step
takes only a few vectorised operations.

Templated patterns share a prefix, so thousands can collide in one bucket. Each bucket therefore stores only distinct
pattern lengths, and the hash of the text span of each length selects the pattern to compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from gapscope.llm.batches import run_start_mask
from gapscope.llm.words import hash_spans, leading_bytes, uint64_windows

_LANE_BYTES = 512
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# A shift cannot exceed the shortest pattern length, so patterns are split into separate tables at these thresholds.
_LENGTH_CLASSES = (8, 24)


class PatternSet:
    """A searchable set of patterns, defined as spans of ``lengths`` bytes at offsets ``starts`` in ``data``."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.data = data
        self.starts = starts
        self.lengths = lengths
        data_u64 = uint64_windows(data)
        length_classes = np.digitize(lengths, _LENGTH_CLASSES)
        ids_by_class = (
            np.flatnonzero(length_classes == length_class)
            for length_class in np.unique(length_classes)
        )
        self.tables = [
            _ShiftTable(data_u64, starts[ids], lengths[ids]) for ids in ids_by_class
        ]
        self.by_content = _HashBuckets(
            hash_spans(data, starts, lengths), np.arange(len(starts))
        )

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match in ``text``, including overlapping matches."""
        text_u64 = uint64_windows(text)
        pattern_u64 = uint64_windows(self.data)
        matches = [np.zeros((2, 0), np.int64)]
        for table in self.tables:
            for starts, lengths in table.possible_runs(text_u64, len(text)):
                for span_idx, ids in self.by_content.entries(
                    hash_spans(text, starts, lengths)
                ):
                    is_match = spans_equal(
                        text_u64,
                        starts[span_idx],
                        pattern_u64,
                        self.starts[ids],
                        self.lengths[ids],
                    )
                    matches.append(
                        np.stack([starts[span_idx][is_match], ids[is_match]])
                    )
        return tuple(np.hstack(matches))


def spans_equal(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Compare byte spans in two :func:`uint64_windows` arrays. Out-of-bounds spans never match."""
    is_equal = (left_starts + lengths < len(left)) & (
        right_starts + lengths < len(right)
    )
    pending, offset = np.flatnonzero(is_equal), 0
    while len(pending):
        remaining = lengths[pending] - offset
        differences = (
            left[left_starts[pending] + offset] ^ right[right_starts[pending] + offset]
        )
        is_equal[pending] = chunk_equal = leading_bytes(differences, remaining) == 0
        pending = pending[chunk_equal & (remaining > 8)]
        offset = offset + 8
    return is_equal


class _HashBuckets:
    """A multimap from each key to its distinct values."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.lexsort((values, keys))
        order = order[run_start_mask(keys[order]) | run_start_mask(values[order])]
        self.keys = keys[order]
        self.values = values[order]

    def entries(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Iterate over the keys' buckets in lockstep, yielding indices into ``keys`` and the next value for each."""
        cursors = np.searchsorted(self.keys, keys)
        stops = np.searchsorted(self.keys, keys, side="right")
        pending = np.arange(len(keys))
        while len(pending := pending[cursors[pending] < stops[pending]]):
            yield pending, self.values[cursors[pending]]
            cursors[pending] += 1


class _ShiftTable:
    """Shift table and hash buckets built from the first ``window`` bytes of patterns at least that long."""

    def __init__(self, data_u64: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.window = min(int(lengths.min()), 255)
        self.block = min(8, (self.window + 1) // 2)
        n_shifts = self.window - self.block + 1
        self.bits = min(26, max(16, (4 * n_shifts * len(starts)).bit_length()))
        self.shifts = np.full(1 << self.bits, n_shifts, np.uint8)
        for shift in reversed(range(n_shifts)):
            self.shifts[
                self._block_hashes(data_u64, starts + self.window - shift, self.bits)
            ] = shift
        self.lengths = _HashBuckets(self._bucket_keys(data_u64, starts), lengths)

    def possible_runs(
        self, text_u64: np.ndarray, n_bytes: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of start offsets and lengths for candidate spans that pass the shift and bucket filters."""
        starts = self._possible_starts(text_u64, n_bytes)
        for window_idx, lengths in self.lengths.entries(
            self._bucket_keys(text_u64, starts)
        ):
            in_bounds = starts[window_idx] + lengths <= n_bytes
            yield starts[window_idx][in_bounds], lengths[in_bounds]

    def _possible_starts(self, text_u64: np.ndarray, n_bytes: int) -> np.ndarray:
        """Scan the text and return the start offsets of windows whose last block has a zero shift."""
        cursors = np.arange(self.window, n_bytes + 1, _LANE_BYTES)
        lane_ends = np.minimum(cursors + _LANE_BYTES, n_bytes + 1)
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._block_hashes(text_u64, cursors, self.bits)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_lane = cursors < lane_ends
            cursors = cursors[in_lane]
            lane_ends = lane_ends[in_lane]
        return np.concatenate(candidate_ends) - self.window

    def _bucket_keys(self, data_u64: np.ndarray, starts: np.ndarray) -> np.ndarray:
        suffixes, prefixes = (
            self._block_hashes(data_u64, starts + end, 31)
            for end in (self.window, self.block)
        )
        return suffixes << 31 | prefixes

    def _block_hashes(
        self, data_u64: np.ndarray, ends: np.ndarray, bits: int
    ) -> np.ndarray:
        products = (
            leading_bytes(data_u64[ends - self.block], self.block) * _HASH_MULTIPLIER
        )
        return (products >> (64 - bits)).view(np.int64)
