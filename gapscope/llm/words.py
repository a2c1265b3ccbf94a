"""Vectorised word tokenisation and n-gram hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gapscope.llm.batches import binary_to_bytes, expand_runs, lengths_to_offsets

SPACE = ord(" ")


def _build_translation_table(separators: str, lower_case: bool) -> bytes:
    table = bytes(SPACE if chr(byte) in separators else byte for byte in range(256))
    return table.lower() if lower_case else table


# Byte translation tables that map every separator to a space. Non-ASCII characters are always word characters.
CASE_SENSITIVE_TABLE = _build_translation_table(string.whitespace, lower_case=False)
LOWERCASE_TABLE = _build_translation_table(string.whitespace, lower_case=True)
ALPHANUMERIC_TABLE = _build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum()),
    lower_case=True,
)

_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored in one buffer with a single space before and after each word.

    Word ``i`` lies between ``spaces[i]`` and ``spaces[i + 1]`` in ``data``; text ``t`` contains the words from
    ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    data: np.ndarray
    spaces: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> Words:
        """Tokenise texts on the separators in ``translation_table``. The texts must be non-null."""
        raw, offsets = binary_to_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        translated = np.frombuffer(
            (b" " + raw.tobytes()).translate(translation_table), np.uint8
        )
        keep_mask = translated != SPACE
        is_word_end = keep_mask[:-1] & ~keep_mask[1:]
        keep_mask[1:] |= is_word_end
        keep_mask[0] = True
        data = translated[keep_mask]
        return cls(
            data,
            np.flatnonzero(data == SPACE),
            np.searchsorted(np.flatnonzero(is_word_end), offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def joined(self, start: int, stop: int) -> bytes:
        """Return the words in ``[start, stop)``, joined by single spaces."""
        return self.data[self.spaces[start] + 1 : self.spaces[stop]].tobytes()

    def windows(
        self, width: int, keep_short: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and start/stop word indices of each sliding window of ``width`` words within a text.

        With ``keep_short``, a text with at least one but fewer than ``width`` words produces a single window.
        """
        counts = self.counts
        text_idx, word_offsets = expand_runs(
            np.maximum(counts - width + 1, (counts > 0) & keep_short)
        )
        starts = self.bounds[text_idx] + word_offsets
        return text_idx, starts, starts + np.minimum(counts, width)[text_idx]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.spaces[:-1] + 1, np.diff(self.spaces) - 1)

    def window_hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a 64-bit polynomial rolling hash of each window, computed from prefix sums over the word hashes."""
        hashes = self.hashes()
        prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * _powers(_GOLDEN_RATIO, len(hashes)), out=prefix_sums[1:])
        return mix64(
            (prefix_sums[stops] - prefix_sums[starts])
            * _powers(pow(_GOLDEN_RATIO, -1, 1 << 64), len(prefix_sums))[starts]
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset of ``data``, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def leading_bytes(values: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
    """Mask each value from :func:`uint64_windows` to its first ``n_bytes`` bytes (at most eight)."""
    return values & _LOW_BYTE_MASKS[np.minimum(n_bytes, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Spans can have any length."""
    data_u64 = uint64_windows(data)
    hashes = (
        mix64(leading_bytes(data_u64[starts], lengths))
        + lengths.astype(np.uint64) * _GOLDEN_RATIO
    )
    long_span_idx = np.flatnonzero(lengths > 8)
    if len(long_span_idx):
        n_extra_chunks = (lengths[long_span_idx] - 1) // 8
        span_idx, chunk_idx = expand_runs(n_extra_chunks)
        span_idx = long_span_idx[span_idx]
        byte_offsets = 8 * chunk_idx + 8
        chunks = leading_bytes(
            data_u64[starts[span_idx] + byte_offsets], lengths[span_idx] - byte_offsets
        )
        chunk_hashes = mix64(chunks ^ mix64(byte_offsets.view(np.uint64)))
        hashes[long_span_idx] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(n_extra_chunks)[:-1]
        )
    return mix64(hashes)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, np.uint64))
