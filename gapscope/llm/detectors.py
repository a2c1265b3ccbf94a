"""Regex detectors with a fast prefilter that skips texts that cannot match."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc

# (kind, start, end), with offsets in code points and an exclusive end.
Span = tuple[str, int, int]
SPAN_TYPE = "struct<kind: string, start: int, end: int>"


@dataclass(frozen=True)
class Detector:
    """Reports the span of ``group`` for each leftmost, non-overlapping match of ``pattern`` that passes ``accepts``.

    ``hint`` is an RE2 prefilter that must match every text containing a valid match. Arrow evaluates it in linear
    time, tens of times faster than Python evaluates ``pattern``.
    """

    kind: str
    pattern: str
    hint: str
    accepts: Callable[[re.Match], bool] = bool
    group: int = 0

    def find(self, text: str) -> Iterator[Span]:
        """Iterate over the spans detected in ``text``, from left to right."""
        matches = filter(self.accepts, re.finditer(self.pattern, text, re.ASCII))
        return ((self.kind, *match.span(self.group)) for match in matches)


def detect(texts: pa.Array, detectors: Sequence[Detector]) -> list[list[Span]]:
    """Return the spans detected in each text, ordered by detector and then by start offset."""
    spans_by_row = [[] for _ in range(len(texts))]
    for detector in detectors:
        for row, text in iter_matching_texts(texts, detector.hint):
            spans_by_row[row].extend(detector.find(text))
    return spans_by_row


def iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Iterate over ``(row index, text)`` for the texts that contain a match of the RE2 ``pattern``."""
    rows = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return zip(rows.to_pylist(), texts.take(rows).to_pylist())


def extract_digits(text: str) -> list[int]:
    """Return the ASCII digits in ``text`` as integers."""
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text: str) -> bool:
    """Return whether the digits in ``text`` pass the Luhn checksum used by payment cards."""
    return (
        sum(
            sum(divmod(digit << i % 2, 10))
            for i, digit in enumerate(reversed(extract_digits(text)))
        )
        % 10
        == 0
    )
