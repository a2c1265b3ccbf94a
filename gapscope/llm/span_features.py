"""Candidate span generation, and the span-level features that a conditional random field uses for scoring.

A token is a run of letters, a run of digits or any other single visible character. A candidate is any span of up to
``MAX_TOKENS`` tokens within one line, anywhere in a text, whose first and last tokens are plausible PII boundaries.

Each feature is identified by a 64-bit key and has its own weights. If features shared hash buckets, some of the
millions of words in a corpus would collide with titles, and the words after them would be tagged as names.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from copy import copy
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd

from gapscope.llm.batches import lengths_to_offsets, run_start_mask
from gapscope.llm.words import hash_spans, mix64

MAX_TOKENS = 18

# Number of tokens whose spans are scored at once, and how many tokens of context a span's features use.
_WINDOW_TOKENS = 16_384
_CONTEXT_TOKENS = 3

# A span's count features are clipped to these values.
_CAPS = {
    "n_digits": 24,
    "n_words": 4,
    "n_lower": 2,
    "n_signs": 5,
    "n_ats": 2,
    "n_dots": 1,
}

# The low bits of a key hold the token count for the shape features of a span without digits, and 0 otherwise.
_LENGTH_BITS = MAX_TOKENS.bit_length()

_SPACE, _LETTER, _DIGIT, _SIGN = range(4)
_DOUBLED_DIGITS = np.array([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])


@dataclass(frozen=True)
class Candidates:
    """Per candidate: text index, ``last`` token position, token count minus one (``further``), code point offsets."""

    text: np.ndarray
    last: np.ndarray
    further: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray
    shape: tuple[int, int, int]

    @classmethod
    def of(cls, texts: Sequence[str]) -> Candidates:
        """Enumerate the candidates in texts of similar length. ``shape`` includes one trailing padding token."""
        text_offsets = lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
        tokens = _Tokens("\n".join(texts) + "\n", text_offsets)
        first, last = tokens.candidate_runs()
        text_idx = tokens.text[last]
        start = tokens.starts[first] - text_offsets[text_idx]
        end = tokens.ends[last] - text_offsets[text_idx]
        shape = (int(tokens.position.max(initial=0)) + 2, MAX_TOKENS, len(texts))
        return cls(
            text_idx,
            tokens.position[last],
            last - first,
            start,
            end,
            tokens.features(first, last),
            shape,
        )

    def numbered(self, feature_index: pd.Index) -> Candidates:
        """Replace each feature key with its position in ``feature_index``, or -1 if it is unknown."""
        feature_ids = feature_index.get_indexer(self.features.ravel()).astype(np.int32)
        return replace(self, features=feature_ids.reshape(self.features.shape))


class SegmentSearch:
    """Finds every candidate whose score reaches the threshold of at least one entity type.

    ``weights`` has one row per key in ``keys``, plus a final row of zeros for unknown features. The score of a span
    without digits is a sum over its first token, last token, counts and shape. The first three come from lookup
    tables. Adding the best shape score for that length gives an upper bound, and a span is pruned before its expensive
    features are computed only if that bound is below every threshold.
    """

    def __init__(self, keys: np.ndarray, weights: np.ndarray, thresholds: np.ndarray):
        self.known = pd.Index(keys)
        self.weights = weights
        self.floors = thresholds
        sizes = {"further": MAX_TOKENS, "n_spaces": MAX_TOKENS} | {
            name: cap + 1 for name, cap in _CAPS.items()
        }
        sizes["n_digits"] = 1
        counts = dict(zip(sizes, np.indices(sizes.values()).reshape(len(sizes), -1)))
        count_scores = self._summed(
            _count_feature_keys(**counts, passes_luhn=counts["n_digits"] == 0)
        )
        max_weights = np.zeros((MAX_TOKENS + 1, len(thresholds)), weights.dtype)
        np.maximum.at(max_weights, keys % (1 << _LENGTH_BITS), weights[:-1])
        # Each span has two shape features.
        self._headroom = (
            count_scores.reshape(MAX_TOKENS, -1, len(thresholds))
            + 2 * max_weights[1:, None]
            - thresholds
        )

    def find(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[int, int, int, int, float, int, int]]:
        """Yield each match's text index, first and last token, label, score, start and end, in text and token order."""
        text_offsets = lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
        for tokens, start_range in _Tokens(
            "\n".join(texts) + "\n", text_offsets
        ).windows():
            start_scores, end_scores = map(self._summed, tokens.edge_keys())
            first, last = self._promising_runs(tokens, start_scores, end_scores)
            is_valid = (
                (start_range.start <= first)
                & (first < start_range.stop)
                & tokens.is_candidate(first, last)
            )
            first, last = first[is_valid], last[is_valid]
            scores = (
                self._summed(tokens.run_keys(first, last))
                + start_scores[first]
                + end_scores[last]
            )
            spans, kinds = np.nonzero(scores >= self.floors)
            order = np.argsort(first[spans], kind="stable")
            spans, kinds = spans[order], kinds[order]
            first, last, text_idx = first[spans], last[spans], tokens.text[first[spans]]
            columns = [
                text_idx,
                tokens.position[first],
                tokens.position[last],
                kinds + 1,
                scores[spans, kinds],
            ]
            columns += [
                tokens.starts[first] - text_offsets[text_idx],
                tokens.ends[last] - text_offsets[text_idx],
            ]
            yield from zip(*(column.tolist() for column in columns))

    def _promising_runs(
        self, tokens: _Tokens, start_scores: np.ndarray, end_scores: np.ndarray
    ) -> np.ndarray:
        """Return the first and last token of each span that has a digit or whose upper bound reaches a threshold."""
        per_token = {
            name: np.minimum(values, _CAPS[name]).astype(np.int16)
            for name, values in tokens.tallies().items()
        }
        counts = {name: np.zeros_like(values) for name, values in per_token.items()}
        cumulative_spaces = np.cumsum(tokens.gaps > 0, dtype=np.int32)
        spans = []
        for last_offset, margins in enumerate(self._headroom[: len(start_scores)]):
            n_spans = len(start_scores) - last_offset
            flat_idx = (
                cumulative_spaces[last_offset:] - cumulative_spaces[:n_spans]
            ).astype(np.int16)
            for name, cap in _CAPS.items():
                counts[name] = counts[name][:n_spans] + per_token[name][last_offset:]
                if name != "n_digits":
                    flat_idx = flat_idx * (cap + 1) + counts[name].clip(
                        np.int16(0), np.int16(cap)
                    )
            upper_bounds = margins.take(flat_idx, axis=0)
            upper_bounds += start_scores[:n_spans]
            upper_bounds += end_scores[last_offset:]
            needs_scoring = counts["n_digits"] > 0
            needs_scoring[np.flatnonzero(upper_bounds >= 0) // len(self.floors)] = True
            spans.append(np.flatnonzero(needs_scoring) + [[0], [last_offset]])
        return np.hstack(spans)

    def _summed(self, features: list[np.ndarray]) -> np.ndarray:
        return sum(
            self.weights.take(self.known.get_indexer(keys), axis=0) for keys in features
        )


class _Tokens:
    """The tokens of newline-joined texts, stored as one array per property.

    ``words`` hashes each token, ignoring case and digit values. ``shapes`` keeps only its casing, digit count
    or symbol. ``gaps`` is 1 after whitespace and 2 after a newline.
    """

    def __init__(self, joined_text: str, text_offsets: np.ndarray):
        self.points = np.frombuffer(joined_text.encode("utf-32-le"), np.uint32)
        char_counts = np.bincount(self.points)
        alphabet = np.flatnonzero(char_counts)
        char_properties = np.zeros((3, len(char_counts)), np.uint32)
        char_properties[:, alphabet] = np.transpose(
            [_classify_character(chr(code)) for code in alphabet.tolist()]
        )
        kinds, is_upper, normalized = (
            values.take(self.points) for values in char_properties
        )
        is_start = run_start_mask(kinds) | (kinds == _SIGN)
        self.starts = np.flatnonzero(is_start & (kinds != _SPACE))
        self.ends = np.flatnonzero(is_start[1:] & (kinds[:-1] != _SPACE)) + 1
        self.kinds, self.lengths = kinds[self.starts], self.ends - self.starts
        self.text = np.searchsorted(text_offsets, self.starts, "right") - 1
        self.position = (
            np.arange(len(self.starts))
            - np.searchsorted(self.starts, text_offsets)[self.text]
        )

        self.words = hash_spans(
            np.ascontiguousarray(normalized).view(np.uint8),
            4 * self.starts,
            4 * self.lengths,
        )
        self.casing = is_upper[self.starts] + (
            is_upper[self.ends - 1] & (self.lengths > 1)
        )
        details = np.choose(
            self.kinds,
            [0, self.casing, np.minimum(self.lengths, 20), normalized[self.starts]],
        )
        self.shapes = 4 * details + self.kinds
        self.gaps = (kinds[self.starts - 1] == _SPACE).astype(np.int64) + (
            self.points[self.starts - 1] == ord("\n")
        )
        self.lines = np.cumsum((self.gaps == 2) | (self.position == 0))

    def windows(self) -> Iterator[tuple[_Tokens, range]]:
        """Yield overlapping windows and their ranges of start tokens. Each has all the context its spans need."""
        for first in range(0, len(self.starts), _WINDOW_TOKENS):
            bounds = slice(
                max(0, first - _CONTEXT_TOKENS),
                first + _WINDOW_TOKENS + MAX_TOKENS + _CONTEXT_TOKENS,
            )
            window = copy(self)
            vars(window).update(
                {
                    name: values[bounds]
                    for name, values in vars(self).items()
                    if name != "points"
                }
            )
            yield window, range(
                first - bounds.start, first - bounds.start + _WINDOW_TOKENS
            )

    def candidate_runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last token index of every candidate."""
        last, last_offset = np.nonzero(np.arange(MAX_TOKENS) <= self.position[:, None])
        is_valid = self.is_candidate(last - last_offset, last)
        return (last - last_offset)[is_valid], last[is_valid]

    def is_candidate(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return whether each span is within one line and has plausible first and last tokens for PII."""
        can_start = (self.kinds != _SIGN) | np.isin(
            self.points[self.starts], [ord("+"), ord("(")]
        )
        return (
            can_start[first]
            & (self.kinds[last] != _SIGN)
            & (self.lines[first] == self.lines[last])
        )

    def features(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return the keys of each span's span-level, boundary and context features."""
        groups = zip(
            (self.run_keys(first, last), *self.edge_keys()), (slice(None), first, last)
        )
        return np.column_stack(
            [keys[rows] for features, rows in groups for keys in features]
        )

    def tallies(self) -> dict[str, np.ndarray]:
        """Return each token's contribution to a span's counts."""
        is_word = self.kinds == _LETTER
        first_chars = self.points[self.starts]
        return {
            "n_digits": (self.kinds == _DIGIT) * self.lengths,
            "n_words": is_word,
            "n_lower": is_word & (self.casing == 0),
            "n_signs": self.kinds == _SIGN,
            "n_ats": first_chars == ord("@"),
            "n_dots": first_chars == ord("."),
        }

    def run_keys(self, first: np.ndarray, last: np.ndarray) -> list[np.ndarray]:
        """Return the span-level feature keys: two shape features, then the count features."""
        counts = {
            name: np.minimum(_range_sums(values, first, last), _CAPS[name])
            for name, values in self.tallies().items()
        }
        spaced_shapes = (4 * self.shapes + self.gaps).astype(np.uint32).view(np.uint8)
        shape_hash = hash_spans(
            spaced_shapes, 4 * first + 4, 4 * (last - first)
        ) + self.shapes[first].view(np.uint64)
        length = (last - first + 1) * (counts["n_digits"] == 0)
        exceeds_byte = _range_sums(self._exceeds_a_byte(), first, last) > 0
        n_spaces = _range_sums(self.gaps, first + 1, last)
        count_keys = _count_feature_keys(
            last - first, n_spaces, **counts, passes_luhn=self._passes_luhn(first, last)
        )
        return [
            _hash_feature_keys(1, shape_hash) + length,
            _hash_feature_keys(2, shape_hash, exceeds_byte) + length,
            *count_keys,
        ]

    def edge_keys(self) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Return each token's boundary and context feature keys, as a span start and as a span end."""
        tokens = np.arange(len(self.starts))
        gap_before = np.minimum(self.gaps, 1)
        gap_after = np.minimum(self._near(self.gaps, tokens, 1, missing=1), 1)
        prev_words = [
            self._near(self.words, tokens, -distance) for distance in (1, 2, 3)
        ]
        # Skip a preceding symbol, since a title means the same with or without a trailing full stop or colon.
        left_context = np.where(
            self._near(self.kinds, tokens, -1) == _SIGN, prev_words[1:], prev_words[:2]
        )
        start_keys = [
            _hash_feature_keys(8, self.words),
            _hash_feature_keys(
                10,
                self.kinds,
                gap_before,
                self._near(self.shapes, tokens, -1) * (1 - gap_before),
            ),
            _hash_feature_keys(13, prev_words[0]),
            _hash_feature_keys(14, *prev_words[:2]),
            _hash_feature_keys(15, left_context[0], self.shapes),
            _hash_feature_keys(16, *left_context),
        ]
        end_keys = [
            _hash_feature_keys(9, self.words),
            _hash_feature_keys(
                11, self.kinds, gap_after, self._near(self.shapes, tokens, 1)
            ),
            _hash_feature_keys(
                12, gap_after, self._near(self.gaps, tokens, 2, missing=1) > 0
            ),
        ]
        return start_keys, end_keys

    def _near(
        self, values: np.ndarray, tokens: np.ndarray, distance: int, missing: int = 0
    ) -> np.ndarray:
        neighbors = (tokens + distance).clip(0, max(0, len(values) - 1))
        return np.where(
            self.position[neighbors] == self.position[tokens] + distance,
            values[neighbors],
            missing,
        )

    def _exceeds_a_byte(self) -> np.ndarray:
        exceeds_byte = (self.kinds == _DIGIT) & (self.lengths >= 3)
        three_digit_idx = np.flatnonzero(exceeds_byte & (self.lengths == 3))
        digits = self.points[self.starts[three_digit_idx, None] + [0, 1, 2]].astype(
            np.int64
        ) - ord("0")
        exceeds_byte[three_digit_idx] = digits @ [100, 10, 1] > 255
        return exceeds_byte

    def _passes_luhn(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return whether each span passes the Luhn check, which doubles every second digit from the right."""
        code_points = self.points[
            self.starts.min(initial=len(self.points)) : self.ends.max(initial=0)
        ]
        digits = code_points[
            (code_points >= ord("0")) & (code_points <= ord("9"))
        ] - ord("0")
        parities = np.arange(len(digits)) % 2
        prefix_sums = np.stack(
            [
                lengths_to_offsets(
                    np.where(parities == parity, _DOUBLED_DIGITS[digits], digits)
                )
                for parity in (0, 1)
            ]
        )
        digit_offsets = lengths_to_offsets((self.kinds == _DIGIT) * self.lengths)
        starts = digit_offsets[first]
        stops = digit_offsets[last + 1]
        return (
            prefix_sums[stops % 2, stops] - prefix_sums[stops % 2, starts]
        ) % 10 == 0


def _count_feature_keys(
    further: np.ndarray,
    n_spaces: np.ndarray,
    n_digits: np.ndarray,
    n_words: np.ndarray,
    n_lower: np.ndarray,
    n_signs: np.ndarray,
    n_ats: np.ndarray,
    n_dots: np.ndarray,
    passes_luhn: np.ndarray,
) -> list[np.ndarray]:
    return [
        _hash_feature_keys(3, further),
        _hash_feature_keys(4, n_digits, n_words, n_signs),
        _hash_feature_keys(5, n_digits >= 13, n_words > 0, n_dots > 0, passes_luhn),
        _hash_feature_keys(6, n_ats, n_spaces, n_dots > 0),
        _hash_feature_keys(7, n_words, n_lower, n_digits > 0, n_signs > 0),
    ]


def _classify_character(character: str) -> tuple[int, bool, int]:
    """Return a character's class, whether it is uppercase, and the normalised code point used to compare words."""
    if "0" <= character <= "9":
        return _DIGIT, False, ord("0")
    kind = _SPACE if character.isspace() else _LETTER if character.isalpha() else _SIGN
    return kind, character.isupper(), ord(character.lower()[0])


def _range_sums(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    prefix_sums = lengths_to_offsets(values)
    return prefix_sums[last + 1] - prefix_sums[first]


def _hash_feature_keys(template_id: int, *group: np.ndarray) -> np.ndarray:
    hashes = np.full(len(group[0]), template_id << 40, np.uint64)
    for values in group:
        hashes = mix64(hashes + values.astype(np.uint64))
    return (hashes << _LENGTH_BITS).view(np.int64)
