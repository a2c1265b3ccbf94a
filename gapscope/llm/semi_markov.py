"""Inference for a semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A labelling splits a token sequence into segments and assigns each a label. Its score is the sum of the segment scores
and the transition scores between their labels. ``scores[t, n, b, y]`` is the score of label ``y`` for the segment of
``n + 1`` tokens ending at token ``t`` of sequence ``b``. Segment length is bounded, so boundaries and labels are
decoded jointly in linear time. Every sequence starts from, and ends with, ``OUTSIDE_LABEL``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from heapq import heappop, heappush

import numpy as np

OUTSIDE_LABEL = 0
MASKED_SCORE = np.float32(-1e4)


def viterbi_decode(
    scores: np.ndarray, transitions: np.ndarray
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the sequence index, first token, last token and label of each non-outside segment on the Viterbi paths."""
    end_scores, start_scores = _forward_pass(scores, transitions, np.max)
    sequences = np.arange(scores.shape[2])
    stops = np.full(len(sequences), len(scores))
    labels = np.full(len(sequences), OUTSIDE_LABEL)
    widths = np.arange(scores.shape[1])[:, None]
    while len(sequences):
        prefix_scores = start_scores[(stops - 1 - widths).clip(0), sequences, labels]
        candidates = prefix_scores + scores[stops - 1, widths, sequences, labels]
        starts = (
            stops - 1 - np.where(widths < stops, candidates, -np.inf).argmax(axis=0)
        )
        yield from np.column_stack([sequences, starts, stops - 1, labels])[
            labels != OUTSIDE_LABEL
        ].tolist()
        labels = (end_scores[starts, sequences] + transitions.T[labels]).argmax(axis=1)
        sequences = sequences[starts > 0]
        stops = starts[starts > 0]
        labels = labels[starts > 0]


def viterbi_decode_sparse(
    segments: Sequence[tuple[int, int, int, float]], transitions: np.ndarray
) -> list[int]:
    """Return the indices of the ``segments`` on one sequence's Viterbi path. All other tokens are labelled outside.

    Segments are ``first token, last token, label, score``, sorted by first token. Outside tokens and outside-to-outside
    transitions must score 0. The result matches :func:`viterbi_decode`, but the cost depends only on the segment count.
    """
    transition_scores = transitions.tolist()
    backpointers = []
    pending = []
    # Score and last segment index of the best path that has returned to the outside label.
    best_outside = (0.0, -1)
    for index, (first, last, label, score) in enumerate(
        [*segments, (np.inf, np.inf, OUTSIDE_LABEL, 0)]
    ):
        while pending and pending[0][0] + 1 < first:
            _, total, prev_index, prev_label = heappop(pending)
            best_outside = max(
                best_outside,
                (total + transition_scores[prev_label][OUTSIDE_LABEL], prev_index),
                key=_get_score,
            )
        candidates = [
            (best_outside[0] + transition_scores[OUTSIDE_LABEL][label], best_outside[1])
        ]
        candidates += [
            (total + transition_scores[prev_label][label], i)
            for end, total, i, prev_label in pending
            if end + 1 == first
        ]
        total, prev_index = max(candidates, key=_get_score)
        backpointers.append(prev_index)
        heappush(pending, (last, total + score, index, label))
    best_path = [backpointers[-1]]
    while best_path[-1] >= 0:
        best_path.append(backpointers[best_path[-1]])
    return best_path[-2::-1]


def compute_pruning_thresholds(transitions: np.ndarray) -> np.ndarray:
    """Return, per label, the score below which a segment is worse than outside tokens regardless of its neighbours."""
    max_entry_gain = (transitions - transitions[:, [OUTSIDE_LABEL]]).max(axis=0)
    max_exit_gain = (transitions - transitions[OUTSIDE_LABEL]).max(axis=1)
    return -(max_entry_gain + max_exit_gain)


def expected_counts(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each labelled segment's marginal probability, and the expected transition counts over all sequences."""
    end_scores, start_scores = _forward_pass(scores, transitions, _log_sum_exp)
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    start_probs = np.zeros_like(start_scores)
    end_probs = np.zeros_like(end_scores[0])
    end_probs[:, OUTSIDE_LABEL] = 1
    for t in reversed(range(len(scores))):
        prefix_scores = _lookback_rows(start_scores, t, scores.shape[1])
        length_probs = np.exp(
            prefix_scores + scores[t, : len(prefix_scores)] - end_scores[t + 1]
        )
        marginals[t, : len(prefix_scores)] = end_probs * length_probs
        _lookback_rows(start_probs, t, scores.shape[1])[:] += marginals[
            t, : len(prefix_scores)
        ]
        transition_probs = start_probs[t, :, None] * np.exp(
            end_scores[t, :, :, None] + transitions - start_scores[t, :, None]
        )
        transition_counts += transition_probs.sum(axis=0)
        end_probs = transition_probs.sum(axis=2)
    return marginals, transition_counts


def _forward_pass(
    scores: np.ndarray, transitions: np.ndarray, reduce_fn: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """Compute two tables of forward scores for each prefix: one by its last label, and one by the next label."""
    n_tokens, max_length, n_sequences, n_labels = scores.shape
    end_scores = np.full(
        (n_tokens + 1, n_sequences, n_labels), MASKED_SCORE, scores.dtype
    )
    end_scores[0, :, OUTSIDE_LABEL] = 0
    start_scores = np.empty_like(end_scores[1:])
    for t in range(n_tokens):
        start_scores[t] = reduce_fn(
            end_scores[t].T[:, :, None] + transitions[:, None], axis=0
        )
        prefix_scores = _lookback_rows(start_scores, t, max_length)
        end_scores[t + 1] = reduce_fn(
            prefix_scores + scores[t, : len(prefix_scores)], axis=0
        )
    return end_scores, start_scores


def _get_score(option: tuple[float, int]) -> float:
    return option[0]


def _lookback_rows(rows: np.ndarray, last_token: int, max_length: int) -> np.ndarray:
    """Return a view of the rows where a segment ending at ``last_token`` can start, shortest segment first."""
    return rows[max(0, last_token + 1 - max_length) : last_token + 1][::-1]


def _log_sum_exp(values: np.ndarray, axis: int) -> np.ndarray:
    max_values = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - max_values).sum(axis=axis)) + max_values.squeeze(axis)
