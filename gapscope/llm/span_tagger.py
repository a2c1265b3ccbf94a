"""Train a semi-Markov conditional random field on annotated texts, and tag whole documents with it."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscope.execution import materialize
from gapscope.llm.batches import slice_by_size
from gapscope.llm.detectors import Span
from gapscope.llm.semi_markov import (
    MASKED_SCORE,
    OUTSIDE_LABEL,
    viterbi_decode_sparse,
    expected_counts,
    compute_pruning_thresholds,
)
from gapscope.llm.span_features import Candidates, SegmentSearch
from gapscope.operators.passes import CachedBlocks

# Well above the floating-point error from summing the same weights in a different order.
_SCORE_TOLERANCE = 1e-3

_DECODE_BATCH_SIZE = 65_536
_EXAMPLES_PER_SHARD = 1024
_EXAMPLES_PER_BATCH = 32
_LEARNING_RATE = 0.3


@dataclass(frozen=True)
class SpanTagger:
    """A semi-Markov CRF with one weight per feature and entity type, plus transition scores. Label 0 is "outside".

    ``weights`` has one row per key in ``keys``, plus a final row of zeros for unknown features.
    """

    kinds: tuple[str, ...]
    keys: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, examples: DataFrame, kinds: Sequence[str], n_epochs: int = 4
    ) -> SpanTagger:
        """Maximise the conditional likelihood of short ``text, spans`` examples with the entity types in ``kinds``.

        In each epoch, every shard runs AdaGrad from the shared weights and the results are averaged (McDonald et al.,
        2010). Annotated spans that are not candidates count as outside. With no examples, the model tags nothing.
        """
        examples = materialize(
            examples.select("text", "spans").where("text IS NOT NULL")
        )
        transitions = np.zeros((len(kinds) + 1, len(kinds) + 1), np.float32)
        keys = _find_recurring_feature_keys(examples)
        tagger = cls(
            tuple(kinds),
            keys,
            np.zeros((len(keys) + 1, len(kinds)), np.float32),
            transitions,
        )
        if examples.isEmpty():
            return tagger
        with CachedBlocks(
            examples,
            partial(_build_mini_batches, kinds=tagger.kinds, keys=keys),
            _EXAMPLES_PER_SHARD,
        ) as shards:
            for epoch in range(n_epochs):
                sums = shards.fold(
                    partial(
                        tagger._trained_on, rate=_LEARNING_RATE / math.sqrt(epoch + 1)
                    )
                )
                weights, transitions = (
                    sums["weights"] / sums["n_batches"],
                    sums["transitions"] / sums["n_batches"],
                )
                tagger = cls(tagger.kinds, keys, weights, transitions)
        return tagger

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Return the entities in the highest-scoring labelling of each full text."""
        entities = [[] for _ in range(len(texts))]
        for rows in slice_by_size(
            pc.binary_length(texts).fill_null(0).to_numpy(), _DECODE_BATCH_SIZE
        ):
            for text_idx, segments in groupby(
                self._search.find(texts[rows].fill_null("").to_pylist()), itemgetter(0)
            ):
                segments = list(segments)
                for segment_idx in viterbi_decode_sparse(
                    [segment[1:5] for segment in segments], self.transitions
                ):
                    *_, label, _, start, end = segments[segment_idx]
                    entities[rows.start + text_idx].append(
                        (self.kinds[label - 1], start, end)
                    )
        return entities

    @cached_property
    def _search(self) -> SegmentSearch:
        return SegmentSearch(
            self.keys,
            self.weights,
            compute_pruning_thresholds(self.transitions)[1:] - _SCORE_TOLERANCE,
        )

    def _scores(self, candidates: Candidates) -> np.ndarray:
        scores = np.full((*candidates.shape, len(self.transitions)), MASKED_SCORE)
        scores[:, 0, :, OUTSIDE_LABEL] = 0
        candidate_scores = sum(
            self.weights.take(feature_ids, axis=0)
            for feature_ids in candidates.features.T
        )
        scores[candidates.last, candidates.further, candidates.text, 1:] = (
            candidate_scores
        )
        return scores

    def _trained_on(self, batches: list[dict], rate: float) -> dict:
        tagger = SpanTagger(
            self.kinds, self.keys, self.weights.copy(), self.transitions.copy()
        )
        weight_grad_sq = np.full_like(self.weights, 0.1)
        transition_grad_sq = np.full_like(self.transitions, 0.1)
        for batch in batches:
            feature_ids, inverse, n_features = (
                batch["slots"],
                batch["uses"].ravel().astype(np.intp),
                batch["uses"].shape[1],
            )
            candidates = Candidates(
                *batch["places"], feature_ids.take(batch["uses"]), batch["shape"]
            )
            marginals, transition_grad = expected_counts(
                tagger._scores(candidates), tagger.transitions
            )
            residuals = marginals[
                candidates.last, candidates.further, candidates.text, 1:
            ]
            residuals[batch["gold"], batch["labels"] - 1] -= 1
            weight_grad = np.column_stack(
                [
                    np.bincount(inverse, column.repeat(n_features))
                    for column in residuals.T
                ]
            )
            weight_grad_sq[feature_ids] += weight_grad**2
            tagger.weights[feature_ids] -= (
                rate * weight_grad / np.sqrt(weight_grad_sq[feature_ids])
            )
            tagger.weights[-1] = 0
            transition_grad -= batch["moves"]
            # Padding is labelled outside, so the outside-to-outside transition score must stay zero.
            transition_grad[OUTSIDE_LABEL, OUTSIDE_LABEL] = 0
            transition_grad_sq += transition_grad**2
            tagger.transitions[:] -= (
                rate * transition_grad / np.sqrt(transition_grad_sq)
            )
        n_batches = len(batches)
        return {
            "n_batches": n_batches,
            "weights": n_batches * tagger.weights,
            "transitions": n_batches * tagger.transitions,
        }


def _find_recurring_feature_keys(examples: DataFrame) -> np.ndarray:
    """Return the sorted keys of the features that occur in more than one candidate across the examples."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (batch["text"] for batch in batches):
            for rows in slice_by_size(
                pc.binary_length(texts).to_numpy(), _DECODE_BATCH_SIZE
            ):
                keys = Candidates.of(texts[rows].to_pylist()).features
                yield pa.record_batch(
                    list(np.unique(keys, return_counts=True)), ["key", "n"]
                )

    counts = (
        examples.mapInArrow(count_features, "key bigint, n bigint")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )
    return np.sort(counts.where("n > 1").select("key").toArrow()["key"].to_numpy())


def _build_mini_batches(
    examples: pa.Table, kinds: tuple[str, ...], keys: np.ndarray
) -> list[dict]:
    """Group examples of similar length into mini-batches, and shuffle the batches with a fixed seed."""
    examples = examples.take(pc.sort_indices(pc.utf8_length(examples["text"])))
    offsets = np.random.default_rng(0).permutation(
        range(0, len(examples), _EXAMPLES_PER_BATCH)
    )
    feature_index = pd.Index(keys)
    return [
        _label_candidates(
            examples.slice(offset, _EXAMPLES_PER_BATCH), kinds, feature_index
        )
        for offset in offsets
    ]


def _label_candidates(
    examples: pa.Table, kinds: tuple[str, ...], feature_index: pd.Index
) -> dict:
    """Return the examples' candidates, their gold labels and the gold transition counts.

    A shard is cached as one value and copied several times on each transfer between Spark and Python, so candidates are
    stored compactly: ``uses`` holds their features as indices into ``slots``, the batch's distinct feature ids.
    """
    candidates = Candidates.of(examples["text"].to_pylist()).numbered(feature_index)
    span_keys = zip(
        candidates.text.tolist(), candidates.start.tolist(), candidates.end.tolist()
    )
    index_by_span = {span_key: idx for idx, span_key in enumerate(span_keys)}
    label_by_index = {
        index_by_span[span_key]: kinds.index(span["kind"]) + 1
        for row, spans in enumerate(examples["spans"].to_pylist())
        for span in spans or ()
        if (span_key := (row, span["start"], span["end"])) in index_by_span
    }
    gold_idx, labels = np.array(list(label_by_index.items()), np.int64).reshape(-1, 2).T
    from_labels, to_labels = np.full(
        (2, candidates.shape[0] + 1, len(examples)), OUTSIDE_LABEL
    )
    from_labels[candidates.last[gold_idx] + 1, candidates.text[gold_idx]] = labels
    to_labels[
        (candidates.last - candidates.further)[gold_idx], candidates.text[gold_idx]
    ] = labels
    transition_counts = np.zeros((len(kinds) + 1,) * 2, np.float32)
    np.add.at(transition_counts, (from_labels, to_labels), 1)
    feature_ids, inverse = np.unique(candidates.features, return_inverse=True)
    columns = (
        candidates.text,
        candidates.last,
        candidates.further,
        candidates.start,
        candidates.end,
    )
    packed = dict(
        places=list(map(_downcast_indices, columns)),
        shape=candidates.shape,
        slots=feature_ids,
        uses=_downcast_indices(inverse),
    )
    return dict(packed, gold=gold_idx, labels=labels, moves=transition_counts)


def _downcast_indices(positions: np.ndarray) -> np.ndarray:
    return positions.astype(np.min_scalar_type(positions.max(initial=0)))
