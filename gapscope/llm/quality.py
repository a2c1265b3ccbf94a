"""A quality classifier for web text, trained on a list of trusted documents and the unlabelled corpus.

The classifier uses only surface features: character ratios, word and line lengths, and repetition. These are
language-agnostic and do not depend on the topics of the trusted documents.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, lit, struct

from gapscope.execution import materialize
from gapscope.functions.arrays import from_matrix
from gapscope.llm.batches import binary_to_bytes, run_start_mask, with_text_columns
from gapscope.llm.pu_learning import LinearModel, fit_positive_unlabelled
from gapscope.llm.words import LOWERCASE_TABLE, Words, mix64

# Minimum score (inclusive) for a document to pass the quality filter.
MIN_QUALITY_SCORE = 0.5

# Character groups whose frequency ratios in a text are used as signals.
CHARACTER_GROUPS = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "pauses": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+=@^_~",
    "markup": "|\t<>[]{}\\/`",
    "line_breaks": "\n",
}
WORD_RATIO_SIGNALS = ("short_words", "doubled_words", "top_word", "repeated_trigrams")
SIGNALS = (*CHARACTER_GROUPS, *WORD_RATIO_SIGNALS, "word_length", "text_length")

# Additive smoothing: pseudocounts of plain bytes and words prevent extreme ratios for very short texts.
_PLAIN_BYTES, _PLAIN_WORDS = 48, 8

_BYTE_TO_GROUP = bytes(
    next(
        (
            i
            for i, group in enumerate(CHARACTER_GROUPS.values(), 1)
            if chr(byte) in group
        ),
        0,
    )
    for byte in range(256)
)
_KEY_BITS = 40


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout set, the third of documents whose labels are reserved for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def get_trusted_doc_ids(labels: DataFrame) -> DataFrame:
    """Return the ids of documents labelled as high quality, excluding the holdout set."""
    return labels.filter((col("quality") == 1) & ~is_held_out()).select("doc_id")


def with_signals(docs: DataFrame) -> DataFrame:
    """Add a ``features`` column with the ``SIGNALS`` of each full text. Null or empty texts get all zeros."""
    return with_text_columns(
        docs,
        lambda texts: {"features": from_matrix(compute_signals(texts))},
        "features array<double>",
    )


def fit_quality(
    docs: DataFrame, trusted: DataFrame, prior: float | None = None
) -> tuple[LinearModel, DataFrame]:
    """Train the classifier on all of ``docs``, using those with a ``doc_id`` in ``trusted`` as positives.

    Returns the model, and ``doc_id, score`` for every row. Null text is scored as empty text. Duplicate rows each
    count, null ids are never trusted, and other columns are ignored. If there are no trusted rows, as with an empty
    table, every score is 0.5.
    """
    trusted_ids = (
        trusted.select("doc_id").distinct().withColumn("is_trusted", lit(True))
    )
    train_df = (
        with_signals(docs.select("doc_id", "text"))
        .drop("text")
        .join(trusted_ids.hint("merge"), "doc_id", "left")
    )
    train_df = materialize(train_df.fillna(False, "is_trusted"))
    model = fit_positive_unlabelled(train_df, prior)
    return model, train_df.select("doc_id", model.score("features").alias("score"))


def drop_low_quality(docs: DataFrame, model: LinearModel) -> DataFrame:
    """Return the rows whose text scores at least ``MIN_QUALITY_SCORE``, with their columns unchanged."""
    features_df = with_signals(docs.select(struct("*").alias("original"), "text"))
    return features_df.filter(model.score("features") >= MIN_QUALITY_SCORE).select(
        "original.*"
    )


def compute_signals(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``SIGNALS`` per text. Ratios are square-root transformed and lengths are log transformed."""
    data, offsets = binary_to_bytes(texts)
    groups = np.frombuffer(data.tobytes().translate(_BYTE_TO_GROUP), np.uint8)
    match_positions = np.flatnonzero(groups != 0)
    n_groups = len(CHARACTER_GROUPS)
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(match_positions, offsets))
    )
    char_counts = np.bincount(
        text_indices * n_groups + groups[match_positions] - 1,
        minlength=len(texts) * n_groups,
    )

    words = Words.of(texts, LOWERCASE_TABLE)
    n_bytes = np.diff(offsets)
    return np.column_stack(
        [
            np.sqrt(
                char_counts.reshape(-1, n_groups) / (n_bytes + _PLAIN_BYTES)[:, None]
            ),
            np.sqrt(
                _count_word_signals(words) / (words.counts + _PLAIN_WORDS)[:, None]
            ),
            np.log(
                (n_bytes + _PLAIN_BYTES)
                / (words.counts + _PLAIN_WORDS)
                * _PLAIN_WORDS
                / _PLAIN_BYTES
            ),
            np.log1p(words.counts),
        ]
    )


def _count_word_signals(words: Words) -> np.ndarray:
    """Return the per-text counts used as numerators for ``WORD_RATIO_SIGNALS``."""
    n_texts = len(words.counts)
    hashes = words.hashes()
    text_indices = np.repeat(np.arange(n_texts), words.counts)
    is_short = np.diff(words.spaces) <= 4
    is_doubled = ~run_start_mask(hashes) & ~run_start_mask(text_indices)

    top_word_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(top_word_repeats, *_count_repeats(text_indices, hashes))
    in_same_text = text_indices[:-2] == text_indices[2:]
    trigrams = mix64(hashes[:-2] + 3 * hashes[1:-1]) + hashes[2:]
    return np.column_stack(
        [
            np.bincount(text_indices[is_short], minlength=n_texts),
            np.bincount(text_indices[is_doubled], minlength=n_texts),
            top_word_repeats,
            np.bincount(
                *_count_repeats(text_indices[2:][in_same_text], trigrams[in_same_text]),
                minlength=n_texts,
            ),
        ]
    )


def _count_repeats(
    text_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct (text, hash) pair, return the text index and the number of occurrences after the first."""
    keys = np.sort(
        (text_indices << _KEY_BITS) | (hashes >> (64 - _KEY_BITS)).view(np.int64)
    )
    run_starts = np.flatnonzero(run_start_mask(keys))
    return keys[run_starts] >> _KEY_BITS, np.diff(run_starts, append=len(keys)) - 1
