"""Test semi-Markov inference against brute force, and personal data detection. All personal data here is synthetic."""

import random
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from gapscope.llm import span_features
from gapscope.llm.detectors import SPAN_TYPE
from gapscope.llm.personal_data import (
    find_personal_data,
    fit_tagger,
    mask_personal_data,
)
from gapscope.llm.personal_examples import generate_synthetic_examples
from gapscope.llm.semi_markov import (
    MASKED_SCORE,
    OUTSIDE_LABEL,
    viterbi_decode_sparse,
    viterbi_decode,
    expected_counts,
    compute_pruning_thresholds,
)
from gapscope.llm.span_tagger import SpanTagger
from gapscope.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)

CARD_NUMBER = "4111111111111111"


@pytest.fixture(scope="module")
def corpus(spark, medium_dir):
    return read_corpus_table(spark, medium_dir, "documents")


@pytest.fixture(scope="module")
def tagger(corpus):
    return fit_tagger(corpus)


def enumerate_labellings(n_tokens, max_length, n_labels):
    if not n_tokens:
        yield []
    for length in range(1, min(max_length, n_tokens) + 1):
        for prefix in enumerate_labellings(n_tokens - length, max_length, n_labels):
            yield from (
                [*prefix, (n_tokens - length, n_tokens - 1, label)]
                for label in range(n_labels)
            )


@pytest.mark.parametrize("seed", range(5))
def test_inference_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=(6, 3, 1, 3))
    transitions = rng.normal(size=(3, 3))
    scores[:, 1:, :, OUTSIDE_LABEL] = MASKED_SCORE
    labellings = [
        segments
        for segments in enumerate_labellings(6, 3, 3)
        if segments[-1][2] == OUTSIDE_LABEL
    ]
    segment_counts = np.zeros((len(labellings), *scores.shape))
    transition_counts = np.zeros((len(labellings), 3, 3))
    for i, segments in enumerate(labellings):
        for (_, _, prev_label), (first, last, label) in zip(
            [(0, 0, OUTSIDE_LABEL), *segments], segments
        ):
            segment_counts[i, last, last - first, 0, label] = 1
            transition_counts[i, prev_label, label] += 1
    weights = np.exp(
        np.tensordot(segment_counts, scores, 4)
        + np.tensordot(transition_counts, transitions, 2)
    )
    best_segments = [
        (0, *segment)
        for segment in labellings[weights.argmax()]
        if segment[2] != OUTSIDE_LABEL
    ]
    assert sorted(map(tuple, viterbi_decode(scores, transitions))) == best_segments
    for actual, counts in zip(
        expected_counts(scores, transitions), (segment_counts, transition_counts)
    ):
        np.testing.assert_allclose(
            actual, np.tensordot(weights / weights.sum(), counts, 1), atol=1e-9
        )


@pytest.mark.parametrize("seed", range(5))
def test_sparse_viterbi_with_pruning_matches_dense_viterbi(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(-3, 3, size=(300, 4, 1, 3))
    transitions = rng.normal(size=(3, 3))
    (
        scores[:, 0, :, OUTSIDE_LABEL],
        scores[:, 1:, :, OUTSIDE_LABEL],
        transitions[OUTSIDE_LABEL, OUTSIDE_LABEL],
    ) = (0, MASKED_SCORE, 0)
    unpruned = np.argwhere(
        scores[:-1, :, 0] >= compute_pruning_thresholds(transitions)
    ).tolist()
    segments = sorted(
        (t - n, t, label, scores[t, n, 0, label])
        for t, n, label in unpruned
        if label and n <= t
    )
    best_segments = [
        [0, *segments[i][:3]] for i in viterbi_decode_sparse(segments, transitions)
    ]
    assert best_segments == sorted(viterbi_decode(scores, transitions))


def plain_pattern_spans(text):
    def count_digits(value):
        return len(re.sub("[^0-9]", "", value))

    def passes_luhn_check(value):
        digits = [int(c) for c in re.sub("[^0-9]", "", value)][::-1]
        return (
            sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])
        ) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= count_digits(value) <= 19 and passes_luhn_check(value),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= count_digits(value) <= 15,
        ),
    ]
    return [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def test_pattern_spans_match_reference_regexes_and_are_always_reported(spark, tagger):
    rng = random.Random(1)
    parts = [
        "a",
        "b.c",
        "@",
        "@x.y",
        ".",
        ".",
        "-",
        " ",
        "+",
        "(",
        "1",
        "007",
        "256",
        "1.2",
        "5551234",
    ]
    parts += [CARD_NUMBER, "é", "🙂", "٣"]
    texts = EDGE_CASE_TEXTS[:-1] + [
        "".join(rng.choices(parts, k=20)) for _ in range(1000)
    ]
    for row in find_personal_data(
        with_conflicting_columns(documents(spark, texts)), tagger
    ).collect():
        assert list(map(tuple, row.pattern_spans)) == plain_pattern_spans(
            row.text or ""
        )
        assert set(row.pattern_spans) <= set(row.spans)


def test_tagger_precision_and_recall_on_unseen_examples(corpus, tagger):
    examples = generate_synthetic_examples(corpus, 1000, seed=7).collect()
    expected = {
        (n, *span) for n, example in enumerate(examples) for span in example.spans
    }
    predicted = {
        (n, *span)
        for n, spans in enumerate(tagger.tag(pa.array([e.text for e in examples])))
        for span in spans
    }
    assert len(expected & predicted) > 0.97 * max(len(expected), len(predicted))


def test_detects_names_after_cues_regardless_of_case_and_whitespace(tagger):
    cues = ["ask Dr.\n", "ask Dr.  ", "ask Dr.\t", "ask DR. ", "ask dr ", "Full name: "]
    predicted = tagger.tag(pa.array([f"{cue}Alex Sample about it" for cue in cues]))
    assert predicted == [[("person", len(cue), len(cue) + 11)] for cue in cues]


def test_learns_names_without_cues_from_annotated_texts(spark):
    def make_example(seed):
        context = " ".join(generate_words(seed, 5))
        name = " ".join(generate_words(-seed, 2)).title()
        return f"{context} {name} {context}", [
            ("person", len(context) + 1, len(context) + 1 + len(name))
        ]

    examples = spark.createDataFrame(
        map(make_example, range(1, 200)), f"text string, spans array<{SPAN_TYPE}>"
    )
    text, spans = make_example(1000)
    assert SpanTagger.fit(examples, ["person"]).tag(pa.array([text])) == [spans]


def brute_force_spans(tagger, text):
    candidates = span_features.Candidates.of([text]).numbered(pd.Index(tagger.keys))
    span_offsets = dict(
        zip(
            zip(candidates.last, candidates.further),
            zip(candidates.start, candidates.end),
        )
    )
    best_segments = sorted(
        viterbi_decode(tagger._scores(candidates), tagger.transitions)
    )
    return [
        (tagger.kinds[label - 1], *span_offsets[last, last - first])
        for _, first, last, label in best_segments
    ]


@pytest.mark.parametrize("window", [29, 16_384])
def test_windowed_tagging_matches_dense_decoding_of_full_text(
    corpus, tagger, monkeypatch, window
):
    monkeypatch.setattr(span_features, "_WINDOW_TOKENS", window)
    texts = [
        example.text
        for example in generate_synthetic_examples(corpus, 300, seed=8).collect()
    ]
    texts += [" ".join(texts), *EDGE_CASE_TEXTS[1:]]
    assert tagger.tag(pa.array(texts)) == [
        brute_force_spans(tagger, text) for text in texts
    ]


def test_documents_without_personal_data_have_no_spans(corpus, tagger):
    clean_docs = corpus.where(
        r"NOT text RLIKE '@|[0-9]{16}|[0-9]([.][0-9]+){3}|[+][0-9]'"
    )
    assert find_personal_data(clean_docs, tagger).where("size(spans) > 0").isEmpty()


def test_masking_separates_adjacent_spans_and_avoids_false_positives(spark, tagger):
    expected = {
        f"from 10.20.30.40 {CARD_NUMBER} on": "from [IP] [CARD] on",
        "call +1 (202) 555-0143 10.20.30.40 now": "call [PHONE] [IP] now",
        "🙂 write to jo.doe@example.com.": "🙂 write to [EMAIL].",
        "or to jo [at] example [dot] org today": "or to [EMAIL] today",
        "ask Dr. Alex Sample about it": "ask Dr. [PERSON] about it",
        "lives at 12 Maple Street and has 202-555-0143 too": "lives at [ADDRESS] and has [PHONE] too",
    }
    expected |= {
        text: text
        for text in [
            "under Version 2.0.",
            "order 4111111111111112 costs $19.99",
            *EDGE_CASE_TEXTS,
        ]
    }
    docs = with_conflicting_columns(
        documents(spark, list(expected) * 2, list(range(len(expected))) * 2)
    )
    masked = mask_personal_data(docs, tagger)
    assert masked.columns == docs.columns
    assert [row.text for row in masked.sort("doc_id").collect()] == [
        text for text in expected.values() for _ in "12"
    ]


def test_very_long_texts_are_fully_scanned(spark, tagger):
    texts = [
        prefix + " mail jo@example.com"
        for prefix in ("a" * 1_000_000, "7" * 500_000 + ".1.1.1", "1 2 3 " * 5000)
    ]
    texts.append("202-555-0143, " * 1000)
    rows = find_personal_data(documents(spark, texts), tagger).sort("doc_id").collect()
    assert [tuple(row.pattern_spans[0]) for row in rows[:3]] == [
        ("email", len(t) - 14, len(t)) for t in texts[:3]
    ]
    assert list(map(tuple, rows[3].spans)) == [
        ("phone", 14 * n, 14 * n + 12) for n in range(1000)
    ]


def test_empty_table(spark):
    docs = documents(spark, [])
    assert find_personal_data(docs, fit_tagger(docs, n_examples=64)).count() == 0
