"""Test positive-unlabelled (PU) learning and the quality classifier built on it."""

import numpy as np
import pyarrow as pa
import pytest

from gapscope.execution import create_small_dataframe
from gapscope.llm import jobs, pu_learning
from gapscope.llm.quality import (
    SIGNALS,
    drop_low_quality,
    fit_quality,
    compute_signals,
    get_trusted_doc_ids,
)
from gapscope.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    collect_sorted_rows,
    with_conflicting_columns,
)


def test_fit_recovers_class_prior_and_minimises_non_negative_risk(spark):
    rng = np.random.default_rng(0)
    is_positive = np.arange(3000) < 2100
    is_trusted = is_positive & (rng.random(3000) < 0.3)
    features = rng.normal(size=(3000, 3)) + np.outer(~is_positive, [9, -5, 0])
    training_df = create_small_dataframe(
        spark,
        zip(features.tolist(), is_trusted.tolist()),
        "features array<double>, is_trusted boolean",
    )
    model = pu_learning.fit_positive_unlabelled(training_df.repartition(3))
    assert model.prior == pytest.approx(0.7, abs=0.02)
    assert np.mean((features @ model.weights + model.bias > 0) == is_positive) > 0.99

    def compute_risk(weights, bias):
        logits = features @ weights + bias
        trusted_features = features[is_trusted]
        negative_risk = (
            np.logaddexp(0, logits).mean()
            - model.prior * np.logaddexp(0, logits[is_trusted]).mean()
        )
        squared_norm = (
            np.sum((weights * trusted_features.std(axis=0)) ** 2)
            + 0.01 * logits[is_trusted].mean() ** 2
        )
        penalty = (
            pu_learning._regularisation_strength(len(trusted_features))
            * squared_norm
            / 2
        )
        return (
            model.prior * np.logaddexp(0, -logits[is_trusted]).mean()
            + max(0, negative_risk)
            + penalty
        )

    perturbed_risks = [
        compute_risk(
            model.weights + rng.normal(0, 0.03, 3), model.bias + rng.normal(0, 0.1)
        )
        for _ in range(200)
    ]
    assert (
        compute_risk(np.array(model.weights), model.bias) < min(perturbed_risks) + 1e-4
    )


def test_accuracy_on_held_out_documents(spark, medium_dir):
    labels = read_corpus_table(spark, medium_dir, "labels")
    scores = jobs.quality_scores(spark, medium_dir)
    held_out = scores.where("held_out").join(labels, "doc_id").toPandas()
    assert (
        scores.where("score BETWEEN 0 AND 1").count()
        == read_corpus_table(spark, medium_dir, "documents").count()
    )
    assert (held_out.predicted == held_out.quality).mean() > 0.97
    assert (
        get_trusted_doc_ids(labels).join(scores.where("held_out"), "doc_id").isEmpty()
    )


def test_signals_match_hand_computed_values():
    signals = dict(
        zip(SIGNALS, compute_signals(pa.array(["", "Go go GO go!\n42 | go go go"]))[1])
    )
    assert signals["capitals"] ** 2 * (26 + 48) == pytest.approx(3)
    repetition_counts = [
        signals[name] ** 2 * (9 + 8)
        for name in ("doubled_words", "top_word", "repeated_trigrams")
    ]
    assert repetition_counts == pytest.approx([4, 5, 1])
    assert not compute_signals(pa.array([""])).any()


def test_scores_edge_case_rows_and_drops_low_quality_documents(spark):
    high_quality = [
        " ".join(generate_words(seed, 60 + seed)) + "." for seed in range(200)
    ]
    low_quality = [text.upper().replace(" ", "!! ") for text in high_quality[:40]]
    texts = (
        high_quality
        + low_quality
        + EDGE_CASE_TEXTS
        + [high_quality[0], high_quality[0]]
    )
    docs = with_conflicting_columns(
        documents(spark, texts, [*range(len(texts) - 2), 0, None])
    )
    model, scores = fit_quality(
        docs,
        create_small_dataframe(
            spark, [(n,) for n in [*range(0, 200, 2), 0, None]], "doc_id bigint"
        ),
    )
    assert scores.where("score BETWEEN 0 AND 1").count() == len(texts)
    retained_docs = drop_low_quality(docs, model)
    retained_texts = {row.text for row in retained_docs.collect()}
    assert (
        retained_docs.columns == docs.columns
        and retained_texts >= set(high_quality)
        and not retained_texts & set(low_quality)
    )


@pytest.mark.parametrize("texts", [[], ["nothing to learn from", None]])
def test_retains_all_documents_when_none_are_trusted(spark, texts):
    docs = documents(spark, texts)
    model, scores = fit_quality(
        docs, create_small_dataframe(spark, [], "doc_id bigint")
    )
    assert collect_sorted_rows(scores, "score") == [(0.5,)] * len(texts)
    assert drop_low_quality(docs, model).count() == len(texts)
