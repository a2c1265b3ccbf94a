"""Test span deduplication by graph compaction against a brute-force sliding-window reference."""

import random

import pytest

from gapscope.llm.repeated_spans import remove_repeated_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    sort_rows,
    generate_words,
    collect_sorted_rows,
    with_conflicting_columns,
)

COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def words_of(text):
    return [word.decode() for word in (text or "").encode().split()]


def brute_force_span_dedup(ids, texts, width):
    def sliding_windows(words):
        return [
            tuple(words[pos : pos + width]) for pos in range(len(words) - width + 1)
        ]

    first_doc_by_window, rows = {}, []
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in zip(ids, texts) if doc_id is not None
    ):
        for window in sliding_windows(words_of(text)):
            first_doc_by_window.setdefault(window, doc_id)
    for doc_id, words in zip(ids, map(words_of, texts)):
        starts = [
            pos
            for pos, window in enumerate(sliding_windows(words))
            if doc_id is not None and first_doc_by_window[window] < doc_id
        ]
        removed = {pos + offset for pos in starts for offset in range(width)}
        rows.append(
            (
                doc_id,
                len(words),
                len(removed),
                " ".join(w for pos, w in enumerate(words) if pos not in removed),
            )
        )
    return sort_rows(rows)


def test_removes_long_repeated_spans_from_all_but_first_document(spark):
    passage = generate_words(1, 120)
    other_passage = generate_words(2, 70)
    texts = [
        generate_words(3, 30) + passage[40:] + generate_words(4, 5),
        passage + other_passage,
        passage + other_passage,
        generate_words(5, 10) + passage[:49] + generate_words(6, 10),
        passage[:50],
        [word.upper() for word in passage],
        apply_random_edits(passage + other_passage, 1, 3),
        generate_words(7, 60) * 3,
        ["ha"] * 80,
        ["ha"] * 300,
        generate_words(8, 40_000) + other_passage,
        generate_words(8, 20_000),
    ]
    texts = [" ".join(words) for words in texts] + [
        "\n\t".join(other_passage),
        *EDGE_CASE_TEXTS,
    ]
    result = remove_repeated_spans(
        documents(spark, texts), block_bytes=100_000
    ).collect()
    assert sort_rows(tuple(row[:4]) for row in result) == brute_force_span_dedup(
        range(len(texts)), texts, 50
    )
    for row in result:
        for start, end, source_id, source_start in row.repeats:
            assert source_id < row.doc_id
            assert (
                words_of(texts[row.doc_id])[start:end]
                == words_of(texts[source_id])[source_start:][: end - start]
            )


@pytest.mark.parametrize("width, n_distinct", [(2, 30), (6, 3)])
def test_highly_branched_graphs_with_duplicate_rows_null_ids_and_extra_columns(
    spark, as_if_large, width, n_distinct
):
    rng = random.Random(width)
    texts = [
        " ".join(generate_words(seed % 70, 1 + seed % 70, n_distinct))
        for seed in range(90)
    ]
    ids = [rng.choice([None, *range(-5, 60)]) for _ in texts]
    texts, ids = texts + texts[:20], ids + ids[:20]
    docs = with_conflicting_columns(documents(spark, texts, ids))
    assert collect_sorted_rows(
        remove_repeated_spans(docs, width, block_bytes=3000), *COLUMNS
    ) == brute_force_span_dedup(ids, texts, width)


@pytest.mark.parametrize("texts", [[], [None, "too short"]])
def test_empty_table_and_texts_shorter_than_window(spark, texts):
    result = remove_repeated_spans(documents(spark, texts))
    assert collect_sorted_rows(result, *COLUMNS) == brute_force_span_dedup(
        range(len(texts)), texts, 50
    )
