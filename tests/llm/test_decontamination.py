"""Tests comparing Wu-Manber search and benchmark decontamination with brute-force results."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gapscope.execution import create_small_dataframe
from gapscope.llm import wu_manber
from gapscope.llm.batches import lengths_to_offsets
from gapscope.llm.decontamination import drop_contaminated, find_contamination
from gapscope.llm.wu_manber import PatternSet
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_words,
    collect_sorted_rows,
    with_conflicting_columns,
)


def benchmark(spark, items):
    return create_small_dataframe(spark, items, "item_id bigint, text string")


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(text, items, width=10):
    words = tokenize(text)
    hits = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        size = min(width, len(item))
        ngrams = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} - {()}
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in ngrams:
                hits.update(range(i, i + size))
                matched_ids.add(item_id)
    spans = zip(
        sorted(i for i in hits if i - 1 not in hits),
        sorted(i + 1 for i in hits if i + 1 not in hits),
    )
    return (
        len(words),
        len(hits),
        list(spans),
        sorted(map(str, matched_ids - {None})),
        bool(hits),
    )


def collect_findings(df):
    rows = df.select(
        "doc_id", "n_words", "n_hit", "spans", "item_ids", "contaminated"
    ).collect()
    return sort_rows((*row[:3], list(map(tuple, row.spans)), *row[4:]) for row in rows)


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(st.text("ab", min_size=1, max_size=40), max_size=8),
    st.text("ab", max_size=60),
    st.integers(1, 12),
)
def test_search_finds_every_occurrence(patterns, filler, n_repeats):
    text = (filler + filler.join(patterns)) * n_repeats
    lengths = np.array(list(map(len, patterns)), int)
    matcher = PatternSet(
        np.frombuffer("".join(patterns).encode(), np.uint8),
        lengths_to_offsets(lengths)[:-1],
        lengths,
    )
    expected = [
        (i, n)
        for i in range(len(text))
        for n, pattern in enumerate(patterns)
        if text.startswith(pattern, i)
    ]
    assert (
        sorted(zip(*matcher.find(np.frombuffer(text.encode(), np.uint8)))) == expected
    )


def test_search_prunes_candidates_with_shared_prefix(monkeypatch):
    prefix = "which of the following statements is true of "
    patterns = [f"{prefix}{number}?" for number in range(5000)] + [
        "the shortest of all patterns"
    ]
    lengths = np.array(list(map(len, patterns)))
    matcher = PatternSet(
        np.frombuffer("".join(patterns).encode(), np.uint8),
        lengths_to_offsets(lengths)[:-1],
        lengths,
    )
    comparisons = []
    spans_equal = wu_manber.spans_equal
    monkeypatch.setattr(
        wu_manber,
        "spans_equal",
        lambda *args: comparisons.extend(args[-1]) or spans_equal(*args),
    )
    starts, pattern_ids = matcher.find(
        np.frombuffer(f"{prefix}4321? {prefix}nothing? {prefix}7".encode(), np.uint8)
    )
    assert (starts.tolist(), pattern_ids.tolist(), len(comparisons)) == ([0], [4321], 1)


@pytest.mark.parametrize("portion_bytes", [1 << 20, 900])
def test_findings_match_brute_force_for_single_and_multiple_scans(spark, portion_bytes):
    first = generate_words(1, 30)
    second = generate_words(2, 25)
    items = [
        (9, " ".join(first)),
        (10, " ".join(first[5:20] + second)),
        (10, "Straße, 42!"),
        (11, "a"),
        (12, "?!"),
    ]
    items += [
        (13, None),
        (None, "without an id"),
        (9, " ".join(first)),
        (14, "ha " * 12),
    ]
    texts = EDGE_CASE_TEXTS + [
        " ".join(generate_words(3, 40) + first[:10] + generate_words(4, 9)),
        ", ".join(first[:9]),
        "-".join(first[3:]).upper() + "\n" + " ".join(second),
        " ".join(first[:5]),
        " ".join(first[5:10]),
        "STRAßE 42 a without an id, without an idea",
        "ha " * 40,
        " ".join(generate_words(5, 60_000) + second[-10:]),
    ]
    docs = documents(spark, texts, n_partitions=1)
    result = find_contamination(
        docs, benchmark(spark, items), portion_bytes=portion_bytes
    )
    assert collect_findings(result) == sort_rows(
        (n, *brute_force_contamination(text, items)) for n, text in enumerate(texts)
    )


def test_ngrams_do_not_cross_document_boundaries(spark):
    docs = create_small_dataframe(
        spark, [(0, "one two"), (1, "three four")], "doc_id bigint, text string"
    )
    assert collect_sorted_rows(
        find_contamination(docs, benchmark(spark, [(1, "two three")])), "n_hit"
    ) == [(0,), (0,)]


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, "an item")])
        ).count()
        == 0
    )
    assert collect_findings(
        find_contamination(documents(spark, ["a b"]), benchmark(spark, []))
    ) == [(0, 2, 0, [], [], False)]


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, ["clean", "clean", "an item", None], ids=[1, 1, 1, None])
    )
    clean_docs = drop_contaminated(
        docs, with_conflicting_columns(benchmark(spark, [(1, "An item.")]))
    )
    assert clean_docs.columns == docs.columns
    assert collect_sorted_rows(clean_docs) == collect_sorted_rows(
        docs.filter("text IS NULL OR text = 'clean'")
    )
