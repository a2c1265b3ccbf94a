"""Test no-random-access (NRA) top-k search against brute-force pairwise scoring."""

import math

import numpy as np
import pytest

from gapscope.execution import create_small_dataframe
from gapscope.llm.top_k import SortedLists, quantise, top_k
from tests.llm.corpus import sort_rows, collect_sorted_rows, with_conflicting_columns


def embeddings(spark, rows):
    return create_small_dataframe(
        spark, rows, "vec_id bigint, embedding array<float>"
    ).repartition(3)


def brute_force_top_k(rows, query_ids, k):
    quantised = [
        (vec_id, [math.floor(64 * float(np.float32(x))) for x in vector])
        for vec_id, vector in rows
    ]
    for i, (query_id, weights) in enumerate(quantised):
        if query_id in query_ids:
            candidates = quantised[:i] + quantised[i + 1 :]
            scored = sorted(
                (-sum(a * b for a, b in zip(weights, vector)), candidate_id)
                for candidate_id, vector in candidates
            )
            yield from (
                (query_id, rank, candidate_id, -score)
                for rank, (score, candidate_id) in enumerate(scored[:k], 1)
            )


@pytest.mark.parametrize("spread", [1, 8, 3e7])
@pytest.mark.parametrize("n_rows", [1, 7, 900])
def test_sorted_lists_return_exact_top_k(spread, n_rows):
    rng = np.random.default_rng(n_rows)
    vectors, weights = (
        rng.normal(0, spread, (n, 12)).astype(np.int64) for n in (n_rows, 150)
    )
    vectors[::3], weights[0] = vectors[0], 0
    query_indices, row_indices, scores = SortedLists(vectors).best(weights, 5)
    expected = np.argsort(-(weights @ vectors.T), axis=1, kind="stable")[:, :5]
    assert np.array_equal(
        row_indices[np.argsort(query_indices, kind="stable")].reshape(150, -1), expected
    )
    assert np.array_equal(
        scores, (weights[query_indices] * vectors[row_indices]).sum(axis=1)
    )


def test_search_terminates_early_when_top_k_is_well_separated(monkeypatch):
    vectors = np.random.default_rng(0).integers(-5, 5, (2000, 8))
    vectors[:3] += 100
    lists, reads = SortedLists(vectors), []
    monkeypatch.setattr(
        lists,
        "read",
        lambda: (reads.append(1) or state for state in SortedLists.read(lists)),
    )
    assert (
        sorted(lists.best(np.ones((1, 8), np.int64), 3)[1]) == [0, 1, 2]
        and len(reads) == 1
    )


def test_merges_shard_and_block_results_into_global_ranking(spark):
    rng = np.random.default_rng(1)
    vectors = {n: rng.normal(0, 0.1, 16).tolist() for n in range(300)}
    vectors |= {n: vectors[0] for n in range(0, 300, 3)} | {
        20: [0.0] * 16,
        40: [0.5, -0.5],
        80: [],
        100: [1e6] * 16,
    }
    invalid_rows = [
        (320, None),
        (340, [1.0, None]),
        (360, [math.nan]),
        (380, [math.inf]),
        (400, [1e30]),
        (None, [9.0]),
    ]
    valid_rows = [*vectors.items(), (5, vectors[5])]
    df = with_conflicting_columns(
        quantise(embeddings(spark, valid_rows + invalid_rows))
    )
    result = top_k(
        df.filter("vec_id % 20 = 0"), df, 20, shard_rows=100, block_queries=6
    )
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_sorted_rows(result) == sort_rows(
        brute_force_top_k(valid_rows, range(0, 300, 20), 20)
    )


def test_each_row_with_duplicate_id_is_both_query_and_candidate(spark):
    rng = np.random.default_rng(2)
    valid_rows = [
        (n if n % 3 else 0, rng.normal(0, 0.3, 4).tolist()) for n in range(90)
    ]
    valid_rows += [valid_rows[20]] * 2 + [(40, [5.0] * 4)] * 9
    df = quantise(embeddings(spark, valid_rows))
    result = top_k(df.filter("vec_id % 20 = 0"), df, 5, shard_rows=25, block_queries=10)
    assert collect_sorted_rows(result) == sort_rows(
        brute_force_top_k(valid_rows, range(0, 90, 20), 5)
    )


def test_fewer_rows_than_k_and_empty_tables(spark):
    df = quantise(embeddings(spark, [(0, [1.0]), (1, [-1.0])]))
    empty_df = quantise(embeddings(spark, []))
    assert collect_sorted_rows(
        top_k(df.filter("vec_id = 0"), df, 20, skip_own=False)
    ) == [(0, 1, 0, 4096), (0, 2, 1, -4096)]
    assert top_k(empty_df, df, 3).count() == top_k(df, empty_df, 3).count() == 0
