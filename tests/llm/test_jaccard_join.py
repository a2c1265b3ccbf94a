"""Tests comparing the grouped prefix-filter Jaccard join with a brute-force all-pairs join."""

from fractions import Fraction
from itertools import combinations

from gapscope.llm import jaccard_join
from gapscope.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    sort_rows,
    generate_words,
    collect_sorted_rows,
    with_conflicting_columns,
)


def make_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))
    } - {()}


def brute_force_jaccard_join(texts, threshold=0.75, width=5):
    """Return all pairs that meet the similarity threshold, and the connected component rows."""
    sets = [make_shingles(text, width) for text in texts]
    pairs = combinations(
        [doc_id for doc_id, shingles in enumerate(sets) if shingles], 2
    )
    links = {
        (a, b)
        for a, b in pairs
        if Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])) >= threshold
    }
    component_ids = list(range(len(texts)))
    while unmerged_links := [
        (a, b) for a, b in links if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_links:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return links, sort_rows(zip(range(len(texts)), map(len, sets), component_ids))


def expand_links(join):
    members = {}
    for doc_id, _, representative in join.membership().collect():
        members.setdefault(representative, []).append(doc_id)
    links = collect_sorted_rows(join.links(), "doc_a", "doc_b")
    assert len(links) == len(set(links))
    return {
        tuple(sorted((a, b)))
        for x, y in links
        for a in members[x]
        for b in members[y]
        if a != b
    }


def make_near_duplicate_texts():
    base = generate_words(1, 120)
    chain = generate_words(2, 400)
    template = generate_words(3, 84)
    texts = [apply_random_edits(base, seed, seed % 8) for seed in range(60)]
    texts += [chain[i : i + 100] for i in range(0, 300, 12)]
    texts += [template + generate_words(100 + n, 20, 10**9) for n in range(6)] + [
        template
    ]
    texts += [
        generate_words(4, 84) + generate_words(200 + n, 20, 10**9) for n in range(4)
    ]
    # One pair exactly at the similarity threshold, and one just below it.
    texts += [
        generate_words(5, 104),
        generate_words(5, 79),
        generate_words(6, 104),
        generate_words(6, 78),
    ]
    texts += [
        generate_words(7, 30_000),
        apply_random_edits(generate_words(7, 30_000), 0, 50),
    ]
    return [" ".join(words) for words in texts] + [
        "Two words",
        "two\tWORDS ",
        "two words more",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]


def test_near_duplicate_clusters_match_brute_force(spark):
    texts = make_near_duplicate_texts()
    expected_links, expected_components = brute_force_jaccard_join(texts)
    join = JaccardJoin.of(documents(spark, texts), block_bytes=40_000)
    assert collect_sorted_rows(join.components()) == expected_components
    assert expand_links(join) == expected_links


def test_finds_non_leader_links_with_small_tiles(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_ROWS", 2)
    texts = [
        " ".join(generate_words(seed, 4 + seed % 9, n_distinct=24))
        for seed in range(250)
    ]
    expected_links, expected_components = brute_force_jaccard_join(
        texts, Fraction(3, 5), width=1
    )
    join = JaccardJoin.of(documents(spark, texts), threshold=0.6, shingle_words=1)
    assert collect_sorted_rows(join.components()) == expected_components
    assert expand_links(join) == expected_links


def test_comparison_count_is_linear_in_cluster_size(spark, monkeypatch):
    base = generate_words(1, 200)
    pair_counts = []
    original_overlaps = JaccardJoin._overlaps
    texts = [" ".join(apply_random_edits(base, seed, seed % 4)) for seed in range(600)]

    def spy_overlaps(join, pairs):
        pair_counts.append(pairs.count())
        return original_overlaps(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_overlaps", spy_overlaps)
    assert set(
        collect_sorted_rows(
            JaccardJoin.of(documents(spark, texts)).components(), "component_id"
        )
    ) == {(0,)}
    assert sum(pair_counts) < 3 * len(texts)


def test_pairs_with_skewed_join_key_are_spread_across_partitions(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "TILE_ROWS", 10)
    pairs = spark.range(1, 1001).selectExpr("id AS a", "0L AS b")
    joined = jaccard_join._join_pair_details(
        pairs, spark.range(2000).selectExpr("id", "id + 7 AS size"), "id"
    )
    partitions = joined.select("a", "size_a", "size_b").rdd.glom().collect()
    assert sorted(tuple(row) for rows in partitions for row in rows) == [
        (a, a + 7, 7) for a in range(1, 1001)
    ]
    assert max(map(len, partitions)) < 500


def test_handles_empty_input(spark):
    assert JaccardJoin.of(documents(spark, [])).components().count() == 0


def test_drop_near_duplicates_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (None, "a b"),
        (3, "a b"),
        (3, "other"),
        (4, None),
        (5, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    )
    deduplicated_docs = drop_near_duplicates(docs)
    assert deduplicated_docs.columns == docs.columns
    assert collect_sorted_rows(deduplicated_docs) == collect_sorted_rows(
        docs.filter("doc_id IS DISTINCT FROM 2")
    )
