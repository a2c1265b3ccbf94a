"""Exact top-k search by integer inner product, using the no-random-access (NRA) algorithm.

Candidates are partitioned into shards, each indexed as one sorted list per dimension. The lists are scanned
sequentially: descending for a query's positive weights, ascending for its negative ones. Any unread value lies between
the two scan positions, which gives every row a lower and an upper bound on its score. A query terminates early once no
row outside a shortlist can reach its k-th best lower bound, and exact scores are computed only for that shortlist
(Fagin et al., "Optimal Aggregation Algorithms for Middleware", 2001).

Each (shard, query block) pair is searched in a task of bounded size, and Spark merges the per-shard results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from gapscope.execution import materialize
from gapscope.llm.batches import expand_runs
from gapscope.operators.ranking import top_n_per_group

SHARD_ROWS = 8192
QUERIES_PER_BLOCK = 4096

# Inner products fit in 64 bits for vectors whose squared norm is below this limit.
_MAX_SQUARED_NORM = float(2**62)

# Fraction of each list that is still unread at each bounds check.
_UNREAD_FRACTIONS = (1 / 2, 1 / 4, 1 / 8, 1 / 16, 1 / 32, 0)
_SHORT_LIST_FACTOR = 4
_QUERY_BATCH_SIZE = 64
_SCORE_BATCH_SIZE = 4096
_HITS_SCHEMA = (
    "query bigint, query_id bigint, vec_id bigint, score bigint, is_own boolean"
)


def quantise(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Quantise ``vec_id, embedding`` to ``vec_id, vector``, mapping each component x to ``floor(scale * x)``.

    Vectors are dropped if they are null, contain a null or non-finite component, or have a norm large enough for their
    scores to overflow 64 bits.
    """
    scaled = f"transform(embedding, x -> {scale}D * cast(x AS double))"
    valid_df = embeddings.filter(
        f"aggregate({scaled}, 0D, (total, x) -> total + x * x) < {_MAX_SQUARED_NORM}D"
    )
    return valid_df.selectExpr(
        "vec_id", f"transform({scaled}, x -> floor(x)) AS vector"
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    skip_own: bool = True,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for up to ``k`` highest-scoring corpus rows per query.

    Both inputs come from :func:`quantise`; other columns are ignored. Ties are broken by ascending id. ``skip_own``
    excludes one self-match per query: a row with the same id and vector. Duplicate ids and rows are preserved, so each
    duplicate query gets a ranking and each duplicate candidate a rank. Shorter vectors are zero-padded, and rows with
    null ids are dropped. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    corpus, n_shards = _partition_vectors(corpus, "shard", shard_rows)
    queries, n_blocks = _partition_vectors(queries, "block", block_queries)
    corpus = corpus.withColumn("block", expr(f"explode(sequence(0L, {n_blocks - 1}L))"))
    queries = queries.withColumn(
        "shard", expr(f"explode(sequence(0L, {n_shards - 1}L))")
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        width = max(
            pc.max(pc.list_value_length(table["vector"])).as_py() or 0
            for table in (shard, block)
        )
        vectors = _to_padded_matrix(shard, width)
        weights = _to_padded_matrix(block, width)
        query_idx, row_idx, scores = SortedLists(vectors).best(weights, k + skip_own)
        query_ids = block["id"].to_numpy()[query_idx]
        vec_ids = shard["id"].to_numpy()[row_idx]
        is_self_match = (query_ids == vec_ids) & skip_own
        is_self_match[is_self_match] = (
            weights[query_idx[is_self_match]] == vectors[row_idx[is_self_match]]
        ).all(axis=1)
        hits = {
            "query_id": query_ids,
            "vec_id": vec_ids,
            "score": scores,
            "is_own": is_self_match,
        }
        return pa.table({"query": block["row"].take(query_idx), **hits})

    # Each (shard, block) pair is small but compute-heavy, so AQE must not coalesce these partitions by size.
    n_tasks = min(
        2 * n_shards * n_blocks,
        100 * corpus.sparkSession.sparkContext.defaultParallelism,
    )
    shards, blocks = (
        df.repartition(n_tasks, "shard", "block").groupBy("shard", "block")
        for df in (corpus, queries)
    )
    hits = shards.cogroup(blocks).applyInArrow(search_shard, _HITS_SCHEMA)
    ranked_df = top_n_per_group(
        hits, ["query"], [desc("score"), asc("vec_id")], k + skip_own, "rank"
    )
    return (
        _drop_self_matches(ranked_df)
        .filter(col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


class SortedLists:
    """A shard indexed as one sorted list per dimension: ascending ``values`` and their row indices in ``rows``."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.rows = np.argsort(vectors, axis=0)
        self.values = np.take_along_axis(vectors, self.rows, axis=0).astype(np.float32)

    def best(self, weights: np.ndarray, k: int) -> np.ndarray:
        """Return the query index, row index and score of each query's top ``k`` rows. Ties go to the earlier row."""
        k = min(k, len(self.vectors))
        results = [np.zeros((3, 0), np.int64)]
        pending = np.arange(len(weights) if k else 0)
        reader = self.read()
        while len(pending):
            (centres, radii), unresolved = next(reader), []
            # Once every value has been read, excess candidates are ties that further scanning cannot break.
            max_candidates = (
                _SHORT_LIST_FACTOR * k if radii.any() else len(self.vectors)
            )
            for batch in _iter_batches(pending, _QUERY_BATCH_SIZE):
                candidate_mask = self._contenders(weights[batch], centres, radii, k)
                can_stop = np.count_nonzero(candidate_mask, axis=1) <= max_candidates
                query_idx, row_idx = np.nonzero(candidate_mask[can_stop])
                results.append(
                    self._resolve(weights, batch[can_stop][query_idx], row_idx, k)
                )
                unresolved.append(batch[~can_stop])
            pending = np.concatenate(unresolved)
        return np.hstack(results)

    def read(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Scan all lists incrementally from both ends, yielding each component's bounds as a centre and a radius."""
        n_rows, width = self.values.shape
        known_values = np.zeros_like(self.values)
        is_read = np.zeros(self.values.shape, bool)
        depth = 0
        for unread_fraction in _UNREAD_FRACTIONS:
            prev_depth = depth
            depth = math.ceil(n_rows * (1 - unread_fraction) / 2)
            for entries in (
                slice(prev_depth, depth),
                slice(n_rows - depth, n_rows - prev_depth),
            ):
                known_values[self.rows[entries], np.arange(width)] = self.values[
                    entries
                ]
                is_read[self.rows[entries], np.arange(width)] = True
            low, high = self.values.take(
                [depth, n_rows - 1 - depth], axis=0, mode="clip"
            )
            yield np.where(is_read, known_values, (low + high) / 2), np.where(
                is_read, 0, (high - low) / 2
            )

    def _contenders(
        self, weights: np.ndarray, centres: np.ndarray, radii: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a per-query mask of the rows whose upper bound reaches the k-th best lower bound."""
        weights = weights.astype(np.float32)
        estimates = weights @ centres.T
        margins = np.abs(weights) @ radii.T
        max_abs_scores = np.abs(weights) @ np.abs(self.values[[0, -1]]).max(axis=0)
        rounding_tolerance = (
            4 * (weights.shape[1] + 4) * np.finfo(np.float32).eps * max_abs_scores
        )
        lower_bounds = estimates - margins
        lower_bounds.partition(-k, axis=1)
        estimates += margins
        return estimates >= (lower_bounds[:, -k] - rounding_tolerance)[:, None]

    def _resolve(
        self, weights: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray, k: int
    ) -> np.ndarray:
        scores = np.empty(len(query_idx), np.int64)
        for batch in _iter_batches(np.arange(len(query_idx)), _SCORE_BATCH_SIZE):
            scores[batch] = np.einsum(
                "ij,ij->i", weights[query_idx[batch]], self.vectors[row_idx[batch]]
            )
        ranked = np.stack([query_idx, row_idx, scores])[
            :, np.lexsort((row_idx, -scores, query_idx))
        ]
        return ranked[
            :, np.arange(len(query_idx)) - np.searchsorted(ranked[0], ranked[0]) < k
        ]


def _drop_self_matches(ranked_df: DataFrame) -> DataFrame:
    """Drop the first self-match from each query's ranking and decrement the ranks after it."""
    self_match_rank = F.min(when(col("is_own"), col("rank"))).over(
        Window.partitionBy("query")
    )
    filtered_df = ranked_df.withColumn("own_rank", self_match_rank).filter(
        "rank IS DISTINCT FROM own_rank"
    )
    return filtered_df.withColumn("rank", expr("if(rank > own_rank, rank - 1, rank)"))


def _iter_batches(indices: np.ndarray, batch_size: int) -> Iterator[np.ndarray]:
    return (
        indices[start : start + batch_size]
        for start in range(0, len(indices), batch_size)
    )


def _partition_vectors(
    vectors: DataFrame, group_col: str, group_size: int
) -> tuple[DataFrame, int]:
    """Add a unique ``row`` key and hash it into groups of about ``group_size`` rows, numbered in ``group_col``."""
    vectors = vectors.selectExpr(
        "cast(vec_id AS bigint) AS id", "cast(vector AS array<bigint>) AS vector"
    )
    vectors = materialize(
        vectors.filter("id IS NOT NULL").withColumn(
            "row", monotonically_increasing_id()
        )
    )
    n_groups = max(1, math.ceil(vectors.count() / group_size))
    return vectors.withColumn(group_col, pmod(xxhash64("row"), lit(n_groups))), n_groups


def _to_padded_matrix(table: pa.Table, width: int) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    matrix = np.zeros((len(table), width), np.int64)
    matrix[expand_runs(pc.list_value_length(vectors).to_numpy())] = (
        vectors.flatten().to_numpy()
    )
    return matrix
