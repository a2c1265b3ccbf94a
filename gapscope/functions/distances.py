"""Pairwise distances between two bounded blocks of vectors, for executor-side code.

A single matrix product gives all squared distances in a chunk, up to rounding error. Where that error could
affect a result (at a radius boundary, near zero, or among the nearest candidates), the few affected entries are
recomputed from coordinate differences, so results do not depend on how rows are partitioned into blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Entries per chunk: small enough to fit in a CPU core's cache.
_CHUNK_ENTRIES = 1 << 16
_RELATIVE_ERROR_BOUND = 1e-13

# Squared norms in this range neither overflow nor underflow in float32.
_FLOAT32_SAFE_RANGE = 1e-30, 1e30


def paired_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return row-wise squared distances. Swapping the arguments gives a bitwise identical result."""
    return sum(np.square(left - right).T)


def _iter_approx_distance_chunks(
    queries: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each slice of query rows, its approximate squared distances to all targets, and its squared norms.

    The rounding error of an entry is below ``_RELATIVE_ERROR_BOUND * (norm + entry)``.
    """
    origin = np.median(targets[:: max(1, len(targets) // 32)], axis=0)
    queries = queries - origin
    targets = targets - origin
    norms = np.square(queries).sum(axis=1)
    left = np.column_stack([queries, norms, np.ones(len(queries))])
    right = np.vstack(
        [-2 * targets.T, np.ones(len(targets)), np.square(targets).sum(axis=1)]
    )
    chunk_size = max(8, _CHUNK_ENTRIES // len(targets))
    for start in range(0, len(queries), chunk_size):
        rows = slice(start, start + chunk_size)
        yield rows, left[rows] @ right, norms[rows]


def nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of true entries in row-major order; much faster than ``nonzero`` on a matrix."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def iter_distance_chunks(
    queries: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each slice of query rows with its Euclidean distances to all targets; identical vectors give exactly 0."""
    for rows, sq_distances, norms in _iter_approx_distance_chunks(queries, targets):
        i, j = nonzero_indices(sq_distances <= 1e-6 * norms.max())
        if len(i):
            sq_distances[i, j] = paired_squared_distances(queries[rows][i], targets[j])
        yield rows, np.sqrt(sq_distances, out=sq_distances)


def may_have_neighbour(
    queries: np.ndarray, targets: np.ndarray, squared_radii: np.ndarray
) -> np.ndarray:
    """Return a mask of queries with a target within their radius, allowing false positives near the boundary.

    Uses float32 and reduces each distance by more than its rounding error, so there are no false negatives.
    """
    n_dims = targets.shape[1]
    origin = targets.mean(axis=0)
    queries, targets = queries - origin, targets - origin
    norms, target_norms = (
        np.einsum("ij,ij->i", block, block) for block in (queries, targets)
    )
    if not np.maximum(norms.max(), target_norms.max()) < _FLOAT32_SAFE_RANGE[1]:
        return np.ones(len(queries), bool)
    shrink_factor = 1 - 4 * (n_dims + 4) * float(np.finfo(np.float32).eps)
    left = np.column_stack([-2 * targets, shrink_factor * target_norms]).astype(
        np.float32
    )
    right = np.ones((len(queries), n_dims + 1), np.float32)
    minima = np.empty(len(queries), np.float32)
    right[:, :n_dims] = queries
    chunk_size = max(8, 2 * _CHUNK_ENTRIES // len(targets))
    for start in range(0, len(queries), chunk_size):
        np.min(
            left @ right[start : start + chunk_size].T,
            axis=0,
            out=minima[start : start + chunk_size],
        )
    return minima + shrink_factor * norms <= squared_radii + _FLOAT32_SAFE_RANGE[0]


def iter_neighbour_chunks(
    queries: np.ndarray, targets: np.ndarray, radius: float
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each slice of query rows with a mask of the targets within ``radius`` (inclusive)."""
    for rows, sq_distances, norms in _iter_approx_distance_chunks(queries, targets):
        tolerance = _RELATIVE_ERROR_BOUND * (norms.max() + radius**2)
        in_radius = sq_distances <= radius**2 + tolerance
        in_inner_radius = sq_distances < radius**2 - tolerance
        if np.count_nonzero(in_radius) != np.count_nonzero(in_inner_radius):
            i, j = nonzero_indices(in_radius & ~in_inner_radius)
            in_radius[i, j] = (
                np.sqrt(paired_squared_distances(queries[rows][i], targets[j]))
                <= radius
            )
        yield rows, in_radius


def find_nearest_targets(
    queries: np.ndarray,
    targets: np.ndarray,
    self_indices: np.ndarray | None = None,
    weights: tuple[np.ndarray, np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and cost of each query's lowest-cost target, breaking ties by lowest index.

    The cost is the squared distance, or Ward's merge cost if query and target ``weights`` are given. It is infinite
    if no target is eligible. ``self_indices`` excludes self-matches: each query's own index in ``targets``, or -1.
    """
    candidates = []
    for rows, costs, norms in _iter_approx_distance_chunks(queries, targets):
        if weights:
            costs /= np.add.outer(1 / weights[0][rows], 1 / weights[1])
            norms = norms * weights[0][rows]
        if self_indices is not None:
            self_match_rows = np.flatnonzero(self_indices[rows] >= 0)
            costs[self_match_rows, self_indices[rows][self_match_rows]] = np.inf
        min_costs = costs.min(axis=1)
        i, j = nonzero_indices(
            costs
            <= (min_costs + 2 * _RELATIVE_ERROR_BOUND * (norms + np.abs(min_costs)))[
                :, None
            ]
        )
        candidates.append((i + rows.start, j))
    i, j = (np.concatenate(index_chunks) for index_chunks in zip(*candidates))
    exact_costs = paired_squared_distances(queries[i], targets[j])
    if weights:
        query_weights = weights[0][i].astype(float)
        target_weights = weights[1][j].astype(float)
        exact_costs *= query_weights * target_weights / (query_weights + target_weights)
    if self_indices is not None:
        exact_costs[self_indices[i] == j] = np.inf
    order = np.lexsort((j, exact_costs, i))
    best_indices = order[np.searchsorted(i[order], np.arange(len(queries)))]
    return j[best_indices], exact_costs[best_indices]
