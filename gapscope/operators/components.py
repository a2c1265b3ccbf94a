"""Connected components of an edge table."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by

from gapscope.execution import materialize, materialize_iteration
from gapscope.functions.randomness import keyed_hash
from gapscope.operators.joins import join_lookup

# Maximum number of edges that the final step may process in a single task.
MAX_SINGLE_TASK_EDGES = 4_000_000


def connected_components(
    edges: DataFrame, max_single_task_edges: int = MAX_SINGLE_TASK_EDGES
) -> DataFrame:
    """Return ``point_id, component`` for bigint edges ``a, b``, labelling each component by its minimum vertex ID.

    Each iteration contracts every vertex into its neighbour with the lowest random priority, which shrinks the
    graph by a constant factor, even for long chains (Lacki et al., "Connected Components at Scale via Local
    Contractions", 2018). Iteration stops once the remaining graph fits in a single task.
    """
    edges = materialize(_normalise_edges(edges))
    n_edges, contractions = edges.count(), []
    while n_edges > max_single_task_edges:
        adjacency_df = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (point_id, neighbour)"
        )
        priority = keyed_hash(["neighbour"], "contraction", seed=len(contractions))
        mapping_df, _ = materialize_iteration(
            adjacency_df.groupBy("point_id").agg(
                min_by("neighbour", priority).alias("to")
            )
        )
        contractions.append(mapping_df)
        for endpoint in "ab":
            edges = join_lookup(
                edges,
                mapping_df.toDF(endpoint, f"new_{endpoint}"),
                [endpoint],
                is_stored=True,
            )
        edges, n_edges = materialize_iteration(
            _normalise_edges(edges.selectExpr("new_a AS a", "new_b AS b"))
        )

    labels_df = edges.groupBy().applyInArrow(
        _label_vertices, "point_id bigint, component bigint"
    )
    for mapping_df in reversed(contractions):
        joined_df = join_lookup(
            mapping_df, labels_df.toDF("to", "component"), ["to"], "left"
        )
        labels_df, _ = materialize_iteration(
            joined_df.selectExpr("point_id", "coalesce(component, `to`) AS component")
        )
    return materialize(_relabel_by_min_id(labels_df) if contractions else labels_df)


def merge_local_components(
    labels: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Run union-find over edges ``a, b`` within one task. ``labels`` identifies each set by its minimum index."""
    labels = labels.copy()
    while True:
        a, b = labels[a], labels[b]
        is_cross_component = a != b
        if not is_cross_component.any():
            return labels
        a = a[is_cross_component]
        b = b[is_cross_component]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed_labels := labels[labels], labels):
            labels = compressed_labels


def _normalise_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _relabel_by_min_id(labels_df: DataFrame) -> DataFrame:
    min_ids_df = labels_df.groupBy("component").agg(F.min("point_id").alias("least"))
    return join_lookup(labels_df, min_ids_df, ["component"]).selectExpr(
        "point_id", "least AS component"
    )


def _label_vertices(edges: pa.Table) -> pa.Table:
    ids, endpoints = np.unique(
        np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
        return_inverse=True,
    )
    return pa.table(
        {
            "point_id": ids,
            "component": ids[
                merge_local_components(np.arange(len(ids)), *np.split(endpoints, 2))
            ],
        }
    )
