"""Nearest neighbours, neighbour counts and an estimate of the number of close pairs."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod

from gapscope.execution import materialize, create_small_dataframe, choose_task_count
from gapscope.functions.arrays import to_matrix
from gapscope.functions.distances import (
    find_nearest_targets,
    iter_distance_chunks,
    iter_neighbour_chunks,
)
from gapscope.functions.randomness import DEFAULT_SEED, keyed_hash
from gapscope.operators.joins import join_lookup
from gapscope.operators.points import PointSet
from gapscope.operators.spatial import CELL_POINTS, Block, CellIndex, Found, cheaper

BUCKET_ROWS = 2048


def compute_neighbourhoods(
    points: PointSet, radius: float = 1.5, cell_points: int = CELL_POINTS
) -> DataFrame:
    """Find each row's nearest neighbour at any distance and count its neighbours within ``radius``.

    Adds ``nearest_<key>`` for each key column, ``nearest_distance`` and ``n_neighbours``. A row is not its
    own neighbour. Ties are broken by the smallest key.
    """

    def compute_search_radii(block: Block) -> np.ndarray:
        _, local_sq_distances = find_nearest_targets(
            block.vectors, block.vectors, np.arange(len(block.ids))
        )
        return np.maximum(radius, np.sqrt(local_sq_distances))

    def search_block(queries: Block, targets: Block) -> dict[str, np.ndarray]:
        nearest, sq_distances = find_nearest_targets(
            queries.vectors, targets.vectors, targets.positions_of(queries.ids)
        )
        chunks = iter_neighbour_chunks(queries.vectors, targets.vectors, radius)
        return {
            "point_id": queries.ids,
            "distance": np.sqrt(sq_distances),
            "other_id": targets.ids[nearest],
            "n_close": np.concatenate(
                [is_neighbour @ targets.weights for _, is_neighbour in chunks]
            ),
        }

    def merge_results(left: Found, right: Found) -> Found:
        return {
            **cheaper("distance", "other_id", left, right),
            "n_close": left["n_close"] + right["n_close"],
        }

    index = CellIndex.fit(points.points, points.n_points, cell_points)
    blocks = index.pack(points.points)
    schema = "point_id bigint, distance double, other_id bigint, n_close bigint"
    per_point = (
        index.search(
            blocks,
            blocks,
            compute_search_radii,
            search_block,
            schema,
            merge=merge_results,
        )
        .groupBy("point_id")
        .agg(
            expr(
                "min(struct(distance, other_id)) FILTER (WHERE other_id != point_id) AS nearest"
            ),
            expr("sum(n_close) - 1 AS n_neighbours"),
        )
    )
    per_row = materialize(points.attach(per_point))
    duplicates = (
        per_row.filter("row_id != point_id")
        .groupBy("point_id")
        .agg(F.min("row_id").alias("first_copy"))
    )
    neighbours = join_lookup(per_row, duplicates, ["point_id"], "left").selectExpr(
        *points.rows.columns,
        "IF(row_id = point_id, coalesce(first_copy, nearest.other_id), point_id) AS nearest_id",
        "IF(first_copy IS NULL, nearest.distance, 0D) AS nearest_distance",
        "n_neighbours",
    )
    return points.with_keys_of(neighbours, "nearest_id", "nearest_")


def estimate_close_pairs(
    df: DataFrame,
    keys: Sequence[str],
    radii: Sequence[float],
    bucket_rows: int = BUCKET_ROWS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate how many unordered pairs of rows lie within each radius: ``radius, n_points, n_pairs``.

    Rows are randomly hashed into ``b`` buckets of bounded size, and close pairs are counted per bucket.
    Any pair shares a bucket with probability ``1 / b``, so ``b`` times the count is unbiased. Its standard
    error is below ``sqrt(b * n_pairs)`` for any input, and the cost is linear in the row count.
    """

    def count_pairs(bucket: pa.Table) -> pa.Table:
        vectors = to_matrix(bucket["features"])
        chunks = iter_distance_chunks(vectors, vectors)
        counts = sum(
            np.array([np.count_nonzero(distances <= radius) for radius in radii])
            for _, distances in chunks
        )
        return pa.table(
            {"radius": np.array(radii, float), "n_pairs": (counts - len(vectors)) // 2}
        )

    spark, n_rows = df.sparkSession, df.count()
    n_buckets = max(1, math.ceil(n_rows / bucket_rows))
    bucketed_df = df.select(
        "features",
        pmod(keyed_hash(keys, "close pairs", seed), lit(n_buckets)).alias("bucket"),
    )
    buckets = bucketed_df.repartition(
        choose_task_count(spark, n_buckets, 1, 512), "bucket"
    ).groupBy("bucket")
    pair_counts = buckets.applyInArrow(count_pairs, "radius double, n_pairs bigint")
    zero_counts = create_small_dataframe(
        spark, [(float(radius), 0) for radius in radii], pair_counts.schema
    )
    return (
        pair_counts.union(zero_counts)
        .groupBy("radius")
        .agg(
            expr(f"{n_rows}L AS n_points"),
            expr(f"sum(n_pairs) * {n_buckets} AS n_pairs"),
        )
    )
