"""Shared input for the clustering operators: ordered rows and their deduplicated, weighted feature vectors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    try_divide,
)

from gapscope.columns import FEATURE_COLUMNS
from gapscope.execution import collect_bounded, materialize
from gapscope.functions.randomness import keyed_hash, keyed_uniform
from gapscope.functions.vectors import map_lookup, unpack_vector
from gapscope.operators.joins import join_lookup
from gapscope.operators.ranking import with_sort_position

# Maximum number of cohorts clustered at once; the driver holds a few parameters for each.
MAX_COHORTS = 64


def with_cohort(df: DataFrame) -> DataFrame:
    """Assign all rows to cohort 0, unless they already have an integer ``cohort`` column.

    A cohort is a population that is analysed independently, such as one week. Operators process all cohorts
    of their input in the same passes.
    """
    return df if "cohort" in df.columns else df.withColumn("cohort", lit(0))


def count_by_cohort(df: DataFrame) -> dict[int, int]:
    """Return the row count for each cohort."""
    counts = collect_bounded(df.groupBy("cohort").count(), MAX_COHORTS, "cohorts")
    return {row["cohort"]: row["count"] for row in counts.to_pylist()}


@dataclass(frozen=True)
class PointSet:
    """Rows with a standardised ``features`` vector, deduplicated into weighted points.

    Rows with identical vectors become one point, so many duplicates cost no more than a single row.
    ``point_id`` increases with the smallest key among a point's rows, which lets operators break ties and
    label clusters by key using only integers. ``n_rows``, ``n_points`` and ``energy`` (the sum of the
    rows' squared norms) are stored per cohort.
    """

    rows: DataFrame
    keys: Sequence[str]
    distinct: DataFrame
    n_rows: dict[int, int]
    n_points: dict[int, int]
    energy: dict[int, float]
    width: int

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], width: int = len(FEATURE_COLUMNS)
    ) -> PointSet:
        """Build a checkpointed point set. ``keys`` must be unique per cohort and vectors must have length ``width``."""
        ordered_df = with_sort_position(with_cohort(df), ["cohort", *keys], "row_id")
        feature_cols = [f"x{i}" for i in range(width)]
        deduplicated_df = ordered_df.groupBy(
            "cohort", *unpack_vector("features", feature_cols)
        ).agg(
            F.min("row_id").alias("point_id"),
            count("*").alias("weight"),
            F.min(keyed_hash(keys, "point")).alias("key_hash"),
            F.max(F.size("features")).alias("width"),
        )
        weighted_sq_norm = expr(
            f"weight * ({' + '.join(f'{x} * {x}' for x in feature_cols)})"
        )
        points = materialize(
            deduplicated_df.withColumns(
                {"features": array(*feature_cols), "energy": weighted_sq_norm}
            ).drop(*feature_cols)
        )

        per_cohort = points.groupBy("cohort").agg(
            F.sum("weight").alias("n_rows"),
            count("*").alias("n_points"),
            F.sum("energy").alias("energy"),
            F.max("width").alias("width"),
        )
        cohorts = collect_bounded(per_cohort, MAX_COHORTS, "cohorts").to_pylist()
        if any(cohort["width"] != width for cohort in cohorts):
            raise ValueError(f"Expected vectors of {width} features.")
        totals = {
            name: {row["cohort"]: row[name] for row in cohorts}
            for name in ("n_rows", "n_points", "energy")
        }
        return cls(ordered_df, keys, points, width=width, **totals)

    @property
    def points(self) -> DataFrame:
        """One row per point: ``cohort, point_id, weight, features``."""
        return self.distinct.select("cohort", "point_id", "weight", "features")

    def attach(self, per_point: DataFrame) -> DataFrame:
        """Join the columns of ``per_point``, keyed by ``point_id``, back to the original rows."""
        vector_hash = "xxhash64(features) AS _hash"
        points = self.distinct.selectExpr(
            vector_hash, "cohort", "point_id", "features AS _vector"
        )
        lookup_df = points.join(per_point.hint("merge"), "point_id")
        joined_df = join_lookup(
            self.rows.selectExpr("*", vector_hash), lookup_df, ["_hash", "cohort"]
        )
        # An equality predicate would make the vectors a join key, which is much slower than joining on their hash.
        return joined_df.filter("features BETWEEN _vector AND _vector").drop(
            "_hash", "_vector"
        )

    def with_keys_of(self, df: DataFrame, id_col: str, prefix: str) -> DataFrame:
        """Replace a column of row or point ids with the matching key columns, prefixed with ``prefix``."""
        lookup_df = self.rows.selectExpr(
            f"row_id AS {id_col}", *(f"{key} AS {prefix}{key}" for key in self.keys)
        )
        return join_lookup(df, lookup_df, [id_col], "left").drop(id_col)

    def coreset(self, size: int, seed: int) -> DataFrame:
        """Sample up to roughly ``size`` points per cohort, reweighted to represent all rows.

        Points with a large weight or norm are more likely to be sampled, so that duplicate groups and outliers
        are not missed. See Bachem et al., "Scalable k-Means Clustering via Lightweight Coresets" (2018).
        """
        importance = (
            1 / map_lookup(self.n_points, "cohort")
            + col("weight") / map_lookup(self.n_rows, "cohort")
            + coalesce(
                try_divide("energy", map_lookup(self.energy, "cohort")), lit(0.0)
            )
        )
        candidates = self.distinct.withColumn(
            "chance", least(importance * (size / 3), lit(1.0))
        )
        sampled_df = candidates.filter(
            keyed_uniform(["key_hash"], "coreset", seed) < col("chance")
        )
        return sampled_df.selectExpr(
            "cohort", "point_id", "weight / chance AS weight", "features"
        )
