"""Anomaly scores from an isolation forest (Liu, Ting and Zhou, 2008)."""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, count, expr, lit, percentile_approx

from gapscope.execution import materialize
from gapscope.functions.arrays import group_indices_by_value, to_matrix
from gapscope.functions.randomness import DEFAULT_SEED, keyed_uniform
from gapscope.functions.vectors import map_lookup
from gapscope.models.trees import LEAF, Tree, sum_tree_outputs
from gapscope.operators.joins import join_lookup
from gapscope.operators.ranking import compute_order_statistic

ANOMALY, NORMAL = -1, 1
CONTAMINATION = 0.1
SAMPLES_PER_TREE = 256

# Euler's constant, to the ten decimal places used in the score definition.
_EULER_GAMMA = 0.5772156649


def average_path_length(n_rows: int) -> float:
    """Return the expected number of additional splits needed to isolate one of ``n_rows`` rows."""
    if n_rows <= 2:
        return float(max(0, n_rows - 1))
    return 2 * (math.log(n_rows - 1) + _EULER_GAMMA) - 2 * (n_rows - 1) / n_rows


@dataclass(frozen=True)
class IsolationForest:
    """An ensemble of trees, each fitted on ``rows_per_tree`` rows, whose leaves hold path lengths."""

    trees: Sequence[Tree]
    rows_per_tree: int

    def score(self, vectors: np.ndarray) -> np.ndarray:
        """Return anomaly scores between 0 and 1, where higher is more anomalous."""
        if self.rows_per_tree < 2:
            return np.full(len(vectors), 0.5)
        mean_path_length = sum_tree_outputs(self.trees, vectors)[:, 0] / len(self.trees)
        return 2.0 ** (-mean_path_length / average_path_length(self.rows_per_tree))


def with_path_lengths(tree: Tree, n_node_samples: Sequence[int]) -> Tree:
    """Return a tree whose node values are depth plus the expected path length for the node's training sample count."""
    path_lengths = np.zeros((len(n_node_samples), 1))
    stack = [(0, 0)]
    while stack:
        node, depth = stack.pop()
        path_lengths[node] = depth + average_path_length(n_node_samples[node])
        if tree.feature[node] != LEAF:
            stack += [(tree.left[node], depth + 1), (tree.right[node], depth + 1)]
    return replace(tree, value=path_lengths)


def fit_isolation_forests(
    rows: DataFrame,
    keys: Sequence[str],
    cohort_sizes: Mapping[int, int],
    n_trees: int = 100,
    rows_per_tree: int = SAMPLES_PER_TREE,
    seed: int = DEFAULT_SEED,
) -> dict[int, IsolationForest]:
    """Fit one forest per cohort on the executors, given each cohort's row count.

    Each tree samples the rows with its smallest random values. Rows are downsampled to a bounded pool, then to
    a few hundred candidates per tree, so the shuffle size does not grow with the table.
    """
    n_candidates = rows_per_tree + 8 * math.sqrt(rows_per_tree) + 32
    pool_rates = {
        cohort: min(1.0, n_trees * n_candidates / n)
        for cohort, n in cohort_sizes.items()
    }
    tree_rates = {
        cohort: n_candidates / (n * pool_rates[cohort])
        for cohort, n in cohort_sizes.items()
    }
    pool_df = rows.filter(
        keyed_uniform(keys, "isolation pool", seed) < map_lookup(pool_rates, "cohort")
    )
    exploded_df = pool_df.selectExpr(
        "cohort", *keys, "features", f"explode(sequence(1, {n_trees})) AS tree_no"
    )
    candidates_df = exploded_df.withColumn(
        "draw", keyed_uniform([*keys, "tree_no"], "isolation tree", seed)
    )
    candidates_df = candidates_df.filter(col("draw") < map_lookup(tree_rates, "cohort"))
    partitioned_df = candidates_df.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, "cohort", "tree_no"
    )
    samples_df = partitioned_df.groupBy("cohort", "tree_no").agg(
        expr(
            f"slice(sort_array(collect_list(struct(draw, features))), 1, {rows_per_tree}).features AS sample"
        )
    )

    def fit_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees = [
                pickle.dumps(
                    vars(
                        _grow_tree(
                            to_matrix(sample.values),
                            np.random.default_rng([seed, tree_no]),
                        )
                    )
                )
                for tree_no, sample in zip(
                    batch["tree_no"].to_pylist(), batch["sample"]
                )
            ]
            yield batch.drop_columns("sample").append_column("tree", pa.array(trees))

    forests = {
        cohort: IsolationForest([], min(n, rows_per_tree))
        for cohort, n in cohort_sizes.items()
    }
    for cohort, _, tree in sorted(
        samples_df.mapInArrow(
            fit_trees, "cohort int, tree_no int, tree binary"
        ).collect()
    ):
        forests[cohort].trees.append(Tree(**pickle.loads(tree)))
    return forests


def with_anomaly_scores(
    rows: DataFrame, forests: Mapping[int, IsolationForest]
) -> DataFrame:
    """Add ``anomaly_score`` to rows with ``cohort`` and ``features`` columns."""

    @arrow_udf("double")
    def score(cohorts: pa.Array, features: pa.Array) -> pa.Array:
        vectors = to_matrix(features)
        scores = np.empty(len(cohorts))
        for cohort, indices in group_indices_by_value(cohorts.to_numpy()):
            scores[indices] = forests[cohort].score(vectors[indices])
        return pa.array(scores)

    return rows.withColumn("anomaly_score", score("cohort", "features"))


def flag_anomalies(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """Add ``anomaly_flag``: -1 above the group's exact, interpolated ``1 - contamination`` percentile, else 1.

    No score lies between the two values that the percentile interpolates, so the lower one is the threshold.
    Selecting it by rank avoids Spark's ``percentile``, which collects a whole group in one task.
    """
    scored_df = materialize(scored_df)
    quantile = 1 - Fraction(str(contamination))
    rank = expr(f"(n_rows - 1) * {quantile.numerator} div {quantile.denominator} + 1")
    thresholds_df = compute_order_statistic(
        scored_df, group_cols, ["anomaly_score"], rank
    )
    flag_sql = (
        f"IF(anomaly_score > cut.anomaly_score, {ANOMALY}, {NORMAL}) AS anomaly_flag"
    )
    return join_lookup(scored_df, thresholds_df, group_cols).selectExpr(
        *scored_df.columns, flag_sql
    )


def flag_anomalies_approx(
    scored_df: DataFrame, contamination: float = CONTAMINATION, accuracy: int = 10_000
) -> DataFrame:
    """Add ``score_cut`` and ``anomaly_flag`` using a one-pass quantile sketch with rank error ``n / accuracy``."""
    scored_df = materialize(scored_df)
    [[threshold]] = scored_df.agg(
        percentile_approx("anomaly_score", 1 - contamination, accuracy)
    ).collect()
    flag_sql = f"IF(anomaly_score > score_cut, {ANOMALY}, {NORMAL}) AS anomaly_flag"
    return scored_df.withColumn("score_cut", lit(threshold).cast("double")).selectExpr(
        "*", flag_sql
    )


def build_anomaly_tables(
    flagged_df: DataFrame, keys: Sequence[str]
) -> dict[str, DataFrame]:
    """Return the anomalous rows' keys and scores as ``anomalies``, and their count as ``anomaly_count``."""
    anomalies_df = flagged_df.filter(col("anomaly_flag") == ANOMALY).select(
        *keys, "anomaly_score"
    )
    return {
        "anomalies": anomalies_df,
        "anomaly_count": anomalies_df.agg(count("*").alias("n_anomalies")),
    }


def _grow_tree(sample: np.ndarray, rng: np.random.Generator) -> Tree:
    """Split breadth-first on random features and thresholds until rows are isolated or the depth limit is reached."""
    max_depth = (len(sample) - 1).bit_length()
    queue, nodes = [(sample, 0)], []
    for rows, depth in queue:
        splittable_features = (
            np.flatnonzero(np.ptp(rows, axis=0))
            if depth < max_depth and len(rows) > 1
            else ()
        )
        if len(splittable_features):
            feature = int(splittable_features[rng.integers(len(splittable_features))])
            values = rows[:, feature]
            threshold = rng.uniform(values.min(), values.max())
            nodes.append((feature, threshold, len(queue), len(queue) + 1, 0.0))
            queue += [
                (rows[values <= threshold], depth + 1),
                (rows[values > threshold], depth + 1),
            ]
        else:
            nodes.append(
                (LEAF, 0.0, LEAF, LEAF, depth + average_path_length(len(rows)))
            )
    *structure, path_lengths = map(list, zip(*nodes))
    return Tree(*structure, np.array(path_lengths)[:, None])
