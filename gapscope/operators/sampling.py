"""Resampling, noise and splits. Randomness is derived from row keys, so reruns and retries are deterministic."""

from __future__ import annotations

import math
import warnings
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit, pmod, struct, when

from gapscope.execution import collect_bounded, materialize, choose_task_count
from gapscope.functions.randomness import (
    DEFAULT_SEED,
    keyed_hash,
    keyed_normal,
    keyed_uniform,
)
from gapscope.functions.vectors import map_lookup
from gapscope.operators.labels import MAX_CLASSES
from gapscope.operators.ranking import compute_order_statistic, with_row_index

TEST_FRACTION = 0.2
VALIDATION_FRACTION = 0.15
NOISE_SD = 0.15

_DRAW_BUCKETS = 1024


@dataclass(frozen=True)
class TrainTestSplit:
    """Rows with ``split_name`` 'train' or 'test', and the row count per label for each split."""

    rows: DataFrame
    train_sizes: dict[str, int]
    test_sizes: dict[str, int]


def bootstrap(
    df: DataFrame, keys: Sequence[str], n_samples: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``n_samples`` rows with replacement, adding a 0-based ``sample_id``.

    Random row indices are joined to the input, because ``DataFrame.sample`` does not guarantee an exact size.
    """
    spark = df.sparkSession
    population = with_row_index(df, keys, "_source")
    n_rows = population.count()
    sample_ids = spark.range(
        n_samples, numPartitions=choose_task_count(spark, n_samples, 10_000, 2_000_000)
    ).toDF("sample_id")
    source_index = pmod(
        keyed_hash(["sample_id"], "bootstrap", seed), lit(max(1, n_rows))
    )
    return (
        sample_ids.withColumn("_source", source_index)
        .join(population, "_source")
        .drop("_source")
    )


def add_gaussian_noise(
    df: DataFrame,
    keys: Sequence[str],
    width: int,
    sd: float = NOISE_SD,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add independent Gaussian noise to each of the ``width`` elements of ``features``."""
    noisy_features = [
        expr(f"features[{i}]") + sd * keyed_normal(keys, f"jitter/{i}", seed)
        for i in range(width)
    ]
    return df.withColumn("features", array(*noisy_features))


def allocate_test_counts(
    sizes: Mapping[str, int], fraction: float = TEST_FRACTION
) -> dict[str, int]:
    """Allocate ``ceil(fraction * n)`` test rows across labels by largest remainder, breaking ties alphabetically."""
    n_rows = sum(sizes.values())
    n_test = math.ceil(Fraction(str(fraction)) * n_rows)
    quotas = {label: n_test * size // n_rows for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(n_test * sizes[label] % n_rows), label)
    )
    for label in by_remainder[: n_test - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def split_stratified(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str = "risk_label",
    test_share: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> TrainTestSplit:
    """Create a random stratified train/test split that meets each label's test quota exactly.

    For a quota of k, a label's test rows are those with the k smallest random values. A histogram locates
    the bucket containing the cutoff and only that bucket is searched, so the full input is never shuffled.
    The input is scanned twice, so pass a materialized DataFrame.
    """
    random_value = keyed_uniform(keys, "stratified split", seed).alias("_draw")
    bucketed_df = df.select(label_col, *keys, random_value).withColumn(
        "_bucket", expr(f"int(_draw * {_DRAW_BUCKETS})")
    )
    histograms = _compute_draw_histograms(bucketed_df, label_col)
    sizes = {label: int(histogram.sum()) for label, histogram in histograms.items()}
    quotas = allocate_test_counts(sizes, test_share)

    buckets = {
        label: int(histograms[label].cumsum().searchsorted(quota))
        for label, quota in quotas.items()
        if quota
    }
    ranks = {
        label: quotas[label] - int(histograms[label][:bucket].sum())
        for label, bucket in buckets.items()
    }
    candidates = materialize(
        bucketed_df.filter(col("_bucket") == map_lookup(buckets, label_col))
    )
    cutoffs = compute_order_statistic(
        candidates, [label_col], ["_draw", *keys], map_lookup(ranks, label_col)
    )
    is_test = lit(False)
    for label, cutoff in cutoffs.collect():
        last_test_row = struct(*map(lit, cutoff)).cast(cutoffs.schema["cut"].dataType)
        is_test |= (col(label_col) == label) & (
            struct(random_value, *keys) <= last_test_row
        )
    split_df = df.withColumn("split_name", when(is_test, "test").otherwise("train"))
    return TrainTestSplit(
        split_df, {label: size - quotas[label] for label, size in sizes.items()}, quotas
    )


def split_bernoulli(
    df: DataFrame,
    keys: Sequence[str],
    test_share: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``in_train`` and ``in_test`` flags using an independent Bernoulli trial per key.

    If the test set would be empty, warn and use all rows for both training and testing.
    """
    is_test = keyed_uniform(keys, "random split", seed) < test_share
    is_test_empty = df.filter(is_test).isEmpty()
    if is_test_empty:
        warnings.warn(
            "No row was drawn for testing; the whole table is used instead.",
            stacklevel=2,
        )
    return df.withColumns(
        {"in_train": ~is_test, "in_test": is_test | lit(is_test_empty)}
    )


def hold_out_last(
    df: DataFrame, order_by: Sequence[str], fraction: float = VALIDATION_FRACTION
) -> DataFrame:
    """Add a 1-based ``row_no`` in the given order and flag the last ``fraction`` of rows as ``is_validation``."""
    indexed_df = with_row_index(df, order_by, "row_no").withColumn(
        "row_no", expr("row_no + 1")
    )
    n_train = math.floor((1 - Fraction(str(fraction))) * indexed_df.count())
    return indexed_df.withColumn("is_validation", col("row_no") > n_train)


def _compute_draw_histograms(
    bucketed_df: DataFrame, label_col: str
) -> dict[str, np.ndarray]:
    counts = collect_bounded(
        bucketed_df.groupBy(label_col, "_bucket").count(),
        MAX_CLASSES * _DRAW_BUCKETS,
        "buckets",
    )
    histograms = defaultdict(lambda: np.zeros(_DRAW_BUCKETS, int))
    for row in counts.to_pylist():
        histograms[row[label_col]][row["_bucket"]] = row["count"]
    if None in histograms:
        raise ValueError(f"Rows without a {label_col} cannot be split by label.")
    return histograms
