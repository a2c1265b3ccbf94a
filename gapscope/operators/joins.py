"""Many-to-one joins for tables with skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from gapscope.execution import materialize

# Maximum row count for broadcasting a lookup table.
BROADCAST_ROWS = 200_000

# Keys with more rows than this are salted into buckets of about this size.
SALT_ROWS = 200_000


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    is_stored: bool = False,
) -> DataFrame:
    """Join to a narrow lookup table with about one row per key, such as per-group statistics.

    The lookup is checkpointed (unless ``is_stored`` is set) and counted. A small lookup is broadcast to avoid
    shuffling ``df``; a large one uses :func:`join_salted`. ``how`` is 'inner' or 'left'.
    """
    lookup_df = lookup_df if is_stored else materialize(lookup_df)
    if lookup_df.count() <= BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), list(on), how)
    return join_salted(df, lookup_df, on, how)


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    portion_rows: int | None = None,
) -> DataFrame:
    """Run a sort-merge join, salting each hot key into buckets of about ``portion_rows`` rows.

    Only lookup rows for hot keys are replicated. The salt is a hash of the row's non-map columns, so it is
    deterministic across task retries. Otherwise identical rows therefore need a unique key to spread across buckets.
    """
    on, portion_rows = list(on), portion_rows or SALT_ROWS
    salt_counts_df = df.groupBy(*on).agg(
        expr(f"ceil(count(*) / {portion_rows}) AS _salts")
    )
    hot_keys_df = materialize(salt_counts_df.filter("_salts > 1"))
    n_salts = coalesce("_salts", lit(1))
    hash_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
    if hot_keys_df.count() <= BROADCAST_ROWS:
        salted_df, replicated_df = (
            side.join(broadcast(hot_keys_df), on, "left") for side in (df, lookup_df)
        )
    else:
        # Too many hot keys to broadcast: salt all keys by a fixed factor just to look up their salt counts.
        salt_factor = df.sparkSession.sparkContext.defaultParallelism
        replicated_keys_df = hot_keys_df.withColumn(
            "_salt", explode(sequence(lit(0), lit(salt_factor - 1)))
        )
        salted_df = df.withColumn("_salt", pmod(F.hash(*hash_cols), lit(salt_factor)))
        salted_df = salted_df.join(
            replicated_keys_df.hint("merge"), [*on, "_salt"], "left"
        )
        replicated_df = lookup_df.join(hot_keys_df.hint("merge"), on, "left")
    salted_df = salted_df.withColumn("_salt", pmod(xxhash64(*hash_cols), n_salts))
    replicated_df = replicated_df.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt", "_salts"
    )
