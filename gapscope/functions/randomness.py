"""Deterministic pseudorandom values derived by hashing a row's key.

Unlike ``rand()``, these values are stable across repartitioning and task retries. ``salt`` lets
different steps draw independent values from the same key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

DEFAULT_SEED = 42


def _hash_sql(keys: Sequence[str], salt: str, seed: int) -> str:
    return f"xxhash64({seed}L, '{salt}', {', '.join(keys)})"


def _uniform_sql(keys: Sequence[str], salt: str, seed: int) -> str:
    return (
        f"((shiftrightunsigned({_hash_sql(keys, salt, seed)}, 12) + 0.5D) / {2**52}D)"
    )


def keyed_hash(keys: Sequence[str], salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a salted 64-bit hash of the key columns."""
    return expr(_hash_sql(keys, salt, seed))


def keyed_uniform(keys: Sequence[str], salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniform sample from the open interval (0, 1)."""
    return expr(_uniform_sql(keys, salt, seed))


def keyed_normal(keys: Sequence[str], salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a standard normal sample using the Box-Muller transform."""
    radius_uniform = _uniform_sql(keys, f"{salt}/radius", seed)
    angle_uniform = _uniform_sql(keys, f"{salt}/angle", seed)
    return expr(f"sqrt(-2 * ln({radius_uniform})) * cos(2 * pi() * {angle_uniform})")
