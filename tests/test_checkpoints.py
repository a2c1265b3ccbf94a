"""Tests for cleaning up checkpoints that iterative jobs no longer need."""

from pathlib import Path
from urllib.parse import urlsplit

import numpy as np

from gapscope.execution import CheckpointScope, run_concurrently, materialize
from gapscope.session import get_checkpoint_dir
from tests.support import write_tables


def list_checkpoints(spark):
    return set(Path(urlsplit(get_checkpoint_dir(spark)).path).glob("rdd-*"))


def test_scope_removes_only_its_own_checkpoints_including_concurrent_ones(spark):
    before_df = materialize(spark.range(3))
    initial_paths = list_checkpoints(spark)
    with CheckpointScope(spark) as scope:
        scoped_dfs = [
            materialize(before_df),
            *run_concurrently(spark, lambda: materialize(spark.range(5))),
        ]
    scoped_paths = list_checkpoints(spark) - initial_paths
    after_df = materialize(scoped_dfs[1])
    scope.remove()
    assert len(scoped_paths) == 2 and scoped_paths.isdisjoint(list_checkpoints(spark))
    assert (before_df.count(), after_df.count()) == (3, 5)
