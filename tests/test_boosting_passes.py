"""Tests for per-pass overhead. Boosting runs hundreds of passes, so each does only the work its tree level needs."""

import numpy as np
import pyarrow as pa
import pytest

from gapscope import execution
from gapscope.operators.passes import CachedBlocks


def test_task_count_aligns_to_full_task_waves(spark):
    assert [
        execution.choose_wave_aligned_task_count(spark, n_rows, 10, 100)
        for n_rows in (5, 25, 400, 401, 900)
    ] == [1, 2, 4, 8, 12]
