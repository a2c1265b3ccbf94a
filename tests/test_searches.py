"""Tests for the compute cost and result size of distance searches."""

import numpy as np
import pytest

from gapscope.functions import distances

VECTORS = np.random.default_rng(0).normal(size=(512, 8))


@pytest.mark.parametrize("scale", [1e-25, 1e-3, 1.0, 1e6, 1e25])
def test_prefilter_keeps_neighbour_exactly_at_radius(scale):
    queries = scale * (VECTORS[:256] + 1000)
    targets = scale * np.vstack([VECTORS[256:] + 1000, -VECTORS])
    squared_radii = np.square(queries[:, None] - targets).sum(axis=2).min(axis=1)
    assert distances.may_have_neighbour(queries, targets, squared_radii).all()
    assert distances.may_have_neighbour(targets, targets, np.zeros(len(targets))).all()
