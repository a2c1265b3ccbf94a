"""Scoring a large tree ensemble accumulates only the outputs each tree contributes to."""

import tracemalloc

import numpy as np

from gapscope.models.trees import LEAF, Tree, sum_tree_outputs


def test_boosted_tree_is_not_expanded_to_all_classes():
    features = np.random.default_rng(0).normal(size=(20_000, 1))
    one_hots = np.eye(16)
    stumps = [
        Tree(
            [0, LEAF, LEAF],
            [0, 0, 0],
            [1, 0, 0],
            [2, 0, 0],
            np.outer([0, -1, 2], one_hot),
        )
        for one_hot in one_hots
    ]
    tracemalloc.start()
    sums = sum_tree_outputs(stumps, features)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.array_equal(sums, np.where(features <= 0, -1, 2).repeat(16, axis=1))
    assert peak_bytes < 1.5 * sums.nbytes


def test_deep_tree_routes_batch_and_single_row_to_correct_leaves():
    thresholds = [
        (i + 0.5) * 512 / 2**depth for depth in range(9) for i in range(2**depth)
    ]
    tree = Tree(
        [0] * 511 + [LEAF] * 512,
        thresholds,
        range(1, 1023, 2),
        range(2, 1024, 2),
        np.c_[-511.0:512],
    )
    assert sum_tree_outputs([tree], np.c_[0.5:512]).ravel().tolist() == list(range(512))
    assert sum_tree_outputs([tree], np.array([[300.5]])).tolist() == [[300]]
