"""Binary decision trees shared by boosted models, random forests and isolation forests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np

from gapscope.functions.arrays import gather

LEAF = -1


@dataclass(frozen=True)
class Tree:
    """A tree stored as parallel lists indexed by node, root first. Rows go left when feature value <= threshold.

    Leaf nodes have ``feature`` set to ``LEAF``, and their row of ``value`` holds the tree's output.
    """

    feature: Sequence[int]
    threshold: Sequence[float]
    left: Sequence[int]
    right: Sequence[int]
    value: np.ndarray

    @classmethod
    def restore(cls, tree_dict: Mapping[str, Any]) -> Tree:
        """Deserialise a tree from the output of :meth:`describe`."""
        return cls(**{**tree_dict, "value": np.array(tree_dict["value"])})

    def describe(self) -> dict[str, Any]:
        """Serialise the tree to a dict of plain lists."""
        return {**vars(self), "value": self.value.tolist()}

    def leaves(self, columns: np.ndarray) -> np.ndarray:
        """Return each sample's leaf index, given ``columns`` of shape ``(n_features, n_samples)``.

        Each split is vectorised over a whole feature column, which is faster than per-row traversal for shallow trees.
        """
        node_ids = np.arange(
            len(self.feature), dtype=np.min_scalar_type(len(self.feature))
        )

        def traverse(node: int) -> np.ndarray:
            if self.feature[node] == LEAF:
                return node_ids[node : node + 1]
            left = traverse(self.left[node])
            right = traverse(self.right[node])
            goes_left = columns[self.feature[node]] <= self.threshold[node]
            leaf_ids = goes_left.view(np.uint8).astype(node_ids.dtype, copy=False)
            leaf_ids *= np.subtract(left, right, out=left if len(left) > 1 else None)
            leaf_ids += right
            return leaf_ids

        return (
            traverse(0)
            if self.feature[0] != LEAF
            else np.zeros(columns.shape[1], node_ids.dtype)
        )


def sum_tree_outputs(trees: Sequence[Tree], vectors: np.ndarray) -> np.ndarray:
    """Sum the outputs of all trees for each row of ``vectors``. A boosted tree contributes only to its own class."""
    columns = np.ascontiguousarray(vectors.T)
    total = np.zeros((trees[0].value.shape[1], len(vectors)))
    for tree in trees:
        leaf_ids = tree.leaves(columns).astype(np.intp)
        for sums, values in zip(total, tree.value.T, strict=True):
            if values.any():
                sums += gather(values, leaf_ids)
    return total.T
