"""Check that LeafFinder matches per-tree traversal and reuses threshold comparisons across trees."""

from __future__ import annotations

import numpy as np
import pytest

from tripmart.operators.leaves import LeafFinder
from tripmart.operators.trees import LEAF, Ensemble, TreeStructure, Tree


def full_shape(depth: int) -> TreeStructure:
    rng = np.random.default_rng(depth)
    nodes = np.arange(2 ** (depth + 1) - 1)
    feature = np.where(nodes < 2**depth - 1, rng.integers(0, 5, len(nodes)), LEAF)
    return TreeStructure(
        feature, rng.integers(2, 7, len(nodes)), 2 * nodes + 1, 2 * nodes + 2
    )


@pytest.mark.parametrize("rows", [0, 1, 1003])
def test_leaf_finder_matches_per_tree_traversal(rows):
    columns = np.random.default_rng(1).integers(0, 10, (5, rows))
    finder = LeafFinder(columns)
    for structure in map(full_shape, (0, 1, 4, 7, 9)):
        np.testing.assert_array_equal(
            finder.leaf_of(structure), structure.leaf_of(columns), strict=True
        )


def test_ensemble_compares_each_threshold_once():
    comparisons = []

    class SpyArray(np.ndarray):
        def __gt__(self, threshold):
            comparisons.append((id(self), threshold))
            return np.asarray(self) > threshold

    tree = Tree(full_shape(4), *np.ones((3, 31)))
    predictions = Ensemble(1.0, [tree] * 6).predict(
        [np.arange(10).view(SpyArray) for _ in range(5)]
    )
    assert (
        predictions.tolist() == [7.0] * 10
        and len(comparisons) == len(set(comparisons)) > 0
    )
