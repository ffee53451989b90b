"""Leaf assignment for the same rows across many trees.

Row sets are stored as bitmaps, so a split costs a few bitwise operations on one bit per row.
Trees in an ensemble often reuse the same thresholds, so the result of each comparison is cached.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from typing import TYPE_CHECKING

import numpy as np
import pandas as pd

if TYPE_CHECKING:
    from tripmart.operators.trees import TreeStructure

_MAX_CACHED_BITS = 2**28


class LeafFinder:
    """Equivalent of ``TreeStructure.leaf_of`` for evaluating many trees on the same ``columns``."""

    def __init__(self, columns: Sequence[np.ndarray]):
        self._rows = len(columns[0])
        memoize = lru_cache(_MAX_CACHED_BITS // max(self._rows, 2**12))
        self._goes_right = memoize(
            lambda feature, threshold: np.packbits(columns[feature] > threshold)
        )

    def leaf_of(self, structure: TreeStructure, limit: int | None = None) -> np.ndarray:
        """Return the leaf index of every row, or of only the first ``limit`` rows."""
        num_rows = self._rows if limit is None else limit
        splits = structure.splits()
        num_nodes = len(structure.feature)
        num_bytes = (num_rows + 7) // 8
        internal_nodes = {split[0] for split in splits}
        # One bitmap per bit of the node index, marking the rows whose leaf index has that bit set.
        bit_planes = list(np.zeros(((num_nodes - 1).bit_length(), num_bytes), np.uint8))
        node_masks = {0: np.full(num_bytes, 255, np.uint8)}
        for node, feature, threshold, left, right in splits:
            left_mask = node_masks.pop(node)
            right_mask = left_mask & self._goes_right(feature, threshold)[:num_bytes]
            left_mask ^= right_mask
            for child, mask in ((left, left_mask), (right, right_mask)):
                if child in internal_nodes:
                    node_masks[child] = mask
                    continue
                for bit, bit_plane in enumerate(bit_planes):
                    if child >> bit & 1:
                        bit_plane |= mask

        leaves = np.zeros(num_rows, np.min_scalar_type(num_nodes))
        for bit_plane in reversed(bit_planes):
            leaves += leaves
            leaves += np.unpackbits(bit_plane, count=num_rows)
        return leaves


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative row index for each distinct key, and each row's index into those representatives."""
    codes, unique_keys = pd.factorize(keys, size_hint=2**12)
    representative_rows = np.empty(len(unique_keys), np.intp)
    representative_rows[codes] = np.arange(len(keys))
    return representative_rows, codes
