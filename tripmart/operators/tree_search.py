"""Gradient boosting hyperparameters and split finding from globally aggregated histograms."""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np

from tripmart.operators.bin_sums import NUM_BINS
from tripmart.operators.trees import LEAF

_EPSILON = 1e-9


class BoostSettings(NamedTuple):
    """Gradient boosting hyperparameters.

    With ``patience``, training stops early after that many rounds without a lower validation error and keeps
    the best model. Each pass over the data starts enough trees for their learning rates to total
    ``rate_per_pass``, and at least one.
    """

    rounds: int
    learning_rate: float
    max_depth: int | None = None
    max_leaves: int | None = None
    min_leaf_rows: int = 1
    row_share: float = 1.0
    feature_share: float = 1.0
    leaf_penalty: float = 1.0
    patience: int | None = None
    seed: int = 42
    rate_per_pass: float = 0.2

    def leaf_values(
        self, residual_sums: np.ndarray, row_counts: np.ndarray
    ) -> np.ndarray:
        return (
            self.learning_rate
            * residual_sums
            / np.maximum(row_counts + self.leaf_penalty, 1)
        )


class DraftTree(NamedTuple):
    """A partial tree sent to tasks: ``TreeStructure`` fields, provisional values and the leaves needing histograms."""

    round_no: int
    features: np.ndarray
    nodes: np.ndarray
    values: np.ndarray
    wanted: list[int]


class TreeBuilder:
    """Grows a tree from one set of histograms per pass, until ``wanted`` lists no more leaves to evaluate."""

    def __init__(self, round_no: int, feature_count: int, settings: BoostSettings):
        shuffled_features = np.random.default_rng(
            [settings.seed, round_no]
        ).permutation(feature_count)
        self.wanted = [0]
        self._round_no = round_no
        self._settings = settings
        self._features = np.sort(
            shuffled_features[: max(1, round(settings.feature_share * feature_count))]
        )
        self._nodes = [(LEAF, 0, LEAF, LEAF)]
        self._depths = [0]
        self._totals = [(0.0, 0.0)]
        self._siblings: dict[int, np.ndarray] = {}
        self._best_splits: list[tuple] = []

    def draft(self) -> DraftTree:
        values = self._settings.leaf_values(*np.transpose(self._totals))
        return DraftTree(
            self._round_no,
            self._features,
            np.array(self._nodes, np.int32).T,
            values,
            self.wanted,
        )

    def grow(self, histograms: np.ndarray) -> None:
        """Split leaves, given cumulative residual sums and row counts per feature and bin for each leaf in ``wanted``.

        Only the smaller child of a split is aggregated; its sibling is derived by histogram subtraction. With
        ``max_leaves``, only the best half of the leaves is split at a time, so the budget goes to high-gain splits.
        """
        if self._siblings:
            histograms = np.concatenate(
                [histograms, np.array(list(self._siblings.values())) - histograms]
            )
        gains = _compute_split_gains(histograms, self._settings).reshape(
            len(histograms), -1
        )
        candidates = zip(
            gains.max(axis=1).tolist(),
            [*self.wanted, *self._siblings],
            gains.argmax(axis=1).tolist(),
        )
        for (gain, node, split_idx), histogram in zip(candidates, histograms):
            if gain > _EPSILON:
                heapq.heappush(
                    self._best_splits, (-gain, node, split_idx, histogram.copy())
                )

        self.wanted, self._siblings = [], {}
        while self._best_splits and self._spare_leaves() and not self.wanted:
            max_splits = (
                min(self._spare_leaves(), len(self._nodes) // 4 + 1)
                if self._settings.max_leaves
                else np.inf
            )
            for _ in range(min(max_splits, len(self._best_splits))):
                self._split(*heapq.heappop(self._best_splits)[1:])
        if not self._spare_leaves():
            self.wanted, self._siblings, self._best_splits = [], {}, []

    def _spare_leaves(self) -> float:
        return (self._settings.max_leaves or np.inf) - (len(self._nodes) + 1) // 2

    def _split(self, node: int, split_idx: int, histogram: np.ndarray) -> None:
        feature, threshold = divmod(split_idx, NUM_BINS)
        left = len(self._nodes)
        right = len(self._nodes) + 1
        (left_sum, parent_sum), (left_rows, parent_rows) = histogram[
            :, feature, [threshold, -1]
        ].tolist()
        next_nonempty_bin = int(
            np.searchsorted(histogram[1, feature], left_rows, side="right")
        )
        self._nodes[node] = (
            self._features[feature],
            (threshold + next_nonempty_bin) // 2,
            left,
            right,
        )
        self._nodes += [(LEAF, 0, LEAF, LEAF)] * 2
        self._depths += [self._depths[node] + 1] * 2
        self._totals += [
            (left_sum, left_rows),
            (parent_sum - left_sum, parent_rows - left_rows),
        ]
        if self._depths[left] != self._settings.max_depth:
            smaller, larger = (
                (left, right) if 2 * left_rows <= parent_rows else (right, left)
            )
            self.wanted.append(smaller)
            self._siblings[larger] = histogram


def _compute_split_gains(histograms: np.ndarray, settings: BoostSettings) -> np.ndarray:
    """Return the squared error reduction for each threshold, or 0 where a child would violate ``min_leaf_rows``."""
    left = histograms.swapaxes(0, 1)
    (left_sums, left_rows), (right_sums, right_rows) = left, left[..., -1:] - left
    penalty = settings.leaf_penalty + _EPSILON
    scores = left_sums**2 / (left_rows + penalty) + right_sums**2 / (
        right_rows + penalty
    )
    return (scores - scores[..., -1:]) * (
        np.minimum(left_rows, right_rows) >= settings.min_leaf_rows
    )
