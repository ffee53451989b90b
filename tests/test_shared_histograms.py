"""Check that growing trees with the same structure share histogram computation and still get exact results."""

from __future__ import annotations

import numpy as np
import pytest

from tripmart.operators import boosting
from tripmart.operators.bin_sums import NUM_BINS, bin_sums
from tripmart.operators.tree_search import BoostSettings, DraftTree
from tripmart.operators.trees import LEAF

ROWS, TREES = 5000, 10


@pytest.mark.parametrize(
    ("row_share", "most_scans"), [(1.0, 1), (0.8, 3.5), (0.3, 3.5)]
)
def test_trees_with_same_structure_share_row_scans(monkeypatch, row_share, most_scans):
    rng = np.random.default_rng(8)
    positions = np.arange(1, ROWS + 1)
    scanned_row_counts = []
    monkeypatch.setattr(
        boosting,
        "bin_sums",
        lambda *args: scanned_row_counts.append(len(args[3])) or bin_sums(*args),
    )
    bins = rng.integers(0, NUM_BINS, (3, ROWS), np.uint8)
    target = rng.integers(0, 99, ROWS).astype(float)
    state = {
        "places": positions,
        "target": target,
        "bins": {ROWS: bins},
        "bundles": {ROWS: []},
    }
    stump = np.array([(0, 20, 1, 2), (LEAF, 0, LEAF, LEAF), (LEAF, 0, LEAF, LEAF)]).T
    drafts = [
        DraftTree(i, np.array([i % 2, 2]), stump, np.array([0, i / 4, -1]), [1])
        for i in range(TREES)
    ]
    settings = BoostSettings(TREES, 0.02, row_share=row_share)
    plan = boosting._PassPlan(
        boosting.BoostTask(settings, ROWS, ROWS), 0.0, 0.25, [], 0, drafts
    )

    _, *histograms = boosting._compute_shard_sums(plan, state, np.zeros(ROWS))
    is_left = bins[0] <= 20
    for draft, sums, counts in zip(
        drafts, histograms[::2], histograms[1::2], strict=True
    ):
        sample_mask = is_left & boosting._subsample_rows(
            positions, settings, draft.round_no
        )
        for feature_idx, feature_bins in enumerate(
            bins[draft.features][:, sample_mask]
        ):
            np.testing.assert_array_equal(
                sums[0, feature_idx],
                np.bincount(feature_bins, target[sample_mask], NUM_BINS).cumsum(),
            )
            np.testing.assert_array_equal(
                counts[0, feature_idx],
                np.bincount(feature_bins, minlength=NUM_BINS).cumsum(),
            )
        target = target - draft.values[1]
    assert sum(scanned_row_counts) <= most_scans * is_left.sum()
