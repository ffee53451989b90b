"""Tests that tree training optimisations preserve histogram sums and keep shards bounded and balanced."""

from __future__ import annotations

import numpy as np
import pytest
from tripmart.operators.bin_sums import (
    NUM_BINS,
    bin_sums,
    bundle_features,
    pack_values_and_counts,
)
from tripmart.operators.binned import plan_shard_layout

ROWS = 80_000


@pytest.fixture(scope="module")
def bins() -> np.ndarray:
    """Return bin indices for four date-derived features, one constant and three independent features."""
    rng = np.random.default_rng(1)
    day = rng.integers(0, 700, ROWS)
    day_features = [day % 7, day % 30, day // 30, day // 14, 0 * day]
    return np.array([*day_features, *rng.integers(0, NUM_BINS, (3, ROWS))], np.uint8)


def test_dependent_features_share_a_bundle(bins):
    bundles = bundle_features(bins)
    assert any(
        {0, 1, 2, 3} <= bundle.bins.keys() for bundle in bundle_features(bins[:4])
    )
    for bundle in bundles:
        for feature, code_to_bin in bundle.bins.items():
            np.testing.assert_array_equal(code_to_bin[bundle.codes], bins[feature])
    assert bundles and bundle_features(bins[:, :0]) == []


@pytest.mark.parametrize(
    ("row_count", "node_count"),
    [(0, 1), (50, 3), (70_000, 1), (70_000, 4), (70_000, 300)],
)
def test_bundled_histograms_match_bincount(bins, row_count, node_count):
    rng = np.random.default_rng(2)
    features = [0, 2, 3, 4, 5, 7]
    row_indices = np.sort(rng.permutation(ROWS)[:row_count])
    nodes = rng.integers(0, node_count, row_count)
    values = rng.integers(-999, 999, row_count) / 8
    actual = bin_sums(
        bins,
        bundle_features(bins),
        features,
        row_indices,
        nodes,
        node_count,
        pack_values_and_counts(values),
    )
    for feature, histogram in zip(features, actual.swapaxes(0, 1)):
        flat_indices = nodes * NUM_BINS + bins[feature, row_indices]
        np.testing.assert_array_equal(
            histogram.real.ravel(), np.bincount(flat_indices, values, histogram.size)
        )
        np.testing.assert_array_equal(
            histogram.imag.ravel(), np.bincount(flat_indices, minlength=histogram.size)
        )


@pytest.mark.parametrize("rows", [3_000_000, 30_000_000])
@pytest.mark.parametrize("most_copies", [1, 3, 500])
def test_shards_are_bounded_and_use_all_cores(rows, most_copies):
    num_shards, num_replicas = plan_shard_layout(rows, 2**19, 12, most_copies)
    assert (
        rows / num_shards <= 2**19
        and num_replicas <= most_copies
        and num_shards * num_replicas % 12 == 0
    )
