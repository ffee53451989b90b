"""Per-shard histograms of value sums and row counts by tree node, feature and bin.

Features with few distinct bin combinations, such as date parts, are grouped into a bundle. Rows are aggregated
once per bundle, and each feature's histogram is derived from the joint histogram. Each value and its count are
packed into one complex number, so a single addition accumulates both.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

NUM_BINS = 64

_MAX_BIN_COMBINATIONS = NUM_BINS * NUM_BINS
_BLOCK_ROWS = 2**15


class FeatureBundle(NamedTuple):
    """A group of features, dictionary-encoded as ``size`` distinct bin combinations.

    ``codes`` holds each row's combination code, and ``bins`` maps each feature to its bin for every code.
    """

    codes: np.ndarray
    size: int
    bins: dict[int, np.ndarray]

    def _with_bins(self, bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        joint_codes = self.codes.astype(np.intp) * NUM_BINS + bins
        is_present = np.zeros(self.size * NUM_BINS, bool)
        is_present[joint_codes] = True
        return joint_codes, is_present

    def size_with(self, bins: np.ndarray) -> int:
        return int(np.count_nonzero(self._with_bins(bins)[1]))

    def joined(self, feature: int, bins: np.ndarray) -> FeatureBundle:
        joint_codes, is_present = self._with_bins(bins)
        old_codes, new_bins = np.divmod(np.flatnonzero(is_present), NUM_BINS)
        bin_lookups = {
            member: lookup[old_codes] for member, lookup in self.bins.items()
        } | {feature: new_bins.astype(np.uint8)}
        return FeatureBundle(
            (np.cumsum(is_present) - 1).astype(np.uint16).take(joint_codes),
            len(new_bins),
            bin_lookups,
        )


def iter_row_blocks(num_rows: int) -> Iterator[slice]:
    """Yield row slices small enough for their intermediate arrays to fit in the CPU cache."""
    return (
        slice(start, start + _BLOCK_ROWS) for start in range(0, num_rows, _BLOCK_ROWS)
    )


def bundle_features(bins: np.ndarray) -> list[FeatureBundle]:
    """Greedily bundle the features of ``bins``, which has shape (features, rows).

    Each bundle repeatedly adds the feature that increases its cardinality least, relative to the feature's own.
    """
    empty_bundle = FeatureBundle(np.zeros(bins.shape[1], np.uint16), 1, {})
    remaining = {
        feature: size
        for feature, feature_bins in enumerate(bins)
        if (size := empty_bundle.size_with(feature_bins))
    }
    bundles = []
    while remaining:
        bundle, costs = empty_bundle, {
            feature: -size for feature, size in remaining.items()
        }
        while costs:
            best_feature = min(costs, key=costs.get)
            bundle = bundle.joined(best_feature, bins[best_feature])
            del remaining[best_feature], costs[best_feature]
            costs = {
                feature: math.log(size / bundle.size, remaining[feature] + 1)
                for feature in costs
                if (size := bundle.size_with(bins[feature])) <= _MAX_BIN_COMBINATIONS
            }
        bundles.append(bundle)
    return [bundle for bundle in bundles if len(bundle.bins) > 1]


def pack_values_and_counts(
    values: np.ndarray, counts: np.ndarray | int = 1
) -> np.ndarray:
    """Return a complex array with ``values`` as the real part and ``counts`` as the imaginary part."""
    packed = np.empty(len(values), complex)
    packed.real, packed.imag = values, counts
    return packed


def bin_sums(
    bins: np.ndarray,
    bundles: Sequence[tuple],
    features: Sequence[int],
    row_indices: np.ndarray,
    nodes: np.ndarray,
    node_count: int,
    weights: np.ndarray,
) -> np.ndarray:
    """Sum ``weights`` by node, feature and bin.

    ``nodes`` and ``weights`` are aligned with ``row_indices``. Build ``weights`` with ``pack_values_and_counts``.
    """
    histograms = np.zeros((len(features), node_count * NUM_BINS), complex)
    unbundled = dict(zip(features, histograms))
    bundled = []
    for bundle in map(FeatureBundle._make, bundles):
        requested = [feature for feature in bundle.bins if feature in unbundled]
        if len(row_indices) + (len(requested) + 1) * node_count * bundle.size < len(
            requested
        ) * len(row_indices):
            members = [
                (bundle.bins[feature], unbundled.pop(feature)) for feature in requested
            ]
            bundled.append(
                (bundle, np.zeros(node_count * bundle.size, complex), members)
            )

    columns = [
        (bins[feature], NUM_BINS, histogram) for feature, histogram in unbundled.items()
    ]
    columns += [
        (bundle.codes, bundle.size, joint_histogram)
        for bundle, joint_histogram, _ in bundled
    ]
    # Compute histogram indices in the narrowest dtype that fits, so each SIMD instruction adds more of them.
    strides = {
        size: np.min_scalar_type(len(histogram)).type(size)
        for _, size, histogram in columns
    }
    for block in iter_row_blocks(len(row_indices)):
        block_rows = row_indices[block]
        block_weights = weights[block]
        flat_indices = np.empty(len(row_indices[block]), np.intp)
        offsets_by_size = {
            size: nodes[block].astype(stride.dtype) * stride
            for size, stride in strides.items()
        }
        for codes, size, histogram in columns:
            flat_indices[:] = offsets_by_size[size] + codes.take(
                block_rows, mode="clip"
            )
            np.add.at(histogram, flat_indices, block_weights)

    node_offsets = np.arange(node_count)[:, None] * NUM_BINS
    for _, joint_histogram, members in bundled:
        for bin_lookup, histogram in members:
            np.add.at(histogram, (node_offsets + bin_lookup).ravel(), joint_histogram)
    return histograms.reshape(len(features), node_count, NUM_BINS).swapaxes(0, 1)
