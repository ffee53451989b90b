"""A learner-independent representation of fitted tree ensembles, with prediction UDFs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.operators.leaves import LeafFinder
from tripmart.operators.shards import as_numpy

LEAF = -1

# Much of the per-tree cost is independent of the row count, so large batches amortise it.
_PREDICT_BATCH_ROWS = 100_000


class TreeStructure(NamedTuple):
    """A tree's splits, one entry per node, parents before children. Values above the threshold go right."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray

    def splits(self) -> list[tuple]:
        """Return ``(node, feature, threshold, left, right)`` for every internal node, parents first."""
        internal_nodes = np.flatnonzero(self.feature != LEAF)
        return list(
            zip(
                internal_nodes.tolist(),
                *(field[internal_nodes].tolist() for field in self),
            )
        )

    def leaf_of(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Return each row's leaf index, using the smallest dtype that fits all node ids.

        The tree is evaluated bottom-up with vectorised selects, which avoids per-row indexing.
        """
        node_dtype = np.min_scalar_type(len(self.feature))
        leaf_ids = list(np.arange(len(self.feature), dtype=node_dtype))
        for node, feature, threshold, left, right in reversed(self.splits()):
            # Branchless select: the right subtree's leaf if the row goes right, otherwise the left subtree's.
            leaf = (
                (columns[feature] > threshold)
                .view(np.uint8)
                .astype(node_dtype, copy=False)
            )
            leaf *= leaf_ids[left] ^ leaf_ids[right]
            leaf ^= leaf_ids[left]
            leaf_ids[node], leaf_ids[left], leaf_ids[right] = leaf, None, None
        return (
            leaf_ids[0]
            if len(self.feature) > 1
            else np.zeros(len(columns[0]), node_dtype)
        )


class Tree(NamedTuple):
    """A ``TreeStructure`` with per-node leaf values, training row counts (cover) and split gains."""

    shape: TreeStructure
    value: np.ndarray
    cover: np.ndarray
    gain: np.ndarray


class Ensemble(NamedTuple):
    """A model that predicts ``base`` plus the sum of its trees. Its size is bounded by its hyperparameters."""

    base: float
    trees: Sequence[Tree]

    def predict(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        predictions = np.full(len(columns[0]), float(self.base))
        finder = LeafFinder(columns)
        for tree in self.trees:
            predictions += tree.value.take(finder.leaf_of(tree.shape))
        return predictions

    def output(self, features: Sequence[Column | str]) -> Column:
        """Return the model's prediction as a column. The feature columns must not contain nulls."""

        def ensemble_output(*columns: pa.Array) -> pa.Array:
            return pa.array(self.predict(as_numpy(columns)))

        return F.arrow_udf(ensemble_output, "double")(*features)

    def split_gains(self, feature_count: int) -> np.ndarray:
        """Return the total split gain (squared error reduction) per feature."""
        gains = np.zeros(feature_count)
        for tree in self.trees:
            is_internal = tree.shape.feature != LEAF
            np.add.at(gains, tree.shape.feature[is_internal], tree.gain[is_internal])
        return gains

    def to_nodes(self) -> pa.Table:
        """Serialise the trees to an Arrow table with one row per node."""
        per_tree = [
            (
                np.full(len(tree.value), tree_id),
                np.arange(len(tree.value)),
                *tree.shape,
                *tree[1:],
            )
            for tree_id, tree in enumerate(self.trees)
        ]
        return pa.table(
            [np.concatenate(column) for column in zip(*per_tree)], names=_NODE_COLUMNS
        )

    @classmethod
    def from_nodes(cls, base: float, nodes: pa.Table) -> Ensemble:
        nodes = nodes.sort_by([("tree", "ascending"), ("node", "ascending")])
        tree_boundaries = np.flatnonzero(nodes["node"].to_numpy() == 0)[1:]
        per_tree = zip(
            *(
                np.split(nodes[name].to_numpy(), tree_boundaries)
                for name in _NODE_COLUMNS[2:]
            )
        )
        return cls(
            base, [Tree(TreeStructure(*fields[:4]), *fields[4:]) for fields in per_tree]
        )


_NODE_COLUMNS = ["tree", "node", *TreeStructure._fields, *Tree._fields[1:]]


def predict_ensembles(
    ensembles: Sequence[Ensemble], features: Sequence[Column | str]
) -> Column:
    """Return an array column with one prediction per ensemble, all computed from the same features."""

    def outputs(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in iter_feature_matrices(batches):
            predictions = np.column_stack(
                [ensemble.predict(columns) for ensemble in ensembles]
            )
            yield pa.ListArray.from_arrays(
                np.arange(0, predictions.size + 1, len(ensembles)), predictions.ravel()
            )

    return F.arrow_udf(outputs, "array<double>")(*features)


def iter_feature_matrices(
    batches: Iterator[Sequence[pa.Array] | pa.Array],
) -> Iterator[np.ndarray]:
    """Buffer Arrow batches and yield them as larger matrices of shape ``(features, rows)``."""
    buffer = []
    for batch in batches:
        buffer.append(as_numpy([batch] if isinstance(batch, pa.Array) else batch))
        if sum(len(columns[0]) for columns in buffer) >= _PREDICT_BATCH_ROWS:
            yield np.hstack(buffer)
            buffer = []
    if buffer:
        yield np.hstack(buffer)
