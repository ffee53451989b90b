"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.numeric import hash_to_uniform
from tripmart.operators.shards import as_numpy
from tripmart.operators.trees import LEAF, Ensemble, TreeStructure, Tree

_NODES_SCHEMA = (
    "tree bigint, node bigint, feature bigint, threshold double, left bigint, right bigint, "
    "value double, cover double, gain double"
)


def expected_path_length(num_points: int) -> float:
    """Return the average depth at which random splits isolate one of ``num_points`` points."""
    if num_points <= 2:
        return max(num_points - 1.0, 0.0)
    return (
        2 * (math.log(num_points - 1) + np.euler_gamma)
        - 2 * (num_points - 1) / num_points
    )


def isolation_score(
    df: DataFrame,
    features: Sequence[str],
    key_cols: Sequence[str],
    *,
    trees: int,
    sample_size: int,
    seed: int,
) -> Column:
    """Fit a forest on ``df`` and return the anomaly score, between -1 and 0; lower is more anomalous.

    Null features are treated as 0. Split thresholds are uniform within a feature's range, so
    standardisation does not affect the scores and is skipped to save a pass.
    """
    feature_cols = [
        F.coalesce(F.col(name).cast("double"), F.lit(0.0)).alias(name)
        for name in features
    ]
    total_rows = df.count()
    sample_size = min(sample_size, total_rows)
    if sample_size < 2:
        return F.lit(-0.5)

    def fit_tree(tree_key, candidates):
        sample = candidates.sort_by("draw").slice(0, sample_size)
        tree_id = tree_key[0].as_py()
        tree = _grow_tree(
            np.column_stack(as_numpy(sample.select(features).columns)),
            np.random.default_rng([seed, tree_id]),
        )
        nodes = Ensemble(0.0, [tree]).to_nodes()
        return nodes.set_column(0, "tree", [np.full(nodes.num_rows, tree_id)])

    # Each tree samples the rows with its smallest random draws. Shuffling only about twice the sample size
    # keeps groups small, and the probability that a tree gets too few candidates is below 1e-18.
    fraction = min(1.0, (2 * sample_size + 64) / total_rows)
    # One geometric draw gives the first tree that samples a row, so most rows are filtered out before the explode.
    first_tree = F.floor(
        F.log(hash_to_uniform(F.col("identity")))
        / (math.log1p(-fraction) if fraction < 1 else -math.inf)
    )
    candidates_df = (
        df.select(*feature_cols, F.xxhash64(F.lit(seed), *key_cols).alias("identity"))
        .filter(first_tree < trees)
        .withColumn("tree", F.explode(F.sequence(first_tree, F.lit(trees - 1))))
        .withColumn("draw", hash_to_uniform(F.xxhash64("identity", "tree")))
        .withColumn(
            "draw",
            F.col("draw")
            * F.when(F.col("tree") == first_tree, fraction).otherwise(1.0),
        )
        .filter(F.col("draw") <= fraction)
    )
    forest = Ensemble.from_nodes(
        0.0,
        candidates_df.groupBy("tree").applyInArrow(fit_tree, _NODES_SCHEMA).toArrow(),
    )
    return -F.pow(
        2.0, -forest.output(feature_cols) / (trees * expected_path_length(sample_size))
    )


def _grow_tree(sample: np.ndarray, rng: np.random.Generator) -> Tree:
    """Grow an isolation tree. Each leaf's value is its depth plus the expected path length for its points."""
    max_depth = math.ceil(math.log2(len(sample)))
    nodes, queue = [], [(sample, 0)]
    for points, depth in queue:
        low, high = points.min(axis=0), points.max(axis=0)
        splittable_features = np.flatnonzero(low < high)
        if depth == max_depth or not splittable_features.size:
            nodes.append(
                (
                    LEAF,
                    0.0,
                    LEAF,
                    LEAF,
                    depth + expected_path_length(len(points)),
                    float(len(points)),
                )
            )
            continue
        feature = splittable_features[rng.integers(splittable_features.size)]
        threshold = min(
            rng.uniform(low[feature], high[feature]),
            np.nextafter(high[feature], -np.inf),
        )
        goes_right = points[:, feature] > threshold
        nodes.append(
            (feature, threshold, len(queue), len(queue) + 1, 0.0, float(len(points)))
        )
        queue += [(points[~goes_right], depth + 1), (points[goes_right], depth + 1)]
    *structure, value, cover = map(np.array, zip(*nodes))
    return Tree(TreeStructure(*structure), value, cover, np.zeros(len(nodes)))
