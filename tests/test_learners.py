"""Test the ML operators against closed-form solutions, brute-force implementations and MLlib."""

from __future__ import annotations

import math
from operator import add

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from tests.support import to_pandas, create_df
from tripmart.operators import kmeans
from tripmart.operators.boosting import BoostTask, fit_boosted_trees
from tripmart.operators.isolation_forest import isolation_score
from tripmart.operators.ridge import fit_ridge
from tripmart.operators.shards import Shards
from tripmart.operators.spread import compute_column_stats
from tripmart.operators.tree_search import BoostSettings
from tripmart.operators.trees import LEAF, Ensemble, Tree

FEATURES = ["a", "b", "c", "constant"]
FIT_ROWS, ALL_ROWS = 4000, 5000
SETTINGS = {
    "shallow": BoostSettings(
        120, 0.1, max_depth=3, min_leaf_rows=5, row_share=0.8, feature_share=0.75
    ),
    "leafy": BoostSettings(70, 0.1, max_leaves=9, min_leaf_rows=40),
    "impatient": BoostSettings(400, 0.5, max_depth=6, patience=5),
}


@pytest.fixture(scope="module")
def data() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(5)
    a = rng.random(ALL_ROWS)
    b = rng.integers(2019, 2026, ALL_ROWS)
    c = rng.normal(size=ALL_ROWS)
    target = (
        50 + 30 * np.sin(6 * a) + 8 * (b > 2022) * c + rng.normal(size=ALL_ROWS) * 3
    )
    return {
        "position": np.arange(1, ALL_ROWS + 1),
        "a": a,
        "b": b,
        "c": c,
        "constant": np.full(ALL_ROWS, 0.1),
        "y": target,
    }


@pytest.fixture(scope="module")
def boosted(spark, data):
    tasks = [BoostTask(settings, FIT_ROWS, ALL_ROWS) for settings in SETTINGS.values()]
    return dict(
        zip(
            SETTINGS,
            fit_boosted_trees(
                create_df(spark, **data), FEATURES, "y", "position", tasks
            ),
        )
    )


def get_feature_arrays(data, row_slice=slice(None)) -> list[np.ndarray]:
    return [data[name][row_slice].astype(float) for name in FEATURES]


def get_tree_depth(tree: Tree, node: int = 0) -> int:
    structure = tree.shape
    return (
        0
        if structure.feature[node] == LEAF
        else 1
        + max(
            get_tree_depth(tree, structure.left[node]),
            get_tree_depth(tree, structure.right[node]),
        )
    )


def conditional_expectation(
    tree: Tree, row: list[float], known_features: set[int], node: int = 0
) -> float:
    feature, threshold, left, right = (field[node] for field in tree.shape)
    if feature == LEAF:
        return tree.value[node]
    if feature in known_features:
        return conditional_expectation(
            tree, row, known_features, right if row[feature] > threshold else left
        )
    return (
        sum(
            tree.cover[child]
            * conditional_expectation(tree, row, known_features, child)
            for child in (left, right)
        )
        / tree.cover[node]
    )


def test_ridge_matches_closed_form_solution(spark, data):
    fit = fit_ridge(
        create_df(spark, **data).repartition(5), FEATURES, "y", penalty=40.0
    )
    design_matrix = np.column_stack([*get_feature_arrays(data), np.ones(ALL_ROWS)])
    augmented_matrix = np.vstack([design_matrix, math.sqrt(40.0) * np.eye(4, 5)])
    expected = np.linalg.lstsq(
        augmented_matrix, np.append(data["y"], np.zeros(4)), rcond=None
    )[0]
    np.testing.assert_allclose([*fit.weights, fit.intercept], expected, atol=1e-7)
    assert (fit.weights[-1], fit.rows) == (0.0, ALL_ROWS)


def test_constant_column_has_zero_stddev(spark, data):
    stats = compute_column_stats(
        create_df(spark, **data).repartition(7), ["a", "constant"]
    )
    assert stats["constant"].deviation == 0 and stats["a"].deviation == pytest.approx(
        data["a"].std()
    )


def test_boosting_is_as_accurate_as_mllib(spark, data, boosted):
    df = (
        VectorAssembler(inputCols=FEATURES, outputCol="features")
        .transform(create_df(spark, **data))
        .coalesce(1)
    )
    baseline = GBTRegressor(labelCol="y", maxIter=25, maxDepth=4).fit(
        df.where(f"position <= {FIT_ROWS}")
    )
    held_out = to_pandas(
        baseline.transform(df.where(f"position > {FIT_ROWS}")).select("y", "prediction")
    )
    assert (
        boosted["shallow"].check_error
        < 1.03 * (held_out.y - held_out.prediction).abs().mean()
    )


@pytest.mark.parametrize("name", SETTINGS)
def test_boosted_trees_respect_limits_and_report_validation_mae(data, boosted, name):
    settings, (ensemble, validation_mae) = SETTINGS[name], boosted[name]
    val_slice = slice(FIT_ROWS, None)
    errors = data["y"][val_slice] - np.maximum(
        ensemble.predict(get_feature_arrays(data, val_slice)), 0
    )
    assert validation_mae == pytest.approx(np.abs(errors).mean())
    assert settings.patience or len(ensemble.trees) == settings.rounds
    for tree in ensemble.trees:
        rows_per_leaf = np.unique(
            tree.shape.leaf_of(get_feature_arrays(data, slice(FIT_ROWS))),
            return_counts=True,
        )[1]
        assert get_tree_depth(tree) <= (settings.max_depth or math.inf)
        assert (
            len(rows_per_leaf) <= (settings.max_leaves or math.inf)
            and min(rows_per_leaf) >= settings.min_leaf_rows
        )
        assert tree.cover[0] == pytest.approx(settings.row_share * FIT_ROWS, rel=0.05)


def test_leaf_values_use_residuals_of_all_training_rows(data, boosted):
    ensemble = boosted["leafy"].ensemble
    target = data["y"][:FIT_ROWS]
    residuals = target - ensemble.base
    for tree in ensemble.trees:
        leaves = tree.shape.leaf_of(get_feature_arrays(data, slice(FIT_ROWS)))
        expected = 0.1 * np.bincount(leaves, residuals) / (np.bincount(leaves) + 1)
        np.testing.assert_allclose(tree.value[leaves], expected[leaves], atol=1e-8)
        residuals = residuals - tree.value[leaves]
    assert ensemble.base == pytest.approx(target.mean())


def test_trees_are_independent_of_shard_count(spark, data, boosted):
    tasks = [
        BoostTask(SETTINGS[name], FIT_ROWS, ALL_ROWS) for name in ("leafy", "impatient")
    ]
    leaf_limited_fit, early_stopped_fit = fit_boosted_trees(
        create_df(spark, **data),
        FEATURES,
        "y",
        "position",
        tasks,
        shard_rows=ALL_ROWS // 8,
    )
    assert leaf_limited_fit.ensemble.to_nodes().equals(
        boosted["leafy"].ensemble.to_nodes()
    )
    assert early_stopped_fit.ensemble.to_nodes().equals(
        boosted["impatient"].ensemble.to_nodes()
    )


def test_boosting_learns_sparse_flag_in_any_shard(spark):
    position = np.arange(1, 3201)
    flags = {
        f"flag{offset}": (position % 40 == offset).astype(float) for offset in range(4)
    }
    df = create_df(spark, position=position, y=50 + 100 * sum(flags.values()), **flags)
    task = BoostTask(BoostSettings(12, 0.5, max_depth=4), 3200, 3200)
    (fit,) = fit_boosted_trees(df, list(flags), "y", "position", [task], shard_rows=800)
    np.testing.assert_allclose(
        fit.ensemble.predict(np.eye(4, 5)), [150, 150, 150, 150, 50], atol=1
    )


def test_early_stopping_keeps_best_round(data, boosted):
    base, trees = boosted["impatient"].ensemble
    val_slice = slice(FIT_ROWS, None)
    errors = [
        np.abs(
            data["y"][val_slice]
            - Ensemble(base, trees[:num_trees])
            .predict(get_feature_arrays(data, val_slice))
            .clip(0)
        ).mean()
        for num_trees in range(1, len(trees) + 1)
    ]
    assert len(trees) < 100 and np.argmin(errors) == len(trees) - 1


def test_boosting_ignores_row_order_and_validation_targets(spark, data, boosted):
    modified_data = {**data, "y": np.where(data["position"] > FIT_ROWS, 1e6, data["y"])}
    df = create_df(
        spark, **{name: values[::-1] for name, values in modified_data.items()}
    ).repartition(5)
    (refit,) = fit_boosted_trees(
        df,
        FEATURES,
        "y",
        "position",
        [BoostTask(SETTINGS["shallow"], FIT_ROWS, ALL_ROWS)],
    )
    assert refit.ensemble.to_nodes().equals(boosted["shallow"].ensemble.to_nodes())


def compute_isolation_scores(df):
    score = isolation_score(df, ["x", "y"], ["id"], trees=100, sample_size=256, seed=1)
    return (
        to_pandas(df.select("id", score.alias("score")))
        .sort_values("id")
        .score.to_numpy()
    )


def test_isolation_forest_detects_outliers_regardless_of_row_order_and_scale(spark):
    x, y = np.random.default_rng(8).normal(size=(2, 2000))
    x[:5], y[:5] = [9, -9, 8, 7, -8], [9, 9, -8, 7, -8]
    x[5:700], y[5:700] = 0.0, 0.25
    df = create_df(spark, id=np.arange(2000), x=x, y=y)
    scores = compute_isolation_scores(df)
    assert set(np.argsort(scores)[:5]) == set(range(5)) and len(set(scores[5:700])) == 1
    assert -1 < scores.min() < -0.7 and -0.45 < scores.max() < 0
    rescaled_df = df.selectExpr("id", "nullif(x, 0) AS x", "1024 * y AS y").repartition(
        7
    )
    np.testing.assert_array_equal(compute_isolation_scores(rescaled_df), scores)


@pytest.mark.parametrize("count", [1, 2, 300])
def test_identical_rows_get_neutral_anomaly_score(spark, count):
    np.testing.assert_allclose(
        compute_isolation_scores(
            spark.range(count).selectExpr("id", "1d AS x", "2d AS y")
        ),
        -0.5,
    )


def make_kmeans_search(spark, points: np.ndarray, max_clusters: int = 5):
    df = create_df(spark, id=np.arange(len(points)), x=points[:, 0], y=points[:, 1])
    return df, kmeans.KMeansSearch(df, ["x", "y"], ["id"], max_clusters, seed=42)


def brute_force_silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    sizes, scores = np.bincount(labels), []
    for point, label in zip(points, labels):
        distance_sums = np.bincount(labels, np.linalg.norm(points - point, axis=1))
        intra_dist = distance_sums[label] / max(sizes[label] - 1, 1)
        nearest_dist = np.delete(distance_sums / sizes, label).min()
        scores.append(
            (nearest_dist - intra_dist) / max(intra_dist, nearest_dist)
            if sizes[label] > 1
            else 0
        )
    return np.mean(scores)


@pytest.mark.parametrize(("blob_size", "tolerance"), [(100, 1e-6), (3000, 0.02)])
def test_kmeans_finds_blobs_and_single_outlier(spark, blob_size, tolerance):
    rng = np.random.default_rng(9)
    blobs = [
        centre + 0.25 * rng.normal(size=(blob_size, 2))
        for centre in ([-1, -1], [1, -1], [0, 1])
    ]
    points = np.vstack([*blobs, [[60, 60]]])
    df, search = make_kmeans_search(spark, points)
    clusterings = search.best_of([2, 4, 5], starts=5)
    silhouettes = search.silhouettes(clusterings)
    assert sorted(clusterings[4].sizes) == pytest.approx(
        [1, blob_size, blob_size, blob_size], rel=0.01
    )
    for k, clustering in clusterings.items():
        labels = (
            to_pandas(df.select("id", clustering.cluster_of(["x", "y"]).alias("label")))
            .sort_values("id")
            .label.values
        )
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(k)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert clustering.inertia == pytest.approx(
            ((points - centroids[labels]) ** 2).sum()
        )
        assert (distances.argmin(axis=1) == labels).mean() >= 0.99
        assert silhouettes[k] == pytest.approx(
            brute_force_silhouette(points, labels), abs=tolerance
        )


def test_silhouette_matches_brute_force_on_large_heavy_tailed_clusters(spark):
    rng = np.random.default_rng(10)
    points = np.vstack(
        [centre + rng.standard_t(2.5, size=(11_000, 2)) for centre in ([0, 0], [9, 4])]
    )
    _, search = make_kmeans_search(spark, points)
    clustering = search.best_of([2], starts=3)[2]
    labels = ((points[:, None] - clustering.centres) ** 2).sum(axis=2).argmin(axis=1)
    assert clustering.sizes.min() > 10_000
    assert search.silhouettes({2: clustering})[2] == pytest.approx(
        brute_force_silhouette(points, labels), abs=0.001
    )


def test_kmeans_raises_when_not_converged(spark, monkeypatch):
    _, search = make_kmeans_search(
        spark, np.random.default_rng(11).normal(size=(50, 2))
    )
    monkeypatch.setattr(kmeans, "MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="not converged"):
        search.best_of([3], starts=1)


def test_kmeans_caps_cluster_count_at_distinct_points(spark):
    _, search = make_kmeans_search(
        spark, np.array([[1.0, 1.0]] * 6000 + [[1.0, 1.01], [0.0, 0.0]])
    )
    assert search.max_clusters == 3
    assert sorted(search.best_of([3], starts=2)[3].sizes) == [1, 1, 6000]


def test_shard_summaries_merge_in_order(spark):
    shards = Shards.pack(
        spark.range(700), F.col("id"), 70, lambda table: sorted(table["id"].to_pylist())
    )
    doubled, shard_ids = shards.advance(
        lambda shard_id, ids: ([2 * value for value in ids], [shard_id]), add
    )
    assert shard_ids == list(range(70))
    assert doubled.summarise(sum, add) == 2 * sum(range(700))
