"""Train the five candidate demand models and select the best one."""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Mapping

from pyspark.sql import DataFrame

from tripmart.features.columns import TARGET
from tripmart.features.matrix import TrainingMatrix
from tripmart.forecast.metrics import METRICS, evaluate_models
from tripmart.forecast.models import LinearModel, TreeModel
from tripmart.forecast.registry import ModelRegistry
from tripmart.operators.boosting import BoostTask, fit_boosted_trees
from tripmart.operators.random_forest import ForestSettings, fit_random_forest
from tripmart.operators.ridge import fit_ridge
from tripmart.operators.tree_search import BoostSettings
from tripmart.session import run_concurrently
from tripmart.sources.tables import create_literal_df

log = logging.getLogger(__name__)

RIDGE = "ridge"
RIDGE_PENALTY = 1.0
FOREST = ForestSettings(trees=500, max_depth=8, min_leaf_rows=4, feature_share=0.7)

_BASE_BOOST_SETTINGS = BoostSettings(rounds=1000, learning_rate=0.02)
BOOST_FAMILIES = {
    "boost_a": _BASE_BOOST_SETTINGS._replace(
        max_depth=4, min_leaf_rows=5, row_share=0.8, feature_share=0.7, patience=50
    ),
    "boost_b": _BASE_BOOST_SETTINGS._replace(
        max_leaves=31, min_leaf_rows=20, row_share=0.8, feature_share=0.7
    ),
    "boost_c": _BASE_BOOST_SETTINGS._replace(
        max_depth=5, min_leaf_rows=10, leaf_penalty=5.0, patience=50
    ),
}

_COMPARISON_SCHEMA = (
    "model_name string, split string, trips bigint, mae double, rmse double, mape double, r2 double, "
    "r2_rank int, is_best boolean"
)


def train_ridge(matrix: TrainingMatrix, name: str = RIDGE) -> LinearModel:
    """Train the ridge regression baseline. Features are unscaled and category codes are treated as numeric."""
    fit = fit_ridge(matrix.split("train"), matrix.features, TARGET, RIDGE_PENALTY)
    if not fit.rows:
        log.warning(
            "there are no training trips, so '%s' predicts no demand at all", name
        )
    weights = dict(zip(matrix.features, fit.weights))
    settings = {"penalty": RIDGE_PENALTY}
    return LinearModel(
        name,
        matrix.features,
        settings,
        fit.rows,
        matrix.origin(),
        fit.intercept,
        weights,
    )


def train_forest(
    matrix: TrainingMatrix, settings: ForestSettings = FOREST
) -> TreeModel:
    ensemble = fit_random_forest(
        matrix.split("train"),
        matrix.features,
        TARGET,
        "trip_no",
        matrix.sizes.train,
        settings,
    )
    return TreeModel(
        "forest",
        matrix.features,
        settings._asdict(),
        matrix.sizes.train,
        matrix.origin(),
        ensemble,
    )


def train_boosted(
    matrix: TrainingMatrix, families: Mapping[str, BoostSettings] = BOOST_FAMILIES
) -> list[TreeModel]:
    """Train one boosted model per family in a single run. ``patience`` enables early stopping on validation error."""
    train_size, val_size, _ = matrix.sizes
    tasks = [
        BoostTask(settings, train_size, train_size + val_size)
        for settings in families.values()
    ]
    results = fit_boosted_trees(matrix.rows, matrix.features, TARGET, "trip_no", tasks)
    return [
        TreeModel(
            name,
            matrix.features,
            settings._asdict(),
            train_size,
            matrix.origin(),
            result.ensemble,
        )
        for (name, settings), result in zip(families.items(), results)
    ]


def train_and_compare(
    matrix: TrainingMatrix,
    registry: ModelRegistry,
    forest_settings: ForestSettings = FOREST,
    families: Mapping[str, BoostSettings] = BOOST_FAMILIES,
) -> DataFrame:
    """Train and save all candidates, promote the one with the lowest validation MAE, and return their metrics.

    The test split is evaluated but never used for training or model selection.
    """
    spark = matrix.rows.sparkSession
    ridge, random_forest, boosted = run_concurrently(
        spark,
        lambda: train_ridge(matrix),
        lambda: train_forest(matrix, forest_settings),
        lambda: train_boosted(matrix, families),
    )
    models = [ridge, random_forest, *boosted]
    metrics = evaluate_models(models, matrix.split("val", "test"))

    def r2_sort_key(name: str, split: str) -> float:
        r2 = metrics[name][split]["r2"]
        return math.inf if r2 is None else -r2

    best_name = min(
        metrics,
        key=lambda name: (metrics[name]["val"]["mae"], r2_sort_key(name, "val"), name),
    )
    run_concurrently(
        spark,
        *[
            lambda model=model: registry.save(model, metrics[model.name])
            for model in models
        ],
    )
    registry.promote(best_name)

    ranked = sorted(
        (r2_sort_key(name, split), name, split)
        for name in metrics
        for split in metrics[name]
    )
    rows = [
        (
            name,
            split,
            *(metrics[name][split][metric] for metric in ("trips", *METRICS)),
            rank,
            name == best_name,
        )
        for rank, (_, name, split) in enumerate(ranked, start=1)
    ]
    return create_literal_df(spark, rows, _COMPARISON_SCHEMA)


def compare_saved_models(matrix: TrainingMatrix, registry: ModelRegistry) -> DataFrame:
    """Return each saved model's settings, its metrics on the current test split, and its test MAE when saved."""
    models = [registry.load(name) for name in registry.names()]
    metrics, best_name = {}, registry.best_name()
    for version, encodings in {
        model.origin.codes.version: model.origin.codes for model in models
    }.items():
        matching_models = [
            model for model in models if model.origin.codes.version == version
        ]
        metrics |= evaluate_models(
            matching_models, matrix.coded_with(encodings).split("test")
        )
    rows = [
        (
            model.name,
            model.name == best_name,
            json.dumps(model.settings),
            model.train_rows,
            *(metrics[model.name]["test"][metric] for metric in ("trips", *METRICS)),
            registry.describe(model.name)["metrics"].get("test", {}).get("mae"),
        )
        for model in models
    ]
    return create_literal_df(
        matrix.rows.sparkSession,
        rows,
        "model_name string, is_best boolean, settings string, train_rows bigint, test_trips bigint, "
        "mae double, rmse double, mape double, r2 double, mae_when_saved double",
    )
