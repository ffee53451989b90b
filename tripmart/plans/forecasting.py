"""Jobs for demand model training, tuning, scoring and explanation.

The ``model`` argument names a saved model, such as ``"best"``; the job fails if that model does not
exist. When it is omitted, the job uses a default model and trains it first if necessary.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.features.columns import TARGET, TRIP_KEY
from tripmart.features.timeline import Timeline, sample_test_trips
from tripmart.forecast import explain, metrics, training, tuning
from tripmart.forecast.models import DemandModel
from tripmart.forecast.registry import BEST_MODEL_ALIAS
from tripmart.forecast.scoring import PREDICTION_COLUMNS
from tripmart.functions.numeric import recode
from tripmart.plans.workspace import Workspace
from tripmart.session import run_concurrently
from tripmart.sources.scratch import stage
from tripmart.sources.tables import create_literal_df


def ridge_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the linear baseline, and return its coefficients."""
    workspace = Workspace(spark, data_dir, output_dir)
    model = training.train_ridge(workspace.matrix)
    workspace.registry.save(model)
    terms = [
        (term, value, model.train_rows)
        for term, value in {"intercept": model.intercept, **model.weights}.items()
    ]
    return create_literal_df(
        spark, terms, "term string, coefficient double, train_rows bigint"
    )


def forest_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a random forest, and score the validation and test splits."""
    workspace = Workspace(spark, data_dir, output_dir)
    model = training.train_forest(workspace.matrix)
    workspace.registry.save(model)
    return metrics.predict_with_models(
        [model], workspace.matrix.split("val", "test")
    ).drop("model_name")


def boosted_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save three boosted-tree model families, and score the validation and test splits with each."""
    workspace = Workspace(spark, data_dir, output_dir)
    models = training.train_boosted(workspace.matrix)
    run_concurrently(
        spark, *[partial(workspace.registry.save, model) for model in models]
    )
    family = F.col("model_name")
    rounds = recode(family, {model.name: len(model.ensemble.trees) for model in models})
    return metrics.predict_with_models(
        models, workspace.matrix.split("val", "test")
    ).select(
        family.alias("family"),
        *TRIP_KEY,
        "split",
        TARGET,
        "prediction",
        rounds.alias("rounds"),
    )


def run_training(workspace: Workspace) -> DataFrame:
    """Rebuild the training matrix from the clean tables, train the models, and write their metrics."""
    metrics_df = training.train_and_compare(
        workspace.write_matrix(), workspace.registry
    )
    return workspace.store.replace("model_metrics", metrics_df)


def train_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save five models on the oldest trips, evaluate them on later trips, and promote the best."""
    return run_training(Workspace(spark, data_dir, output_dir))


def _ensure_baseline_model(workspace: Workspace) -> None:
    """Train and promote the linear baseline if no model has been promoted yet."""
    if not workspace.registry.exists():
        baseline = training.train_ridge(workspace.matrix)
        metrics_by_model = metrics.evaluate_models(
            [baseline], workspace.matrix.split("val", "test")
        )
        workspace.registry.save(baseline, metrics_by_model[baseline.name])
        workspace.registry.promote(baseline.name)


def run_tuning(
    workspace: Workspace, grids: Mapping[str, tuning.Grid] = tuning.FAMILY_GRIDS
) -> DataFrame:
    return workspace.store.replace(
        "tuned_model_metrics", tuning.tune(workspace.matrix, workspace.registry, grids)
    )


def tune_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    families: str = "boost_a,boost_b,boost_c",
) -> DataFrame:
    """Tune boosted-tree hyperparameters with time-series cross-validation.

    The top candidate is promoted only if it outperforms the current best model. If there is no best model
    yet, the linear baseline is trained and promoted first. ``families`` may also include ``forest``.
    """
    grids = {**tuning.FAMILY_GRIDS, tuning.FOREST: tuning.FOREST_GRID}
    names = families.replace(" ", "").split(",")
    if unknown := sorted(set(names) - grids.keys()):
        raise ValueError(f"unknown families {unknown}; choose from {', '.join(grids)}")
    workspace = Workspace(spark, data_dir, output_dir)
    _ensure_baseline_model(workspace)
    return run_tuning(workspace, {name: grids[name] for name in names})


def forest_tuning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune random forest hyperparameters with time-series cross-validation.

    The top candidate is promoted only if it outperforms the current best model. If there is no best model
    yet, the linear baseline is trained and promoted first.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    _ensure_baseline_model(workspace)
    return workspace.store.replace(
        "tuned_forest_metrics", tuning.tune_forest(workspace.matrix, workspace.registry)
    )


def batch_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Score every trip and write its prediction, demand category, error and vehicles to dispatch."""
    return (
        Workspace(spark, data_dir, output_dir)
        .write_predictions(model)
        .select(*PREDICTION_COLUMNS)
    )


def forecast_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the MAE, RMSE, MAPE and R-squared of the batch predictions by split and mode."""
    return Workspace(spark, data_dir, output_dir).write_metrics()


def residual_histogram(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, bins: int = 30
) -> DataFrame:
    """Build a histogram of the residuals on the test split."""
    return metrics.build_residual_histogram(
        Workspace(spark, data_dir, output_dir).predictions(), bins
    )


def _load_test_trips(workspace: Workspace, model: DemandModel) -> DataFrame:
    return workspace.matrix.coded_with(model.origin.codes).split("test")


def write_explanations(workspace: Workspace, model: DemandModel) -> DataFrame:
    """Write the feature contributions for every test trip and the resulting feature importance ranking."""
    explanations_df = explain.explain_trips(_load_test_trips(workspace, model), model)
    contributions_df = workspace.store.replace("contributions", explanations_df)
    workspace.store.replace(
        "contribution_importance", explain.rank_features(contributions_df)
    )
    return contributions_df


def explain_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Compute Shapley feature contributions for a model's prediction on every test trip."""
    workspace = Workspace(spark, data_dir, output_dir)
    return write_explanations(workspace, workspace.tree_model(model))


def linear_contributions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decompose the linear baseline's prediction for every test trip into exact feature contributions."""
    workspace = Workspace(spark, data_dir, output_dir)
    baseline = workspace.model(None)
    contributions_df = explain.linear_contributions(
        _load_test_trips(workspace, baseline), baseline
    )
    return workspace.store.replace("linear_contributions", contributions_df)


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Rank a model's features by mean absolute contribution and write the ranking."""
    workspace = Workspace(spark, data_dir, output_dir)
    demand_model = workspace.model(model)
    contributions_df = explain.explain_trips(
        _load_test_trips(workspace, demand_model), demand_model
    )
    return workspace.store.replace(
        "feature_importance", explain.rank_features(contributions_df)
    )


def _ensure_trained_models(workspace: Workspace) -> None:
    if not workspace.registry.exists():
        run_training(workspace)


def best_model_drivers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Write each feature's description, importance and contribution range for a model on the test split.

    Defaults to the best model. If there is none yet, all five candidates are trained first.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    if model is None:
        _ensure_trained_models(workspace)
    demand_model = workspace.registry.load(model or BEST_MODEL_ALIAS)
    summary_df = explain.summarise_drivers(
        explain.explain_trips(_load_test_trips(workspace, demand_model), demand_model)
    )
    val_mae = F.lit(
        workspace.registry.validation_error(model or BEST_MODEL_ALIAS)
    ).cast("double")
    return workspace.store.replace(
        "model_drivers", summary_df.withColumn("val_mae", val_mae)
    )


def fallback_contributions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Cheaply approximate the contributions for every test trip from a model's built-in feature importances."""
    workspace = Workspace(spark, data_dir, output_dir)
    demand_model = workspace.tree_model(model)
    return explain.approximate_contributions(
        _load_test_trips(workspace, demand_model), demand_model
    )


def explain_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    size: int = 200,
    seed: int = 42,
) -> DataFrame:
    """Draw a reproducible random sample of test trips for per-trip explanations."""
    timeline = Workspace(spark, data_dir, output_dir).splits("route", TARGET)
    test_trip_count = F.lit(timeline.sizes.test).cast("bigint").alias("test_trips")
    return sample_test_trips(timeline, size, seed).select(
        "sample_no", *TRIP_KEY, "trip_date", "route", TARGET, test_trip_count
    )


def sample_waterfalls(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str | None = None,
    size: int = 200,
    steps: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Build a waterfall from base value to prediction for each sampled test trip, largest contributions first."""
    workspace = Workspace(spark, data_dir, output_dir)
    demand_model = workspace.model(model)
    matrix = workspace.matrix.coded_with(demand_model.origin.codes)
    # Stage the sample, or Spark pushes the contribution computation below the limit and sorts all test trips.
    sample_df = stage(
        sample_test_trips(Timeline(matrix.rows, matrix.sizes), size, seed)
    )
    return explain.waterfalls(
        explain.explain_trips(sample_df, demand_model, background=matrix.split("test")),
        steps,
    )


def model_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate every saved model on the current test split to compare accuracy and detect model drift.

    If there is no best model yet, all five candidates are trained first.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    _ensure_trained_models(workspace)
    return training.compare_saved_models(workspace.matrix, workspace.registry)
