"""Forecast accuracy metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.features.columns import TARGET, TRIP_KEY
from tripmart.forecast.models import DemandModel, TreeModel
from tripmart.functions.modes import ALL_MODES_LABEL
from tripmart.operators.histogram import compute_histogram
from tripmart.operators.trees import predict_ensembles

METRICS = ("mae", "rmse", "mape", "r2")


def accuracy_metrics(prediction_column: str) -> list[Column]:
    """Return aggregate expressions for the ``trips`` count and ``METRICS``.

    MAPE excludes trips with zero passengers. R-squared is null if demand is constant.
    """
    error = f"({TARGET} - {prediction_column})"
    mse = f"avg({error} * {error})"
    return [
        F.expr("count(*) AS trips"),
        F.expr(f"avg(abs({error})) AS mae"),
        F.expr(f"sqrt({mse}) AS rmse"),
        F.expr(f"100 * avg(try_divide(abs({error}), {TARGET})) AS mape"),
        F.expr(
            f"if(min({TARGET}) < max({TARGET}), 1 - try_divide({mse}, var_pop({TARGET})), NULL) AS r2"
        ),
    ]


def predict_with_models(models: Sequence[DemandModel], df: DataFrame) -> DataFrame:
    """Score all models in a single scan, returning one ``prediction`` row per model and trip."""
    id_columns = [*TRIP_KEY, "split", TARGET]
    tree_models = [model for model in models if isinstance(model, TreeModel)]
    predictions = {
        model.name: model.prediction()
        for model in models
        if not isinstance(model, TreeModel)
    }
    for group_index, features in enumerate(
        dict.fromkeys(model.features for model in tree_models)
    ):
        model_group, output_column = [
            model for model in tree_models if model.features == features
        ], f"_outputs{group_index}"
        df = df.withColumn(
            output_column,
            predict_ensembles([model.ensemble for model in model_group], features),
        )
        predictions |= {
            model.name: F.greatest(F.col(output_column)[index], F.lit(0.0))
            for index, model in enumerate(model_group)
        }
    wide_df = df.select(
        *id_columns, *[predictions[model.name].alias(model.name) for model in models]
    )
    return wide_df.unpivot(
        id_columns, [model.name for model in models], "model_name", "prediction"
    )


def evaluate_models(
    models: Sequence[DemandModel], df: DataFrame
) -> dict[str, dict[str, dict]]:
    """Return the ``trips`` count and ``METRICS``, keyed by model name and split."""
    results: dict[str, dict[str, dict]] = {model.name: {} for model in models}
    for row in (
        predict_with_models(models, df)
        .groupBy("model_name", "split")
        .agg(*accuracy_metrics("prediction"))
        .collect()
    ):
        results[row.model_name][row.split] = {
            name: row[name] for name in ("trips", *METRICS)
        }
    return results


def accuracy_by_split_and_mode(predictions: DataFrame) -> DataFrame:
    """Compute batch prediction accuracy by split and mode, with an all-modes rollup for each split."""
    group_keys = ["model_name", "split"]
    return (
        predictions.groupingSets(
            [[*group_keys, "transport_mode"], group_keys], *group_keys, "transport_mode"
        )
        .agg(*accuracy_metrics("raw_prediction"))
        .fillna({"transport_mode": ALL_MODES_LABEL})
    )


def build_residual_histogram(predictions: DataFrame, num_bins: int) -> DataFrame:
    """Build a histogram of test-set residuals, with mean actual and predicted demand per bin."""
    residuals = predictions.filter("split = 'test'").withColumn(
        "residual", F.expr(f"{TARGET} - raw_prediction")
    )
    means = F.avg(TARGET).alias("mean_actual"), F.avg("raw_prediction").alias(
        "mean_predicted"
    )
    return compute_histogram(residuals, "residual", num_bins, "trips", *means)
