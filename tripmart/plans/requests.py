"""Jobs that validate and score a table of forecast requests."""

from __future__ import annotations

import logging
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.etl.requests import ingest_requests
from tripmart.features import serving
from tripmart.features.columns import FEATURES
from tripmart.forecast import scoring
from tripmart.forecast.registry import BEST_MODEL_ALIAS, ModelNotFoundError
from tripmart.plans.workspace import Workspace
from tripmart.session import run_concurrently
from tripmart.sources.scratch import stage
from tripmart.sources.tables import SCHEMAS

log = logging.getLogger(__name__)


def _load_requests(workspace: Workspace) -> DataFrame:
    return ingest_requests(workspace.raw("trip_requests"))


def _stage_requests(workspace: Workspace) -> DataFrame:
    """Stage the requests to normalise them only once, since large-table lookups first count their join keys."""
    return stage(_load_requests(workspace))


def build_request_scorer(
    workspace: Workspace, model_name: str | None
) -> scoring.RequestScorer:
    """Build a scorer from the saved model and stored history, computing any missing inputs."""
    model = workspace.model(model_name)
    loaders = (workspace.thresholds, workspace.route_history, workspace.demand_means)
    return scoring.RequestScorer(model, *workspace.request_lookups(*loaders))


def _run_what_if(
    workspace: Workspace, requests_df: DataFrame, model_name: str | None
) -> DataFrame:
    try:
        model = workspace.model(model_name)
    except ModelNotFoundError as exc:
        log.warning("answering by the load rule: %s", exc)
        model = None
    staged_df, (history, thresholds) = run_concurrently(
        workspace.spark,
        lambda: stage(requests_df),
        lambda: workspace.request_lookups(
            workspace.route_history, workspace.thresholds
        ),
    )
    return scoring.score_what_if_requests(staged_df, history, model, thresholds)


def forecast_trip(
    workspace: Workspace, model: str = BEST_MODEL_ALIAS, **fields: Any
) -> DataFrame:
    """Run a what-if forecast for one trip. ``fields`` are ``trip_requests`` columns; omitted ones use defaults."""
    schema = SCHEMAS["trip_requests"]
    if unknown := sorted(fields.keys() - set(schema.names)):
        raise ValueError(
            f"unknown request fields {unknown}; choose from {', '.join(schema.names)}"
        )
    values = {"request_id": 1, "requested_at": datetime.now().isoformat(), **fields}
    request_columns = [
        F.lit(values.get(field.name)).cast(field.dataType).alias(field.name)
        for field in schema
    ]
    return _run_what_if(
        workspace,
        ingest_requests(workspace.spark.range(1).select(request_columns)),
        model,
    )


def request_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate forecast requests: deduplicate retries, resolve mode aliases, parse dates and apply defaults."""
    return _load_requests(Workspace(spark, data_dir, output_dir))


def request_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the 26 model features for each request from the history of its mode and route."""
    workspace = Workspace(spark, data_dir, output_dir)
    requests_df, lookups = run_concurrently(
        spark,
        lambda: _stage_requests(workspace),
        lambda: workspace.request_lookups(
            workspace.route_history, workspace.demand_means, workspace.codes
        ),
    )
    features_df = serving.with_request_features(requests_df, *lookups)
    return features_df.withColumn("capacity", F.col("capacity").cast("double")).select(
        "request_id", *FEATURES
    )


def request_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Score each request with a saved model and write its predicted demand, category and vehicle count."""
    workspace = Workspace(spark, data_dir, output_dir)
    scorer, requests_df = run_concurrently(
        spark,
        lambda: build_request_scorer(workspace, model),
        lambda: _stage_requests(workspace),
    )
    return workspace.store.replace("request_scores", scorer.score(requests_df))


def request_what_if(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Estimate demand, vehicles, occupancy and revenue for each what-if request.

    Falls back to a fixed load-factor rule if the named ``model`` does not exist.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    return _run_what_if(workspace, _load_requests(workspace), model).select(
        *("request_id", "historical_median", "sample_trips", "raw_prediction"),
        *scoring.DISPATCH_COLUMNS,
        *("occupancy_expected_pct", "estimated_revenue"),
    )


def what_if_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Return full what-if results: demand, vehicles, occupancy, revenue, route history and six impact factors.

    Defaults to the best model, or the linear baseline if none has been promoted. Falls back to a fixed
    load-factor rule if the named ``model`` does not exist.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    return _run_what_if(
        workspace,
        _load_requests(workspace),
        model or (BEST_MODEL_ALIAS if workspace.registry.exists() else None),
    )


def request_rule_estimates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score what-if requests with a fixed load-factor rule instead of a model."""
    workspace = Workspace(spark, data_dir, output_dir)
    return scoring.estimate_by_rule(_load_requests(workspace), workspace.thresholds())


def request_impacts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute six heuristic demand impact factors for each what-if request."""
    workspace = Workspace(spark, data_dir, output_dir)
    requests_df, history = run_concurrently(
        spark, lambda: _stage_requests(workspace), workspace.route_history
    )
    return scoring.compute_heuristic_impacts(
        serving.with_route_history(requests_df, history)
    )
