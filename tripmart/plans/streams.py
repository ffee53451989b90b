"""Streaming jobs that process all available input, then return their output table.

When ``inbox`` is a directory of incoming Parquet files, rerunning a job with the same ``output_dir``
resumes from its checkpoint. Without ``inbox``, the raw table is replayed in micro-batches as a backfill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.features.demand import TIMELINE_INPUTS
from tripmart.features.unified import UNIFIED_TRIPS
from tripmart.plans.requests import build_request_scorer
from tripmart.plans.workspace import Workspace
from tripmart.streaming import bus, requests, retraining
from tripmart.streaming.arrivals import FileStreamSource, create_replay_source

REPLAY_BATCHES = 3


def _resolve_inbox(
    workspace: Workspace, table: str, path: str | None
) -> FileStreamSource:
    return (
        FileStreamSource(path, table)
        if path
        else create_replay_source(
            workspace.store, table, workspace.raw(table), REPLAY_BATCHES
        )
    )


def stream_bus_landing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Ingest bus trips as typed, deduplicated rows and quarantine those with an invalid date."""
    workspace = Workspace(spark, data_dir, output_dir)
    bus.start_landing_stream(
        _resolve_inbox(workspace, "bus_trips", inbox), workspace.store
    ).awaitTermination()
    return workspace.store.read(bus.LANDING_TABLE)


def stream_route_daily_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Maintain daily trip, passenger and revenue totals per bus route, handling late and duplicate rows."""
    workspace = Workspace(spark, data_dir, output_dir)
    bus.start_daily_demand_stream(
        _resolve_inbox(workspace, "bus_trips", inbox), workspace.store
    ).awaitTermination()
    return bus.daily_demand_table(workspace.store).read()


def stream_route_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Maintain lag features and rolling statistics per bus route, handling out-of-order trips."""
    workspace = Workspace(spark, data_dir, output_dir)
    bus.start_route_history_stream(
        _resolve_inbox(workspace, "bus_trips", inbox), workspace.store
    ).awaitTermination()
    return bus.read_route_history(workspace.store)


def stream_request_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Score each incoming forecast request once, using a saved model and stored history."""
    workspace = Workspace(spark, data_dir, output_dir)
    stream_source = _resolve_inbox(workspace, "trip_requests", inbox)
    requests.start_request_scoring_stream(
        stream_source, workspace.store, build_request_scorer(workspace, model)
    ).awaitTermination()
    return workspace.store.read(requests.RESPONSES_TABLE)


def stream_model_retraining(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
    min_new_share: float = 0.0,
) -> DataFrame:
    """Retrain the demand model as bus trips arrive, and promote it only if it outperforms the best model.

    Trips from ``inbox`` are added to the stored trips. A batch triggers retraining once the fraction of
    received rows that are new reaches ``min_new_share``; the final batch always does. Returns the decision
    log: for each batch, both models' errors on trips neither was trained on, and whether the candidate won.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    columns_by_source = {
        source: UNIFIED_TRIPS.inputs(source, TIMELINE_INPUTS)
        for source in ("railways", "flights")
        if workspace.has_source(source)
    }
    other_sources = (
        workspace.clean_tables(columns_by_source) if columns_by_source else {}
    )
    retrainer = retraining.ModelRetrainer(
        workspace.store,
        workspace.registry,
        workspace.raw("bus_trips") if inbox and workspace.has_raw("bus") else None,
        other_sources,
        workspace.raw("holidays"),
        min_new_share=min_new_share,
    )
    retrainer.start(_resolve_inbox(workspace, "bus_trips", inbox)).awaitTermination()
    retrainer.catch_up()
    return workspace.store.read(retraining.DECISIONS_TABLE)
