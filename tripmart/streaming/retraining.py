"""Retraining the demand model as bus trips arrive."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.etl.bus import clean_bus
from tripmart.features.columns import ENCODED_FEATURES
from tripmart.features.demand import TIMELINE_INPUTS
from tripmart.features.matrix import (
    CategoryEncodings,
    DemandStatistics,
    TrainingMatrix,
    build_imputed_features,
    summarise_matrix,
)
from tripmart.features.serving import store_demand_means, store_route_history
from tripmart.features.timeline import Timeline, build_timeline
from tripmart.features.unified import UNIFIED_TRIPS
from tripmart.forecast.metrics import evaluate_models
from tripmart.forecast.models import DemandModel
from tripmart.forecast.registry import ModelRegistry
from tripmart.forecast.training import train_ridge
from tripmart.operators.codes import build_codes, extend_codes
from tripmart.session import run_concurrently
from tripmart.sources.scratch import scratch_scope, stage
from tripmart.sources.store import TableStore
from tripmart.sources.tables import create_literal_df
from tripmart.streaming.arrivals import FileStreamSource

INGESTED_TRIPS_TABLE = "retraining_bus_trips"
DECISIONS_TABLE = "retraining_decisions"

_DECISION_SCHEMA = (
    "batch_id bigint, arrived_rows bigint, unlearned_rows bigint, trips bigint, compared_trips bigint, "
    "candidate_name string, candidate_mae double, incumbent_name string, incumbent_mae double, promoted boolean"
)


class RetrainingDecision(NamedTuple):
    """Retraining outcome of a micro-batch. If no candidate was trained, only the batch id and row counts are set."""

    batch_id: int
    arrived_rows: int
    unlearned_rows: int
    trips: int | None = None
    compared_trips: int | None = None
    candidate_name: str | None = None
    candidate_mae: float | None = None
    incumbent_name: str | None = None
    incumbent_mae: float | None = None
    promoted: bool = False


@dataclass(frozen=True)
class ModelRetrainer:
    """Train a candidate on ``stored_trips`` plus all ingested trips, and promote it only if it outperforms the incumbent.

    Both models are evaluated, each with its own category encodings, on trips dated after the later of their
    training cutoffs. A late trip changes the history of all subsequent trips, so features are rebuilt for
    every candidate. To limit that cost, set ``min_new_share`` to defer retraining until more than that fraction
    of the ingested rows is new; ``catch_up`` then retrains to include any remaining rows.
    """

    store: TableStore
    registry: ModelRegistry
    stored_trips: DataFrame | None
    other_sources: Mapping[str, DataFrame]
    holidays: DataFrame
    train: Callable[[TrainingMatrix, str], DemandModel] = train_ridge
    min_new_share: float = 0.0

    def start(self, source: FileStreamSource) -> StreamingQuery:
        self._promote(self._last_decision())
        return source.start(
            DECISIONS_TABLE, source.read(self.store.spark), self.store, self._on_batch
        )

    def catch_up(self) -> None:
        """Retrain if any rows were ingested since the last training run. Call this after the stream has stopped."""
        if (decision := self._last_decision()).unlearned_rows:
            self._decide(decision, refit=True)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        previous = self._last_decision()
        if previous.batch_id != batch_id:
            new_row_count = self.store.append_batch(
                INGESTED_TRIPS_TABLE, batch_df, batch_id
            ).count()
            pending = RetrainingDecision(
                batch_id,
                previous.arrived_rows + new_row_count,
                previous.unlearned_rows + new_row_count,
            )
            self._decide(
                pending,
                refit=pending.unlearned_rows
                > self.min_new_share * pending.arrived_rows,
            )

    def _decide(self, pending: RetrainingDecision, refit: bool) -> None:
        """Commit the decision together with its model's serving tables, and only then apply any promotion."""
        with scratch_scope(), self.store.together() as transaction:
            decision = self._challenge(pending, transaction) if refit else pending
            decision_df = create_literal_df(
                self.store.spark, [decision], _DECISION_SCHEMA
            )
            transaction.append_batch(DECISIONS_TABLE, decision_df, decision.batch_id)
        self._promote(decision)

    def _promote(self, decision: RetrainingDecision) -> None:
        """Promote a winning candidate. Idempotent across restarts: it replaces only the incumbent it was compared with."""
        if decision.promoted and self.registry.best_name() == decision.incumbent_name:
            self.registry.promote(decision.candidate_name)

    def _last_decision(self) -> RetrainingDecision:
        if not self.store.exists(DECISIONS_TABLE):
            return RetrainingDecision(batch_id=-1, arrived_rows=0, unlearned_rows=0)
        latest_path = self.store.newest_folder(DECISIONS_TABLE)
        return RetrainingDecision(
            *self.store.spark.read.schema(_DECISION_SCHEMA).parquet(latest_path).first()
        )

    def _challenge(
        self, pending: RetrainingDecision, transaction: TableStore
    ) -> RetrainingDecision:
        raw_df = self.store.read(INGESTED_TRIPS_TABLE)
        raw_df = (
            raw_df
            if self.stored_trips is None
            else raw_df.unionByName(self.stored_trips)
        )
        bus_df = clean_bus(raw_df, UNIFIED_TRIPS.inputs("bus", TIMELINE_INPUTS)).table
        timeline = build_timeline(
            UNIFIED_TRIPS.apply({"bus": bus_df, **self.other_sources}, TIMELINE_INPUTS)
        )
        if not timeline.sizes.train:
            return pending

        incumbent = self.registry.load() if self.registry.exists() else None
        matrix = self._matrix(timeline, incumbent)
        candidate = self.train(matrix, f"candidate_{pending.batch_id}")
        self.registry.save(
            candidate,
            evaluate_models([candidate], matrix.split("val", "test"))[candidate.name],
        )
        cutoff_date = max(
            model.origin.last_day or "" for model in (candidate, incumbent) if model
        )
        candidate_metrics = _evaluate_after_date(cutoff_date, candidate, matrix)
        incumbent_metrics = (
            _evaluate_after_date(cutoff_date, incumbent, matrix) if incumbent else {}
        )
        promoted = (
            incumbent is None
            or bool(candidate_metrics)
            and candidate_metrics["mae"] < incumbent_metrics["mae"]
        )
        if promoted:
            run_concurrently(
                self.store.spark,
                lambda: store_route_history(transaction, matrix.rows),
                lambda: store_demand_means(transaction, matrix.rows),
            )
        return pending._replace(
            unlearned_rows=0,
            trips=timeline.sizes.total,
            compared_trips=candidate_metrics.get("trips", 0),
            candidate_name=candidate.name,
            candidate_mae=candidate_metrics.get("mae"),
            incumbent_name=incumbent.name if incumbent else None,
            incumbent_mae=incumbent_metrics.get("mae"),
            promoted=promoted,
        )

    def _matrix(
        self, timeline: Timeline, incumbent: DemandModel | None
    ) -> TrainingMatrix:
        def stage_category_codes() -> DataFrame:
            if incumbent:
                return stage(
                    extend_codes(
                        incumbent.origin.codes.table,
                        timeline.trips,
                        list(ENCODED_FEATURES),
                    )
                )
            return stage(build_codes(timeline.trips, list(ENCODED_FEATURES)))

        codes_df, train_stats = run_concurrently(
            self.store.spark,
            stage_category_codes,
            lambda: DemandStatistics.of(timeline.split("train")),
        )
        encodings = CategoryEncodings(uuid.uuid4().hex, codes_df)
        features_df = stage(
            build_imputed_features(timeline, encodings, self.holidays, train_stats)
        )
        return TrainingMatrix.of(features_df, summarise_matrix(features_df), encodings)


def _evaluate_after_date(
    cutoff_date: str, model: DemandModel, matrix: TrainingMatrix
) -> dict:
    """Return the model's metrics on trips after ``cutoff_date``, or an empty dict if there are no such trips."""
    holdout_df = matrix.coded_with(model.origin.codes).rows.filter(
        F.col("trip_date") > F.lit(cutoff_date).cast("date")
    )
    return evaluate_models([model], holdout_df.withColumn("split", F.lit("later")))[
        model.name
    ].get("later", {})
