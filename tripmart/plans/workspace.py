"""Resolve job inputs by reusing earlier jobs' outputs or deriving them from the raw tables on demand."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Collection, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.etl import merging
from tripmart.etl.bus import clean_bus
from tripmart.etl.flights import clean_flights, with_airline_tier
from tripmart.etl.mapping import NoSourcesError, SourceMapping
from tripmart.etl.rail import clean_rail
from tripmart.features import serving
from tripmart.features.columns import ENCODED_FEATURES, TARGET, TRIP_KEY
from tripmart.features.demand import TIMELINE_INPUTS
from tripmart.features.matrix import (
    CODES_TABLE,
    MATRIX_SUMMARY,
    CategoryEncodings,
    DemandStatistics,
    TrainingMatrix,
    build_imputed_features,
    load_matrix,
    store_matrix,
)
from tripmart.features.timeline import (
    Timeline,
    build_timeline,
    build_coarse_timeline,
    assign_trip_dates,
)
from tripmart.features.unified import UNIFIED_TRIPS
from tripmart.forecast.categories import DemandThresholds
from tripmart.forecast.metrics import accuracy_by_split_and_mode
from tripmart.forecast.models import DemandModel
from tripmart.forecast.registry import ModelRegistry
from tripmart.forecast.scoring import score_trips
from tripmart.forecast.training import BOOST_FAMILIES, RIDGE, train_boosted, train_ridge
from tripmart.mining import anomalies
from tripmart.mining.clusters import cluster_routes
from tripmart.mining.routes import PROFILE_INPUT_COLUMNS, route_profiles
from tripmart.operators.codes import build_codes
from tripmart.session import run_concurrently
from tripmart.sources import filesystem
from tripmart.sources.scratch import create_scratch_dir, stage
from tripmart.sources.store import TableStore
from tripmart.sources.tables import (
    SOURCE_TO_TABLE,
    read_table,
    table_exists,
    table_path,
)
from tripmart.warehouse.facts import TRIP_FACT_MAPPING

log = logging.getLogger(__name__)

SOURCES = tuple(SOURCE_TO_TABLE)
CLEANERS = {"bus": clean_bus, "railways": clean_rail, "flights": clean_flights}
CLEAN_TABLES = {"bus": "bus_clean", "railways": "rail_clean", "flights": "flight_clean"}
PREDICTIONS_TABLE = "batch_predictions"
METRICS_TABLE = "forecast_metrics"
CLUSTERS_TABLE = "route_clusters"
ANOMALIES_TABLE = "trip_anomalies"
DEFAULT_TREE_MODEL = "boost_a"


class Workspace:
    """A job's access to the raw tables in ``data_dir`` and the derived datasets in ``output_dir``.

    The ``write_*`` methods always recompute and write a dataset, recording its source versions as lineage.
    Their unprefixed counterparts reuse the stored dataset unless a source has changed. With
    ``stored_sources_only``, each source is read from its last cleaned version and treated as missing if it
    has never been cleaned.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        *,
        warehouse_dir: str | None = None,
        stored_sources_only: bool = False,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self._stored_sources_only = stored_sources_only
        self._output = TableStore(
            spark, output_dir or create_scratch_dir(spark, "output").path
        )
        versions = {
            source: version
            for source in SOURCES
            if (version := self._source_version(source))
        }
        self.store = self._output.made_from(versions)
        self.warehouse = (
            TableStore(spark, warehouse_dir, versions)
            if warehouse_dir
            else self.store.child("warehouse")
        )
        self.registry = ModelRegistry(self.store.child("models"))
        self._clean: dict[str, DataFrame] = {}
        self._timeline: Timeline | None = None
        self._matrix: TrainingMatrix | None = None

    # Sources

    def raw(self, table: str) -> DataFrame:
        """Read a raw table from ``data_dir``. Source tables include any merged incremental loads."""
        if (
            table in SOURCE_TO_TABLE.values()
            and (merged_table := self.merged(table)).exists()
        ):
            return merged_table.raw_rows()
        return read_table(self.spark, self.data_dir, table)

    def merged(self, table: str) -> merging.MergedTable:
        return merging.MergedTable(self._output, self.data_dir, table)

    def has_raw(self, source: str) -> bool:
        table = SOURCE_TO_TABLE[source]
        return (
            table_exists(self.spark, self.data_dir, table)
            or self.merged(table).exists()
        )

    def _raw_version(self, source: str) -> str:
        table = SOURCE_TO_TABLE[source]
        fingerprint = filesystem.get_path_fingerprint(
            self.spark, table_path(self.data_dir, table)
        )
        return "+".join(filter(None, [fingerprint, self.merged(table).version()]))

    def _source_version(self, source: str) -> str | None:
        raw_version = None if self._stored_sources_only else self._raw_version(source)
        return raw_version or self._output.recorded_inputs(CLEAN_TABLES[source]).get(
            source
        )

    def store_of_source(self, source: str) -> TableStore:
        """Return the store for datasets derived from a single raw source."""
        return self._output.made_from({source: self._raw_version(source)})

    def has_source(self, source: str) -> bool:
        return self.store.exists(CLEAN_TABLES[source]) or (
            not self._stored_sources_only and self.has_raw(source)
        )

    def clean_table(self, source: str, columns: Collection[str]) -> DataFrame:
        """Return a source's clean table with at least ``columns``, computing only those if it is missing or stale."""
        if source not in self._clean or not set(columns) <= set(
            self._clean[source].columns
        ):
            name = CLEAN_TABLES[source]
            cleaned_version = self.store.recorded_inputs(name).get(source)
            is_current = (
                cleaned_version is not None
                and cleaned_version == self.store.inputs.get(source)
            )
            self._clean[source] = (
                self.store.read(name)
                if is_current
                else self._clean_from_raw(source, columns)
            )
        return self._clean[source]

    def _clean_from_raw(self, source: str, columns: Collection[str]) -> DataFrame:
        raw_df = self.raw(SOURCE_TO_TABLE[source])
        if "airline_tier" in columns:
            return with_airline_tier(
                clean_flights(raw_df, {*columns, "airline"}).table,
                self.raw("airline_tiers"),
            )
        return CLEANERS[source](raw_df, columns).table

    def clean_tables(
        self, columns: Mapping[str, Collection[str]]
    ) -> dict[str, DataFrame]:
        """Return the clean table for each source in ``columns``. Skip missing sources; raise if all are missing."""
        available = [source for source in columns if self.has_source(source)]
        if not available:
            raise NoSourcesError(
                f"none of the sources is present: {', '.join(columns)}"
            )
        for source in columns.keys() - available:
            log.warning("skipping the absent source '%s'", source)
        tables = run_concurrently(
            self.spark,
            *[
                partial(self.clean_table, source, columns[source])
                for source in available
            ],
        )
        return dict(zip(available, tables))

    def mapped(
        self,
        mapping: SourceMapping,
        columns: Collection[str],
        sources: Collection[str] = SOURCES,
    ) -> DataFrame:
        clean_dfs = self.clean_tables(
            {source: mapping.inputs(source, columns) for source in sources}
        )
        return mapping.apply(clean_dfs, columns)

    def facts(self, *columns: str, source: str | None = None) -> DataFrame:
        """Select trip fact columns for one source or all, reading from the warehouse if it is up to date."""
        if not self.warehouse.is_current("fact_transport"):
            return self.mapped(
                TRIP_FACT_MAPPING, columns, [source] if source else SOURCES
            )
        facts_df = self.warehouse.read("fact_transport")
        return (
            facts_df.filter(F.col("source_dataset") == source) if source else facts_df
        ).select(*columns)

    def trips(self, *columns: str) -> DataFrame:
        """Select columns from the unified trips, always including the trip key."""
        return self.mapped(UNIFIED_TRIPS, {*TRIP_KEY, *columns})

    def share_cleaning(self, *columns: str) -> None:
        """Clean these trip columns once up front so that concurrent builds can reuse the result."""
        self.trips(*columns)

    # Features

    def timeline(self, *columns: str) -> Timeline:
        """Return the trips in chronological order, with at least ``columns``."""
        if self._timeline is None or not set(columns) <= set(
            self._timeline.trips.columns
        ):
            self._timeline = build_timeline(self.trips("trip_date", *columns))
        return self._timeline

    def splits(self, *columns: str) -> Timeline:
        """Return the trips labelled by split, avoiding a sort for jobs that do not need exact ordering."""
        return build_coarse_timeline(self.trips("trip_date", *columns))

    def write_codes(self) -> CategoryEncodings:
        trips_df = assign_trip_dates(self.trips("trip_date", *ENCODED_FEATURES))
        version = uuid.uuid4().hex
        return CategoryEncodings(
            version,
            self._also_from(codes=version).replace(
                CODES_TABLE, build_codes(trips_df, list(ENCODED_FEATURES))
            ),
        )

    def codes(self) -> CategoryEncodings:
        if not self.store.is_current(CODES_TABLE):
            return self.write_codes()
        return CategoryEncodings(
            self.store.recorded_inputs(CODES_TABLE)["codes"],
            self.store.read(CODES_TABLE),
        )

    def write_matrix(self) -> TrainingMatrix:
        def compute_train_stats() -> DemandStatistics:
            return DemandStatistics.of(self.timeline(*TIMELINE_INPUTS).split("train"))

        self.share_cleaning(*TIMELINE_INPUTS)
        train_stats, encodings, holidays_df = run_concurrently(
            self.spark, compute_train_stats, self.codes, partial(self.raw, "holidays")
        )
        imputed_features = build_imputed_features(
            self.timeline(*TIMELINE_INPUTS), encodings, holidays_df, train_stats
        )
        self._matrix = store_matrix(
            self._also_from(codes=encodings.version), imputed_features, encodings
        )
        log.info("training matrix: %s", self.store.read_document(MATRIX_SUMMARY))
        return self._matrix

    def _has_matrix(self) -> bool:
        """Check for a stored matrix built from the current sources and the stored category encodings."""
        encodings_version = self.store.recorded_inputs(CODES_TABLE).get("codes", "")
        return self._also_from(codes=encodings_version).is_current(MATRIX_SUMMARY)

    @property
    def matrix(self) -> TrainingMatrix:
        if self._matrix is None:
            self._matrix = (
                load_matrix(self.store, self.codes())
                if self._has_matrix()
                else self.write_matrix()
            )
        return self._matrix

    def modelled_trips(self, *columns: str) -> DataFrame:
        """Return the timeline rows, reusing the stored matrix if available to avoid cleaning and sorting again."""
        return (
            self.matrix.rows
            if self._matrix or self._has_matrix()
            else self.timeline(*columns).trips
        )

    def thresholds(self) -> DemandThresholds:
        has_cached_trips = self._matrix or self._timeline or self._has_matrix()
        trips_df = (
            self.modelled_trips(TARGET)
            if has_cached_trips
            else self.splits(TARGET).trips
        )
        return DemandThresholds.calibrate(trips_df.filter("split = 'train'"))

    def write_route_history(self) -> serving.RouteHistory:
        return serving.store_route_history(
            self.store, self.modelled_trips("route", TARGET)
        )

    def route_history(self) -> serving.RouteHistory:
        is_current = self.store.is_current(serving.ROUTE_HISTORY_TABLE)
        return (
            serving.load_route_history(self.store)
            if is_current
            else self.write_route_history()
        )

    def write_demand_means(self) -> dict[str, DataFrame]:
        return serving.store_demand_means(
            self.store, self.modelled_trips("route", "mode_type", TARGET)
        )

    def demand_means(self) -> dict[str, DataFrame]:
        is_current = all(map(self.store.is_current, serving.MEAN_KEYS))
        return (
            {name: self.store.read(name) for name in serving.MEAN_KEYS}
            if is_current
            else self.write_demand_means()
        )

    def request_lookups(self, *loaders: Callable[[], Any]) -> list[Any]:
        """Load thresholds, history, means or encodings concurrently, building missing ones from a shared timeline."""
        self.modelled_trips(*ENCODED_FEATURES, TARGET)
        return run_concurrently(self.spark, *loaders)

    # Models, predictions and metrics

    def model(self, name: str | None) -> DemandModel:
        """Load the named model. Defaults to the linear baseline, training it first if necessary."""
        if name is None and not self.registry.exists(RIDGE):
            self.registry.save(train_ridge(self.matrix))
        return self.registry.load(name or RIDGE)

    def tree_model(self, name: str | None) -> DemandModel:
        """Load the named model. Defaults to ``DEFAULT_TREE_MODEL``, training it first if necessary."""
        if name is None and not self.registry.exists(DEFAULT_TREE_MODEL):
            self.registry.save(
                *train_boosted(
                    self.matrix,
                    {DEFAULT_TREE_MODEL: BOOST_FAMILIES[DEFAULT_TREE_MODEL]},
                )
            )
        return self.registry.load(name or DEFAULT_TREE_MODEL)

    def write_predictions(self, model_name: str | None = None) -> DataFrame:
        model = self.model(model_name)
        predictions_df = score_trips(self.matrix, model, self.thresholds())
        return self._also_from(model=model_name or RIDGE).replace(
            PREDICTIONS_TABLE, predictions_df
        )

    def predictions(self) -> DataFrame:
        """Return the stored predictions, rescoring with the same model if the trips have changed."""
        model_name = self.store.recorded_inputs(PREDICTIONS_TABLE).get("model")
        return self._stored(
            PREDICTIONS_TABLE, partial(self.write_predictions, model_name)
        )

    def _metrics_store(self) -> TableStore:
        return self._also_from(predictions=self.store.version(PREDICTIONS_TABLE))

    def write_metrics(self) -> DataFrame:
        metrics_df = accuracy_by_split_and_mode(self.predictions())
        return self._metrics_store().replace(METRICS_TABLE, metrics_df)

    def metrics(self) -> DataFrame:
        return (
            self.store.read(METRICS_TABLE)
            if self._metrics_store().is_current(METRICS_TABLE)
            else self.write_metrics()
        )

    # Data mining

    def route_profiles(self) -> DataFrame:
        """Compute route profiles and stage them for reuse across multiple passes."""
        return stage(route_profiles(self.trips(*PROFILE_INPUT_COLUMNS)))

    def write_clusters(self, num_clusters: int | None = None) -> DataFrame:
        return self.store.replace(
            CLUSTERS_TABLE, cluster_routes(self.route_profiles(), num_clusters)
        )

    def clusters(self) -> DataFrame:
        return self._stored(CLUSTERS_TABLE, self.write_clusters)

    def write_anomalies(
        self, contamination: float = anomalies.CONTAMINATION
    ) -> DataFrame:
        trips_df = self.trips(*anomalies.TRIP_COLUMNS)
        return self.store.replace(
            ANOMALIES_TABLE, anomalies.score_anomalies(trips_df, contamination)
        )

    def anomalies(self) -> DataFrame:
        return self._stored(ANOMALIES_TABLE, self.write_anomalies)

    def mining_and_metrics(self) -> list[DataFrame]:
        """Return clusters, anomalies and metrics, building missing ones concurrently from a single cleaning pass."""
        if not all(
            map(self.store.is_current, (CLUSTERS_TABLE, ANOMALIES_TABLE, METRICS_TABLE))
        ):
            self.share_cleaning(*UNIFIED_TRIPS.types)
        return run_concurrently(self.spark, self.clusters, self.anomalies, self.metrics)

    def _also_from(self, **inputs: str) -> TableStore:
        return self.store.made_from({**self.store.inputs, **inputs})

    def _stored(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return self.store.read(name) if self.store.is_current(name) else build()
