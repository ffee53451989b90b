"""Pre-aggregated trip history for scoring, and feature lookups for forecast requests."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.features.columns import MEAN_FEATURES, WINDOW_FEATURES, ROUTE_KEY, TARGET
from tripmart.features.matrix import CategoryEncodings, DemandStatistics
from tripmart.features.recent import LONG_WINDOW, compute_window_features_from_array
from tripmart.functions.calendar import calendar_fields
from tripmart.functions.modes import encode_mode
from tripmart.operators.blocks import (
    BATCH_ROWS,
    apply_to_buckets,
    choose_bucket_count,
    compute_group_ids,
    join_in_buckets,
)
from tripmart.operators.history import get_latest_per_group
from tripmart.operators.skew import lookup_join
from tripmart.session import run_concurrently
from tripmart.sources.store import TableStore

ROUTE_HISTORY_TABLE = "route_history"
NETWORK_DEMAND = "network_demand"
WHAT_IF_STDDEV = 5.0

# Mean-demand tables and their join keys. Each route row stores its means by month and service type in map columns.
SERVICE_MEANS = "service_means"
ROUTE_MEANS = "route_means"
MEAN_KEYS = {SERVICE_MEANS: ("transport_mode", "mode_type"), ROUTE_MEANS: ROUTE_KEY}
_MEAN_MAPS = {"month_means": "month_num", "service_means": "mode_type"}


@dataclass(frozen=True)
class RouteHistory:
    """Persisted history with one row per route, and network-wide fallback statistics for unseen routes."""

    routes: DataFrame
    median: float
    deviation: float


def build_route_history(trips: DataFrame, route_medians: DataFrame) -> DataFrame:
    """Aggregate timeline trips into each route's overall demand and the window features for its next trip."""
    route_stats = trips.groupBy(*ROUTE_KEY).agg(
        F.count("*").alias("trips"),
        F.max("trip_date").alias("last_date"),
        F.avg(TARGET).alias("route_mean"),
    )
    latest_trips = get_latest_per_group(
        trips, ROUTE_KEY, ["trip_no"], [TARGET], LONG_WINDOW
    )
    return (
        route_stats.join(latest_trips, list(ROUTE_KEY))
        .join(route_medians, list(ROUTE_KEY))
        .withColumns(compute_window_features_from_array("latest", TARGET))
        .select(
            *ROUTE_KEY,
            "trips",
            "last_date",
            *WINDOW_FEATURES,
            "route_mean",
            "route_median",
        )
    )


def store_route_history(store: TableStore, trips: DataFrame) -> RouteHistory:
    network_stats = DemandStatistics.of(trips)
    store.write_document(
        NETWORK_DEMAND,
        {"median": network_stats.median, "deviation": network_stats.deviation},
    )
    routes = store.replace(
        ROUTE_HISTORY_TABLE, build_route_history(trips, network_stats.route_medians)
    )
    return RouteHistory(routes, network_stats.median, network_stats.deviation)


def load_route_history(store: TableStore) -> RouteHistory:
    return RouteHistory(
        store.read(ROUTE_HISTORY_TABLE), **store.read_document(NETWORK_DEMAND)
    )


def build_route_means(trips: DataFrame) -> DataFrame:
    """Return each route's mean demand by month and by service type, as two map columns."""
    group_keys = [*ROUTE_KEY, *_MEAN_MAPS.values()]
    sum_columns = ["total", "size"]

    def sum_by_keys(table: pa.Table, keys: list[str] = group_keys) -> pa.Table:
        sums = table.group_by(keys, use_threads=False).aggregate(
            [(name, "sum") for name in sum_columns]
        )
        return sums.rename_columns(
            {f"{name}_sum": name for name in sum_columns}
        ).select([*keys, *sum_columns])

    def build_mean_maps(bucket: pa.Table) -> list[pa.RecordBatch]:
        route_ids = compute_group_ids(bucket, ROUTE_KEY)
        routes = bucket.select(ROUTE_KEY).take(
            np.unique(route_ids, return_index=True)[1]
        )
        for name, key in _MEAN_MAPS.items():
            non_null_rows = bucket.append_column("route_no", [route_ids]).filter(
                bucket[key].is_valid()
            )
            aggregated = sum_by_keys(non_null_rows, ["route_no", key]).sort_by(
                [("route_no", "ascending"), (key, "ascending")]
            )
            offsets = np.searchsorted(
                aggregated["route_no"].to_numpy(), np.arange(len(routes) + 1)
            ).astype(np.int32)
            totals, counts = (aggregated[column].to_numpy() for column in sum_columns)
            means = pa.array(totals / counts, mask=counts == 0)
            routes = routes.append_column(
                name,
                pa.MapArray.from_arrays(
                    offsets, aggregated[key].combine_chunks(), means
                ),
            )
        return routes.to_batches(BATCH_ROWS)

    trips_with_month = trips.withColumn("month_num", F.month("trip_date"))
    demand_df = trips_with_month.selectExpr(
        *group_keys,
        f"double({TARGET}) AS total",
        f"bigint({TARGET} IS NOT NULL) AS size",
    )
    schema = demand_df.selectExpr(
        *ROUTE_KEY,
        *[f"map({key}, total) AS {name}" for name, key in _MEAN_MAPS.items()],
    ).schema
    num_buckets = choose_bucket_count(trips.sparkSession, trips.count())
    return apply_to_buckets(
        demand_df,
        F.xxhash64(*ROUTE_KEY),
        num_buckets,
        build_mean_maps,
        schema.toNullable(),
        combine=sum_by_keys,
    )


def store_demand_means(store: TableStore, trips: DataFrame) -> dict[str, DataFrame]:
    tables = {
        SERVICE_MEANS: trips.groupBy(*MEAN_KEYS[SERVICE_MEANS]).agg(
            F.avg(TARGET).alias("modetype_hist_mean")
        ),
        ROUTE_MEANS: build_route_means(trips),
    }
    return dict(
        zip(
            tables,
            run_concurrently(
                store.spark,
                *[partial(store.replace, *table) for table in tables.items()],
            ),
        )
    )


def with_route_history(
    requests: DataFrame, history: RouteHistory, key_source: DataFrame | None = None
) -> DataFrame:
    """Join the route history columns, and add non-null ``historical_median`` and ``sample_trips`` columns."""
    return lookup_join(
        requests, history.routes, ROUTE_KEY, key_source, join_in_buckets
    ).withColumns(
        {
            "historical_median": F.coalesce("route_median", F.lit(history.median)),
            "sample_trips": F.coalesce("trips", F.lit(0)),
        }
    )


def _to_trip_schema(requests: DataFrame) -> DataFrame:
    """Map request columns to the trip schema and add the features that need no lookup."""
    return requests.withColumns(
        {
            **calendar_fields("trip_date"),
            "transport_mode_encoded": encode_mode(F.col("transport_mode")),
            "mode_type": F.col("service_type"),
            "operator": F.col("depot"),
        }
    )


def _fill_window_features(median: Column, stddev: float) -> dict[str, Column]:
    fallbacks = dict.fromkeys(WINDOW_FEATURES, median) | {
        "rolling_std_7": F.lit(stddev)
    }
    return {name: F.coalesce(name, fallback) for name, fallback in fallbacks.items()}


def with_request_features(
    requests: DataFrame,
    history: RouteHistory,
    means: dict[str, DataFrame],
    codes: CategoryEncodings,
) -> DataFrame:
    """Add all model features to normalised requests, falling back to coarser aggregates where history is missing."""
    keyed_df = _to_trip_schema(requests)
    features_df = with_route_history(codes.applied_to(keyed_df), history, keyed_df)
    for name, table in means.items():
        features_df = lookup_join(
            features_df, table, MEAN_KEYS[name], keyed_df, join_in_buckets
        )
    network_median = F.lit(history.median)
    return features_df.withColumns(
        {
            **_fill_window_features(network_median, history.deviation),
            "route_hist_mean": F.coalesce("route_mean", network_median),
            "modetype_hist_mean": F.coalesce("modetype_hist_mean", network_median),
            "route_month_mean": F.coalesce(
                F.try_element_at("month_means", "month_num"),
                "route_mean",
                network_median,
            ),
            "route_modetype_mean": F.coalesce(
                F.try_element_at("service_means", "mode_type"),
                "route_mean",
                network_median,
            ),
        }
    )


def with_what_if_features(
    requests: DataFrame, history: RouteHistory, codes: CategoryEncodings | None
) -> DataFrame:
    """Add features for what-if scenarios, using the route median for historical means and missing window features.

    The exception is ``rolling_std_7``, which falls back to ``WHAT_IF_STDDEV``.
    """
    keyed_df = _to_trip_schema(requests)
    features_df = with_route_history(
        codes.applied_to(keyed_df) if codes else keyed_df, history, keyed_df
    )
    median = F.col("historical_median")
    return features_df.withColumns(
        _fill_window_features(median, WHAT_IF_STDDEV)
        | dict.fromkeys(MEAN_FEATURES, median)
    )
