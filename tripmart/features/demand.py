"""Per-trip feature tables: calendar fields, encoded categories and demand history from earlier trips only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.features.columns import (
    CALENDAR_FEATURES,
    ENCODED_FEATURES,
    FEATURES,
    WINDOW_FEATURES,
    ROUTE_KEY,
    TARGET,
    TRIP_KEY,
)
from tripmart.features.holidays import with_holidays
from tripmart.features.recent import LONG_WINDOW, compute_window_features
from tripmart.features.timeline import Timeline
from tripmart.functions.calendar import calendar_fields
from tripmart.functions.modes import MODES, encode_mode
from tripmart.operators.blocks import coalesce_buckets, join_in_buckets
from tripmart.operators.codes import build_codes, get_column_codes, with_codes
from tripmart.operators.history import lag_column_names, with_history, with_slices
from tripmart.operators.skew import find_hot_keys, two_scan_lookup_join
from tripmart.session import run_concurrently
from tripmart.sources.scratch import stage

FALLBACK_FARE = 5000.0
TRIP_COLUMNS = (*TRIP_KEY, "trip_date", "route", "mode_type", "split", TARGET)
# The chronological row number, and the only categorical column not already in TRIP_COLUMNS.
METADATA_COLUMNS = ("trip_no", "operator")
# Columns of the unified trips required to compute the features.
TIMELINE_INPUTS = (
    *TRIP_KEY,
    "trip_date",
    *ENCODED_FEATURES,
    TARGET,
    "capacity",
    "distance_km",
    "fare_per_passenger",
)

_FEATURE_TABLE_COLUMNS = (*TRIP_COLUMNS, *FEATURES, *METADATA_COLUMNS)
_BUS_ENCODED_FEATURES = {
    "route": "route_encoded",
    "bus_type": "bus_type_encoded",
    "depot": "depot_encoded",
}
BUS_FEATURE_INPUTS = (*_BUS_ENCODED_FEATURES, "trip_date", TARGET)


def _with_demand_history(
    df: DataFrame,
    base_df: DataFrame,
    row_count: int,
    partition_columns: Sequence[str],
    service_column: str,
    service_label: str,
    service_lookup: DataFrame | None = None,
    route_lookup: DataFrame | None = None,
) -> DataFrame:
    """Add all history features to ``df``, shuffling once by service type and once by route.

    Each shuffle also joins the corresponding lookup table. ``base_df`` is the cheap-to-scan table that ``df``
    is derived from. History is computed separately for each combination of ``partition_columns``.
    """
    df, base_df = (
        table.withColumn("month_num", F.month("trip_date")) for table in (df, base_df)
    )
    service_hot_keys, route_hot_keys = run_concurrently(
        df.sparkSession,
        lambda: find_hot_keys(base_df, [*partition_columns, service_column], row_count),
        lambda: find_hot_keys(base_df, [*partition_columns, "route"], row_count),
    )
    service_means = {f"{service_label}_hist_mean": []}
    route_means = {
        "route_hist_mean": [],
        "route_month_mean": ["month_num"],
        f"route_{service_label}_mean": [service_column],
    }
    common_kwargs = {"position": "trip_no", "value": TARGET, "seed_source": base_df}
    by_service = with_history(
        df,
        service_hot_keys,
        means=service_means,
        entries=service_lookup,
        **common_kwargs,
    )
    by_service = coalesce_buckets(by_service, row_count)
    by_route = with_history(
        by_service,
        route_hot_keys,
        means=route_means,
        lags=LONG_WINDOW,
        entries=route_lookup,
        **common_kwargs,
    )
    return by_route.withColumns(
        compute_window_features(lag_column_names(LONG_WINDOW))
        | calendar_fields("trip_date")
    )


def _join_and_coalesce(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, left_rows: int
) -> DataFrame:
    return coalesce_buckets(
        join_in_buckets(left, right, keys, how, left_rows), left_rows
    )


def _features(
    timeline: Timeline, codes: DataFrame, holidays: DataFrame, route_lookup: DataFrame
) -> DataFrame:
    """Return trips with all features and the columns of ``route_lookup``, which holds route codes by ``ROUTE_KEY``."""
    trips = timeline.trips.select(*TIMELINE_INPUTS, "trip_no", "split")
    operator_codes = get_column_codes(codes, "operator", ENCODED_FEATURES["operator"])
    service_codes = _explode_codes_by_mode(codes, "mode_type")
    trips = two_scan_lookup_join(
        trips, operator_codes, ["operator"], _join_and_coalesce
    )
    trips = with_holidays(trips, "trip_date", holidays).drop("holiday_name")
    features_df = _with_demand_history(
        trips,
        timeline.trips,
        timeline.sizes.total,
        ["transport_mode"],
        "mode_type",
        "modetype",
        service_codes,
        route_lookup,
    ).fillna(-1, [ENCODED_FEATURES["mode_type"], ENCODED_FEATURES["operator"]])
    return features_df.withColumns(
        {
            "fare_per_passenger": F.coalesce(
                "fare_per_passenger", F.lit(FALLBACK_FARE)
            ),
            "transport_mode_encoded": encode_mode(F.col("transport_mode")),
        }
    )


def _explode_codes_by_mode(codes: DataFrame, column: str) -> DataFrame:
    return get_column_codes(codes, column, ENCODED_FEATURES[column]).withColumn(
        "transport_mode", F.explode(F.lit(list(MODES)))
    )


def build_demand_features(
    timeline: Timeline, codes: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Return ``TRIP_COLUMNS``, ``FEATURES`` and ``METADATA_COLUMNS`` for all trips.

    History features are null when there are too few earlier trips.
    """
    return _features(
        timeline, codes, holidays, _explode_codes_by_mode(codes, "route")
    ).select(*_FEATURE_TABLE_COLUMNS)


def build_features_and_medians(
    timeline: Timeline, codes: DataFrame, holidays: DataFrame, route_medians: DataFrame
) -> DataFrame:
    """Return the demand features plus ``route_median``, which is added in the same join as the route code."""
    route_lookup = stage(
        _explode_codes_by_mode(codes, "route").join(
            route_medians, list(ROUTE_KEY), "left"
        )
    )
    return _features(timeline, codes, holidays, route_lookup).select(
        *_FEATURE_TABLE_COLUMNS, "route_median"
    )


def _with_trip_sort_key(bus_trips: DataFrame) -> tuple[DataFrame, int]:
    """Return the trips with their sort key as ``trip_no``, and the row count.

    Window functions order by this key, so no global sort is needed.
    """
    row_count = bus_trips.count()
    # Monotonic in (trip_date, row_id): the row_id term stays below 0.5, so it only breaks ties within a day.
    numeric_sort_key = (
        F.unix_date("trip_date")
        + F.signum("row_id") * F.log1p(F.abs(F.col("row_id").cast("double"))) / 100
    )
    return (
        with_slices(bus_trips, numeric_sort_key, row_count).withColumn(
            "trip_no", F.struct("trip_date", "row_id")
        ),
        row_count,
    )


def build_bus_features(bus_trips: DataFrame, holidays: DataFrame) -> DataFrame:
    """Build the bus-only feature table from cleaned bus trips."""
    bus_trips = bus_trips.select("row_id", *BUS_FEATURE_INPUTS)
    (keyed_df, row_count), codes = run_concurrently(
        bus_trips.sparkSession,
        lambda: _with_trip_sort_key(bus_trips),
        lambda: build_codes(bus_trips, list(_BUS_ENCODED_FEATURES)),
    )
    trips = with_holidays(
        with_codes(keyed_df, codes, _BUS_ENCODED_FEATURES, in_blocks=False),
        "trip_date",
        holidays,
    )
    return _with_demand_history(
        trips, keyed_df, row_count, [], "bus_type", "bustype"
    ).select(
        *bus_trips.columns,
        *CALENDAR_FEATURES,
        *WINDOW_FEATURES,
        "route_hist_mean",
        "bustype_hist_mean",
        "route_month_mean",
        "route_bustype_mean",
        *_BUS_ENCODED_FEATURES.values(),
    )


def with_recent_bus_history(bus_trips: DataFrame) -> DataFrame:
    """Add only the per-route lag and rolling features to cleaned bus trips."""
    keyed_df, row_count = _with_trip_sort_key(bus_trips)
    route_hot_keys = find_hot_keys(keyed_df, ["route"], row_count)
    lagged_df = with_history(
        keyed_df,
        route_hot_keys,
        position="trip_no",
        value=TARGET,
        means={},
        lags=LONG_WINDOW,
    )
    return lagged_df.withColumns(
        compute_window_features(lag_column_names(LONG_WINDOW))
    ).select(*bus_trips.columns, *WINDOW_FEATURES)
