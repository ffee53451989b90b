"""Per-route demand profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.features.columns import ROUTE_KEY
from tripmart.operators.spread import compute_column_stats

_PROFILE_AGGREGATES = {
    "avg_passengers": "avg(passengers)",
    "max_passengers": "max(passengers)",
    "min_passengers": "min(passengers)",
    "std_passengers": "if(min(passengers) < max(passengers), stddev_samp(passengers), 0d)",
    "trip_count": "count(*)",
    "avg_occupancy": "coalesce(avg(occupancy_rate), 0d)",
    "avg_distance_km": "coalesce(avg(distance_km), 0d)",
    "avg_fare": "coalesce(avg(fare_per_passenger), 0d)",
}
PROFILE_INPUT_COLUMNS = (
    *ROUTE_KEY,
    "passengers",
    "occupancy_rate",
    "distance_km",
    "fare_per_passenger",
)
PROFILE_COLUMNS = tuple(_PROFILE_AGGREGATES)
SCALED_PROFILE_COLUMNS = tuple(f"z_{name}" for name in PROFILE_COLUMNS)


def route_profiles(trips_df: DataFrame) -> DataFrame:
    """Aggregate unified trips into ``PROFILE_COLUMNS`` per mode and route. The result contains no nulls."""
    return trips_df.groupBy(*ROUTE_KEY).agg(
        *[
            F.expr(f"{aggregate} AS {name}")
            for name, aggregate in _PROFILE_AGGREGATES.items()
        ]
    )


def with_scaled_profile(profiles_df: DataFrame) -> DataFrame:
    """Add ``SCALED_PROFILE_COLUMNS`` as z-scores over all routes, so no feature's scale dominates distances."""
    column_stats = compute_column_stats(profiles_df, PROFILE_COLUMNS)
    return profiles_df.selectExpr(
        "*",
        *[
            f"{stats.centred(name)} / {stats.deviation or 1.0!r}d AS z_{name}"
            for name, stats in column_stats.items()
        ],
    )
