"""Unified schema for bus, rail and air trips, with estimates for fields missing from a source."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.etl.mapping import SourceMapping, copied, derived, constant_rule
from tripmart.functions.numeric import case_when, recode
from tripmart.functions.text import route_name

# Heuristics for estimating the fares, seats and distances missing from rail and air records.
RAIL_FARE_PER_KM = 0.5
RAIL_MINIMUM_FARE = 30.0
RAIL_SEATS_ABOVE_KM = {1000: 800, 400: 500}
RAIL_SHORT_RUN_SEATS = 200
AIR_KM_PER_MINUTE = 8.5
AIR_SEATS_BY_TIER = {1: 250, 2: 160, 3: 72}
AIR_DEFAULT_SEATS = 160
# Length of the train name prefix used as the rail operator.
RAIL_OPERATOR_LENGTH = 20


def _estimate_rail_fare(distance: str) -> Column:
    return F.greatest(F.col(distance) * RAIL_FARE_PER_KM, F.lit(RAIL_MINIMUM_FARE))


def _estimate_rail_seats(distance: str) -> Column:
    return case_when(
        ((F.col(distance) > km, seats) for km, seats in RAIL_SEATS_ABOVE_KM.items()),
        RAIL_SHORT_RUN_SEATS,
    )


def _estimate_air_seats(tier: str) -> Column:
    return recode(F.col(tier), AIR_SEATS_BY_TIER, AIR_DEFAULT_SEATS)


def _occupancy_rate(passengers: str, seats: Column) -> Column:
    return F.least(100.0 * F.col(passengers) / seats, F.lit(100.0))


UNIFIED_TRIPS = SourceMapping(
    types={
        "transport_mode": "string",
        "row_id": "bigint",
        "trip_date": "date",
        "route": "string",
        "mode_type": "string",
        "operator": "string",
        "passengers": "double",
        "capacity": "double",
        "distance_km": "double",
        "fare_per_passenger": "double",
        "occupancy_rate": "double",
    },
    rules={
        "bus": {
            "transport_mode": constant_rule("Bus"),
            "row_id": copied("row_id"),
            "trip_date": copied("trip_date"),
            "route": copied("route"),
            "mode_type": copied("bus_type"),
            "operator": copied("depot"),
            "passengers": copied("passengers"),
            "capacity": copied("capacity"),
            "distance_km": copied("distance_km"),
            "fare_per_passenger": copied("fare_per_passenger"),
            "occupancy_rate": copied("occupancy_rate"),
        },
        "railways": {
            "transport_mode": constant_rule("Rail"),
            "row_id": copied("row_id"),
            "route": derived(route_name, "source_station", "destination_station"),
            "mode_type": copied("train_type"),
            "operator": derived(
                lambda name: F.substring(name, 1, RAIL_OPERATOR_LENGTH), "train_name"
            ),
            "passengers": copied("passengers"),
            "capacity": derived(_estimate_rail_seats, "distance_km"),
            "distance_km": copied("distance_km"),
            "fare_per_passenger": derived(_estimate_rail_fare, "distance_km"),
            "occupancy_rate": derived(
                lambda passengers, km: _occupancy_rate(
                    passengers, _estimate_rail_seats(km)
                ),
                "passengers",
                "distance_km",
            ),
        },
        "flights": {
            "transport_mode": constant_rule("Air"),
            "row_id": copied("row_id"),
            "trip_date": copied("date_of_journey"),
            "route": derived(route_name, "source_city", "destination_city"),
            "mode_type": copied("airline"),
            "operator": copied("airline"),
            "passengers": copied("passengers"),
            "capacity": derived(_estimate_air_seats, "airline_tier"),
            "distance_km": derived(
                lambda minutes: AIR_KM_PER_MINUTE * F.col(minutes), "duration_minutes"
            ),
            "fare_per_passenger": copied("price"),
            "occupancy_rate": derived(
                lambda passengers, tier: _occupancy_rate(
                    passengers, _estimate_air_seats(tier)
                ),
                "passengers",
                "airline_tier",
            ),
        },
    },
)
