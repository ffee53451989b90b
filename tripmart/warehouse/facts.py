"""The trip and prediction fact tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.etl.mapping import SourceMapping, copied, derived, constant_rule
from tripmart.functions.calendar import date_key
from tripmart.functions.numeric import recode
from tripmart.functions.text import route_name
from tripmart.operators.skew import lookup_join
from tripmart.warehouse.schema import DIMENSIONS, TABLE_SCHEMAS

DEFAULT_DATE_KEY = 20240101
BUS_OPERATOR = "Bus Operator"
FLIGHT_CLASS = "Economy"
RAIL_MODE = {"mode_name": "Railway", "sub_type": "Train", "operator": "Rail Operator"}
MODE_NAMES = {"Bus": "Bus", "Rail": RAIL_MODE["mode_name"], "Air": "Flight"}

# Arbitrary masks whose top three bits are pairwise distinct, even when one mask is inverted.
_SOURCE_XOR_MASKS = {
    "bus": 0,
    "railways": 0x2545F4914F6CDD1D,
    "flights": 0x5851F42D4C957F2D,
}


def fact_date_key(day: Column | str) -> Column:
    return F.coalesce(date_key(day), F.lit(DEFAULT_DATE_KEY))


# Maps source trips to the fact schema, before surrogate keys are added. Casts to integer types truncate.
TRIP_FACT_MAPPING = SourceMapping(
    types={
        name: data_type
        for name, data_type in TABLE_SCHEMAS["fact_transport"].items()
        if name not in ("fact_id", "route_key", "mode_key", "location_key")
    },
    rules={
        "bus": {
            "source_dataset": constant_rule("bus"),
            "row_id": copied("row_id"),
            "date_key": derived(date_key, "trip_date"),
            "route_name": copied("route"),
            "mode_name": constant_rule(MODE_NAMES["Bus"]),
            "sub_type": copied("bus_type"),
            "operator": constant_rule(BUS_OPERATOR),
            "location_name": copied("depot"),
            "passenger_count": copied("passengers"),
            "capacity": copied("capacity"),
            "seats_remaining": derived(
                lambda capacity, passengers: F.col(capacity).cast("bigint")
                - F.col(passengers).cast("bigint"),
                "capacity",
                "passengers",
            ),
            "occupancy_rate": copied("occupancy_rate"),
            "distance_km": copied("distance_km"),
            "revenue": copied("revenue"),
            "fare_per_passenger": copied("fare_per_passenger"),
            "fuel_liters": copied("fuel_consumed_liters"),
        },
        "railways": {
            "source_dataset": constant_rule("railways"),
            "row_id": copied("row_id"),
            "date_key": constant_rule(DEFAULT_DATE_KEY),
            "route_name": derived(route_name, "source_station", "destination_station"),
            **{name: constant_rule(value) for name, value in RAIL_MODE.items()},
            "location_name": copied("source_station"),
            "duration_minutes": copied("duration_minutes"),
            "train_distance_km": copied("distance_km"),
            "num_classes": copied("num_classes"),
        },
        "flights": {
            "source_dataset": constant_rule("flights"),
            "row_id": copied("row_id"),
            "date_key": derived(fact_date_key, "date_of_journey"),
            "route_name": derived(route_name, "source_city", "destination_city"),
            "mode_name": constant_rule(MODE_NAMES["Air"]),
            "sub_type": constant_rule(FLIGHT_CLASS),
            "operator": copied("airline"),
            "location_name": copied("source_city"),
            "price": copied("price"),
            "duration_minutes": copied("duration_minutes"),
            "num_stops": copied("num_stops"),
        },
    },
)
LOCATION_TYPES = {"bus": "Depot", "railways": "Station", "flights": "Airport"}


def with_trip_id(trips_df: DataFrame, output_col: str) -> DataFrame:
    """Add a deterministic id that is unique per ``source_dataset`` and ``row_id``.

    The id is the row id XORed with a per-source mask, which needs neither a scan nor a shuffle. Ids never
    collide within a source, or across sources while row ids are within +/-2^61. Outside that range, two ids
    collide only if the XOR of their row ids equals the XOR of their masks, which the integrity checks would report.
    """
    return trips_df.withColumn(
        output_col,
        F.col("row_id").bitwiseXOR(recode(F.col("source_dataset"), _SOURCE_XOR_MASKS)),
    )


def with_dimension_keys(
    df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Look up each stored dimension's surrogate key by natural key. Unmatched rows default to the dimension's minimum key."""
    keyed_df = df
    for name, dim_df in dimensions.items():
        surrogate_key, natural_keys = DIMENSIONS[name]
        min_key = dim_df.agg(F.min(surrogate_key)).scalar()
        keyed_df = lookup_join(
            keyed_df,
            dim_df.select(*natural_keys, surrogate_key),
            natural_keys,
            key_source=df,
        )
        keyed_df = keyed_df.withColumn(
            surrogate_key, F.coalesce(surrogate_key, min_key, F.lit(1))
        )
    return keyed_df


def build_fact_transport(
    clean_tables: Mapping[str, DataFrame], dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Build one fact row per cleaned trip, with foreign keys to the route, mode and location ``dimensions``.

    Dimension names are also denormalised onto the facts. Parquet dictionary-encodes them, and reports by
    route or airline then need no join.
    """
    trips_df = with_trip_id(TRIP_FACT_MAPPING.apply(clean_tables), "fact_id")
    enriched_df = trips_df.withColumn(
        "location_type", recode(F.col("source_dataset"), LOCATION_TYPES)
    )
    return with_dimension_keys(enriched_df, dimensions).select(
        *TABLE_SCHEMAS["fact_transport"]
    )


def build_fact_predictions(
    predictions_df: DataFrame, routes_df: DataFrame, modes_df: DataFrame
) -> DataFrame:
    """Build fact rows from batch predictions, with foreign keys to each trip's route and transport mode."""
    mode = F.col("transport_mode")
    service_type = F.col("mode_type")
    enriched_df = predictions_df.withColumns(
        {
            "route_name": F.col("route"),
            "mode_name": recode(mode, MODE_NAMES),
            "sub_type": recode(
                mode,
                {
                    "Bus": service_type,
                    "Rail": RAIL_MODE["sub_type"],
                    "Air": FLIGHT_CLASS,
                },
            ),
            "operator": recode(
                mode,
                {
                    "Bus": BUS_OPERATOR,
                    "Rail": RAIL_MODE["operator"],
                    "Air": service_type,
                },
            ),
            "loaded_at": F.current_timestamp(),
        }
    )
    return rekey_predictions(enriched_df, routes_df, modes_df)


def rekey_predictions(
    facts_df: DataFrame, routes_df: DataFrame, modes_df: DataFrame
) -> DataFrame:
    """Look up the route and mode keys of prediction facts in the given dimensions, replacing any existing keys."""
    dimensions = {"dim_route": routes_df, "dim_transport_mode": modes_df}
    return with_dimension_keys(
        facts_df.drop("route_key", "mode_key"), dimensions
    ).select(*TABLE_SCHEMAS["fact_predictions"])
