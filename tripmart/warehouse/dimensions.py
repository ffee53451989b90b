"""The four dimension tables. Surrogate keys are assigned in natural key order, so they are deterministic for a given input."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.features.holidays import with_holidays
from tripmart.functions import calendar
from tripmart.functions.numeric import flag
from tripmart.functions.parsing import parse_date
from tripmart.functions.text import split_route, route_name, tidy_name
from tripmart.operators.numbering import number_rows
from tripmart.sources.tables import create_literal_df
from tripmart.warehouse.facts import LOCATION_TYPES, RAIL_MODE
from tripmart.warehouse.schema import DIMENSIONS, TABLE_SCHEMAS

CALENDAR_START_DATE = date(2019, 1, 1)
CALENDAR_END_DATE = date(2026, 1, 1)
DEPOT_STATE = "Home State"
LOCATION_COLUMNS = {
    "bus": ("depot",),
    "railways": ("source_station", "destination_station"),
    "flights": ("source_city", "destination_city"),
}


def build_calendar(
    spark: SparkSession,
    start_date: date = CALENDAR_START_DATE,
    end_date: date = CALENDAR_END_DATE,
) -> DataFrame:
    """Build the date dimension without holiday columns: one row per day from ``start_date`` to ``end_date`` inclusive."""
    offsets_df = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return offsets_df.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("full_date")
    ).select(
        calendar.date_key("full_date").alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month_num"),
        calendar.month_name("full_date").alias("month_name"),
        F.weekofyear("full_date").alias("week_of_year"),
        F.dayofmonth("full_date").alias("day_of_month"),
        F.weekday("full_date").alias("day_of_week"),
        calendar.day_name("full_date").alias("day_name"),
        flag(calendar.is_weekend("full_date")).alias("is_weekend"),
    )


def build_dim_date(
    holidays_df: DataFrame,
    start_date: date = CALENDAR_START_DATE,
    end_date: date = CALENDAR_END_DATE,
) -> DataFrame:
    calendar_df = build_calendar(holidays_df.sparkSession, start_date, end_date)
    return with_holidays(calendar_df, "full_date", holidays_df).select(
        *TABLE_SCHEMAS["dim_date"]
    )


def build_dim_route(trips_df: DataFrame, key_offset: int = 0) -> DataFrame:
    """Build one row per distinct ``route_name``, with surrogate keys starting after ``key_offset``."""
    numbered_df = number_rows(
        trips_df.select("route_name").distinct(), ["route_name"], "number"
    ).rows
    source, destination = split_route("route_name")
    return numbered_df.select(
        (F.col("number") + key_offset).alias("route_key"),
        "route_name",
        source.alias("source_city"),
        destination.alias("destination_city"),
    )


def build_dim_transport_mode(trips_df: DataFrame) -> DataFrame:
    """Build one row per distinct mode, service type and operator. The rail row is always included."""
    surrogate_key, natural_keys = DIMENSIONS["dim_transport_mode"]
    rail_df = create_literal_df(
        trips_df.sparkSession,
        [RAIL_MODE.values()],
        ", ".join(f"{name} string" for name in RAIL_MODE),
    )
    return number_rows(
        trips_df.select(*natural_keys).unionByName(rail_df).distinct(),
        natural_keys,
        surrogate_key,
    ).rows.select(surrogate_key, *natural_keys)


def build_dim_location(clean_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build one row per depot, station and airport that is the origin or destination of a trip."""
    surrogate_key, natural_keys = DIMENSIONS["dim_location"]
    location_dfs = [
        df.select(
            F.explode(F.array(*LOCATION_COLUMNS[source])), F.lit(LOCATION_TYPES[source])
        ).toDF(*natural_keys)
        for source, df in clean_tables.items()
    ]
    return number_rows(
        reduce(DataFrame.union, location_dfs).distinct(), natural_keys, surrogate_key
    ).rows.select(
        surrogate_key,
        *natural_keys,
        F.col("location_name").alias("city"),
        F.when(F.col("location_type") == LOCATION_TYPES["bus"], DEPOT_STATE).alias(
            "state"
        ),
    )


def count_raw_rows_by_route(
    bus_df: DataFrame, rail_df: DataFrame, flights_df: DataFrame
) -> DataFrame:
    """Count landed raw rows per ``route_name`` as ``delivered_rows``, normalising names the same way as the cleaning step."""
    route_name_dfs = [
        bus_df.filter(parse_date("trip_date").isNotNull()).select(tidy_name("route")),
        rail_df.select(
            route_name(tidy_name("source_station"), tidy_name("destination_station"))
        ),
        flights_df.select(
            route_name(tidy_name("source_city"), tidy_name("destination_city"))
        ),
    ]
    routes_df = reduce(DataFrame.union, route_name_dfs).toDF("route_name")
    return routes_df.groupBy("route_name").agg(F.count("*").alias("delivered_rows"))
