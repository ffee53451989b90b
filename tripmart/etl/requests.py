"""Ingestion of forecast requests."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.modes import requested_mode
from tripmart.functions.numeric import flag
from tripmart.functions.parsing import parse_date
from tripmart.functions.text import tidy_name

# Defaults for fields omitted from a request.
DEFAULT_TRIP_DATE = date(2025, 6, 15)
DEFAULT_DISTANCE_KM = 326.0
DEFAULT_FARE = 450.0
DEFAULT_CAPACITY = 49
DEFAULT_VEHICLE_CAPACITY = 50


def _finite_or_default(column: str, default: float) -> Column:
    return (
        F.when(F.abs(column) < math.inf, F.col(column)).otherwise(default).alias(column)
    )


def normalise_requests(requests: DataFrame) -> DataFrame:
    """Resolve mode aliases, normalise names, parse dates and apply defaults to each row.

    An unparseable trip date falls back to the request date and sets ``bad_date``.
    """
    trip_date = F.when(F.isnull("trip_date"), DEFAULT_TRIP_DATE).otherwise(
        parse_date("trip_date")
    )
    vehicle_capacity = F.col("vehicle_capacity")
    return requests.select(
        "request_id",
        requested_mode("transport_mode").alias("transport_mode"),
        *[tidy_name(name).alias(name) for name in ("route", "service_type", "depot")],
        F.coalesce(trip_date, F.to_date("requested_at")).alias("trip_date"),
        trip_date.isNull().alias("bad_date"),
        _finite_or_default("distance_km", DEFAULT_DISTANCE_KM),
        _finite_or_default("fare_per_passenger", DEFAULT_FARE),
        F.coalesce("capacity", F.lit(DEFAULT_CAPACITY)).alias("capacity"),
        flag(F.col("is_holiday") != 0).alias("is_holiday"),
        F.when(vehicle_capacity > 0, vehicle_capacity)
        .otherwise(DEFAULT_VEHICLE_CAPACITY)
        .alias("vehicle_capacity"),
    )


def ingest_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate and normalise requests. Retries are exact duplicates, including the request ID."""
    return normalise_requests(requests.distinct())
