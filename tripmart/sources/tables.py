"""Schemas and readers for the raw input tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tripmart.sources import filesystem

BUS_COLUMNS = (
    "bus_id",
    "route",
    "bus_type",
    "depot",
    "trip_date",
    "capacity",
    "passengers",
    "occupancy_rate",
    "distance_km",
    "fare_per_passenger",
    "revenue",
    "fuel_consumed_liters",
    "month_name",
    "day_of_week",
)
RAIL_COLUMNS = (
    "train_no",
    "train_name",
    "source_station",
    "departure_time",
    "arrival_time",
    "distance_km",
    "destination_station",
    "days_of_week",
    "classes",
    "intermediate_stops",
    "passengers",
)
FLIGHT_COLUMNS = (
    "airline",
    "date_of_journey",
    "source_city",
    "destination_city",
    "route",
    "dep_time",
    "arrival_time",
    "duration",
    "total_stops",
    "additional_info",
    "price",
    "passengers",
)
SOURCE_TO_TABLE = {
    "bus": "bus_trips",
    "railways": "rail_schedules",
    "flights": "flights",
}

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_raw_schema(columns: Sequence[str]) -> StructType:
    return _build_schema(row_id=_LONG, **dict.fromkeys(columns, _TEXT))


SCHEMAS = {
    "bus_trips": _build_raw_schema(BUS_COLUMNS),
    "rail_schedules": _build_raw_schema(RAIL_COLUMNS),
    "flights": _build_raw_schema(FLIGHT_COLUMNS),
    "trip_requests": _build_schema(
        request_id=_LONG,
        requested_at=TimestampNTZType(),
        transport_mode=_TEXT,
        route=_TEXT,
        trip_date=_TEXT,
        service_type=_TEXT,
        distance_km=_DOUBLE,
        capacity=_INT,
        fare_per_passenger=_DOUBLE,
        is_holiday=_INT,
        vehicle_capacity=_INT,
        depot=_TEXT,
    ),
    "csv_files": _build_schema(
        file_id=_LONG,
        dataset=_TEXT,
        folder=_TEXT,
        file_name=_TEXT,
        delivered_at=TimestampNTZType(),
        file_text=_TEXT,
    ),
    "holidays": _build_schema(month_day=_TEXT, holiday_name=_TEXT),
    "airline_tiers": _build_schema(airline=_TEXT, tier=_INT),
    "transit_hubs": _build_schema(
        hub_name=_TEXT,
        hub_code=_TEXT,
        longitude=_DOUBLE,
        latitude=_DOUBLE,
        hub_type=_TEXT,
        in_home_region=BooleanType(),
    ),
}

# Source types that may be cast to each declared type.
_COMPATIBLE_TYPES = {
    StringType: (NumericType, DateType, StringType),
    IntegerType: (IntegralType,),
    LongType: (IntegralType,),
    DoubleType: (NumericType,),
    TimestampNTZType: (TimestampType,),
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    return filesystem.exists(spark, table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) and enforce its declared schema."""
    return conform_to_schema(
        spark.read.parquet(table_path(data_dir, name)), SCHEMAS[name], name
    )


def conform_to_schema(df: DataFrame, schema: StructType | str, name: str) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``. Raise ``SchemaError`` if ``df`` is incompatible."""
    expected_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    actual_types = {field.name: field.dataType for field in df.schema}
    if list(actual_types.items()) == [
        (field.name, field.dataType) for field in expected_schema
    ]:
        return df
    if missing_cols := [
        column for column in expected_schema.names if column not in actual_types
    ]:
        raise SchemaError(f"{name} lacks required columns: {', '.join(missing_cols)}")
    for field in expected_schema:
        accepted_types = (
            type(field.dataType),
            NullType,
            *_COMPATIBLE_TYPES.get(type(field.dataType), ()),
        )
        if not isinstance(actual_types[field.name], accepted_types):
            raise SchemaError(
                f"{name}.{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            )
    return df.select(
        *[F.col(field.name).cast(field.dataType) for field in expected_schema]
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python values. Uses Arrow so the plan needs no Python workers."""
    parsed_schema = StructType.fromDDL(schema)
    records = [dict(zip(parsed_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(parsed_schema)), parsed_schema
    )
