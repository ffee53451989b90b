"""Schema definitions for the warehouse tables."""

from __future__ import annotations

from typing import NamedTuple

MAX_NAME_LENGTH = 200


def _columns(ddl: str) -> dict[str, str]:
    return dict(column.split() for column in ddl.split(","))


TABLE_SCHEMAS = {
    "dim_date": _columns(
        """date_key int, full_date date, year int, quarter int, month_num int, month_name string, week_of_year int,
        day_of_month int, day_of_week int, day_name string, is_weekend int, is_holiday int, holiday_name string"""
    ),
    "dim_route": _columns(
        "route_key bigint, route_name string, source_city string, destination_city string"
    ),
    "dim_transport_mode": _columns(
        "mode_key bigint, mode_name string, sub_type string, operator string"
    ),
    "dim_location": _columns(
        "location_key bigint, location_name string, location_type string, city string, state string"
    ),
    "fact_transport": _columns(
        """fact_id bigint, source_dataset string, row_id bigint,
        date_key int, route_key bigint, mode_key bigint, location_key bigint,
        route_name string, mode_name string, sub_type string, operator string, location_name string,
        passenger_count bigint, capacity bigint, seats_remaining bigint, occupancy_rate double, distance_km double,
        revenue double, fare_per_passenger double, fuel_liters double,
        price double, duration_minutes bigint, num_stops int, train_distance_km double, num_classes int"""
    ),
    "fact_predictions": _columns(
        """prediction_id bigint, date_key int, route_key bigint, mode_key bigint, mode_name string,
        actual_demand bigint, predicted_demand bigint, demand_category string, model_name string,
        prediction_error bigint, recommended_vehicles bigint, vehicle_capacity int,
        route_name string, sub_type string, operator string, loaded_at timestamp"""
    ),
    "ml_model_metrics": _columns(
        """metric_id bigint, model_name string, split string, mae double, rmse double, mape double, r2 double,
        loaded_at timestamp"""
    ),
    "mining_clusters": _columns(
        """cluster_id bigint, transport_mode string, route_name string, cluster_no int, cluster_name string,
        avg_passengers double, avg_distance_km double, trip_count bigint, loaded_at timestamp"""
    ),
    "mining_anomalies": _columns(
        """anomaly_id bigint, source_dataset string, date_key int, route_name string, passengers double,
        revenue double, anomaly_score double, is_anomaly int, anomaly_reason string, loaded_at timestamp"""
    ),
}
PARTITION_COLUMNS = {"fact_transport": ("source_dataset",)}


class Dimension(NamedTuple):
    """A dimension's surrogate key (``key``) and natural key columns (``names``)."""

    key: str
    names: tuple[str, ...]


DIMENSIONS = {
    "dim_date": Dimension("date_key", ("full_date",)),
    "dim_route": Dimension("route_key", ("route_name",)),
    "dim_transport_mode": Dimension("mode_key", ("mode_name", "sub_type", "operator")),
    "dim_location": Dimension("location_key", ("location_name", "location_type")),
}


def get_table_ddl(table_name: str) -> str:
    return ", ".join(
        f"{name} {data_type}" for name, data_type in TABLE_SCHEMAS[table_name].items()
    )
