"""Exploratory data analysis jobs: profiles, distributions, correlations and sketches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.etl import bus, flights, rail
from tripmart.features.demand import with_recent_bus_history
from tripmart.features.timeline import assign_trip_dates
from tripmart.operators.histogram import compute_histogram
from tripmart.plans.workspace import Workspace
from tripmart.reports import exploration, sketches
from tripmart.sources.tables import SOURCE_TO_TABLE


def raw_missing_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the null, blank and distinct values in every column of the three raw sources."""
    workspace = Workspace(spark, data_dir, output_dir)
    return exploration.missing_value_profile(
        {table: workspace.raw(table) for table in SOURCE_TO_TABLE.values()}
    )


def bus_numeric_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the distribution of each raw bus measure before cleaning."""
    return exploration.numeric_profile(
        Workspace(spark, data_dir, output_dir).raw("bus_trips"), bus.MEASURES
    )


def passenger_histogram(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, bins: int = 30
) -> DataFrame:
    """Count bus trips in equal-width bins of passenger demand."""
    trips_df = Workspace(spark, data_dir, output_dir).clean_table("bus", ["passengers"])
    return compute_histogram(trips_df, "passengers", bins, "trips")


def passenger_box_plot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the quartiles, whiskers and outlier counts of bus passenger demand."""
    return exploration.compute_box_plot_stats(
        Workspace(spark, data_dir, output_dir).clean_table("bus", ["passengers"]),
        "passengers",
    )


def demand_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare mean bus demand by route, by weekday, and between weekends and working days."""
    trips_df = Workspace(spark, data_dir, output_dir).clean_table(
        "bus", ["route", "trip_date", "passengers"]
    )
    return exploration.mean_demand_by_group(trips_df)


def monthly_resample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resample mean bus demand to a monthly time series with no gaps."""
    trips_df = Workspace(spark, data_dir, output_dir).clean_table(
        "bus", ["trip_date", "passengers"]
    )
    return exploration.monthly_demand(trips_df)


def feature_correlations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Correlate bus demand with capacity, distance, fare and its lag and rolling mean features."""
    measures = ("passengers", "capacity", "distance_km", "fare_per_passenger")
    columns = ("row_id", "route", "trip_date", *measures)
    trips_df = (
        Workspace(spark, data_dir, output_dir)
        .clean_table("bus", columns)
        .select(*columns)
    )
    return exploration.correlation_matrix(
        with_recent_bus_history(trips_df),
        [*measures, "lag_1", "lag_7", "rolling_mean_7"],
    )


def service_class_slice(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    search: str = "berth",
) -> DataFrame:
    """Compare demand per route for bus trips whose service class contains ``search``."""
    trips_df = Workspace(spark, data_dir, output_dir).clean_table(
        "bus", ["route", "bus_type", "passengers"]
    )
    return exploration.route_demand_for_service_class(trips_df, search)


def approx_cleaning_quantiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate, in one pass, the quartiles of every measure that is imputed or capped during cleaning."""
    workspace = Workspace(spark, data_dir, output_dir)
    measures = {
        "bus": bus.MEASURES,
        "railways": tuple(rail.MEASURE_DEFAULTS),
        "flights": ("price", "passengers"),
    }
    parsed_dfs = {
        "bus": bus.parse_bus(workspace.raw("bus_trips"), measures["bus"]).dropna(
            subset="trip_date"
        ),
        "railways": rail.parse_rail(
            workspace.raw("rail_schedules"), measures["railways"]
        ),
        "flights": flights.parse_flights(workspace.raw("flights"), measures["flights"]),
    }
    quartile_dfs = [
        sketches.estimate_quartiles(df, measures[source]).select(
            F.lit(source).alias("source_dataset"), "*"
        )
        for source, df in parsed_dfs.items()
    ]
    return reduce(DataFrame.union, quartile_dfs)


def approx_route_medians(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each route's median demand on the training split."""
    timeline = Workspace(spark, data_dir, output_dir).splits("route", "passengers")
    return sketches.estimate_route_medians(timeline.split("train"))


def approx_distinct_routes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct route count per mode and year, and in total."""
    trips_df = Workspace(spark, data_dir, output_dir).trips("trip_date", "route")
    return sketches.estimate_distinct_routes(assign_trip_dates(trips_df))
