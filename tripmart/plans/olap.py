"""OLAP jobs that roll up, drill down, slice and dice the trip fact table.

Jobs read from the warehouse when it is up to date. Otherwise they clean only the columns they need.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmart.plans.workspace import Workspace
from tripmart.warehouse import olap
from tripmart.warehouse.dimensions import build_calendar, build_dim_date

_DEMAND_COLUMNS = ("date_key", "passenger_count")
_FLIGHT_MEASURES = ("price", "duration_minutes", "num_stops")


def bus_calendar_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Roll up bus demand, revenue and distance from days to months, quarters and years."""
    workspace = Workspace(spark, data_dir, output_dir)
    facts_df = workspace.facts(
        *_DEMAND_COLUMNS, "revenue", "occupancy_rate", "distance_km", source="bus"
    )
    return olap.calendar_rollup(facts_df, build_calendar(spark))


def bus_drilldown(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = 2024,
    month: int = 11,
) -> DataFrame:
    """Drill down into bus demand from a year to its months and to the days of the given month."""
    facts_df = Workspace(spark, data_dir, output_dir).facts(
        *_DEMAND_COLUMNS, source="bus"
    )
    return olap.drill_down(facts_df, build_calendar(spark), year, month)


def bus_day_trips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    day: str = "2024-11-01",
) -> DataFrame:
    """List the individual bus trips on the given day, busiest first."""
    workspace = Workspace(spark, data_dir, output_dir)
    facts_df = workspace.facts(
        *_DEMAND_COLUMNS,
        "row_id",
        "route_name",
        "capacity",
        "occupancy_rate",
        source="bus",
    )
    return olap.rank_trips_for_day(facts_df, date.fromisoformat(day))


def bus_route_slice(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank bus routes by demand, with their trip count, occupancy, revenue and distance."""
    columns = (
        "route_name",
        "passenger_count",
        "occupancy_rate",
        "revenue",
        "distance_km",
    )
    return olap.route_slice(
        Workspace(spark, data_dir, output_dir).facts(*columns, source="bus")
    )


def airline_price_slice(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare airlines by price, duration and number of stops."""
    workspace = Workspace(spark, data_dir, output_dir)
    return olap.airline_slice(
        workspace.facts("operator", *_FLIGHT_MEASURES, source="flights")
    )


def august_weekday_dice(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, month: int = 8
) -> DataFrame:
    """Aggregate bus demand by route and working day for one month (August by default) across all years."""
    facts_df = Workspace(spark, data_dir, output_dir).facts(
        *_DEMAND_COLUMNS, "route_name", "occupancy_rate", source="bus"
    )
    return olap.month_weekday_dice(facts_df, build_calendar(spark), month)


def weekend_revenue_top(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    limit: int = 20,
) -> DataFrame:
    """Return the (bus route, weekend day) pairs with the highest revenue."""
    workspace = Workspace(spark, data_dir, output_dir)
    facts_df = workspace.facts(
        *_DEMAND_COLUMNS, "route_name", "revenue", "occupancy_rate", source="bus"
    )
    return olap.top_weekend_revenue(facts_df, build_calendar(spark), limit)


def bus_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the bus network's KPIs as a single row."""
    columns = ("route_name", "passenger_count", "revenue", "occupancy_rate")
    return olap.network_kpis(
        Workspace(spark, data_dir, output_dir).facts(*columns, source="bus")
    )


def mode_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the trip facts by transport mode."""
    workspace = Workspace(spark, data_dir, output_dir)
    return olap.summary_by_mode(
        workspace.facts("mode_name", "passenger_count", "revenue", "price")
    )


def weekday_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate bus demand by day of week."""
    facts_df = Workspace(spark, data_dir, output_dir).facts(
        *_DEMAND_COLUMNS, source="bus"
    )
    return olap.demand_by_weekday(facts_df, build_calendar(spark))


def holiday_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare bus demand on holidays and non-holidays."""
    workspace = Workspace(spark, data_dir, output_dir)
    return olap.demand_by_holiday(
        workspace.facts(*_DEMAND_COLUMNS, source="bus"),
        build_dim_date(workspace.raw("holidays")),
    )


def flight_route_price_top(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    limit: int = 20,
) -> DataFrame:
    """Return the flight routes with the highest average price."""
    workspace = Workspace(spark, data_dir, output_dir)
    return olap.top_priced_routes(
        workspace.facts("route_name", *_FLIGHT_MEASURES, source="flights"), limit
    )
