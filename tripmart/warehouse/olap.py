"""Roll-up, drill-down, slice and dice reports over trip facts.

``facts_df`` is the fact table, already filtered to the source that a report covers, and ``calendar_df``
is the date dimension. Reports by calendar period exclude facts outside its date range. They
pre-aggregate the facts by day, so the calendar join only involves a few thousand rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.numbering import number_rows, get_top_rows

_PERIOD_FORMATS = {
    "day": "yyyy-MM-dd",
    "month": "yyyy-MM",
    "quarter": "yyyy-'Q'Q",
    "year": "yyyy",
}


def _parse_measures(*expressions: str) -> list[Column]:
    return [F.expr(expression) for expression in expressions]


def _daily_totals(
    facts_df: DataFrame, calendar_df: DataFrame, *extra_measures: str
) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name) for name in ("passenger_count", *extra_measures)
    ]
    return (
        facts_df.groupBy("date_key")
        .agg(F.count("*").alias("trips"), *sum_exprs)
        .join(calendar_df, "date_key")
    )


def _explode_by_grain(
    daily_df: DataFrame, grain_conditions: dict[str, Column]
) -> DataFrame:
    """Explode each day into one row per grain whose condition it meets, labelled with the period at that grain."""
    periods = [
        F.when(
            condition,
            F.struct(
                F.lit(grain).alias("grain"),
                F.date_format("full_date", _PERIOD_FORMATS[grain]).alias(
                    "period_label"
                ),
                F.when(F.lit(grain in ("day", "month")), F.col("month_name")).alias(
                    "month_name"
                ),
                F.when(F.lit(grain == "day"), F.col("day_name")).alias("day_name"),
            ),
        )
        for grain, condition in grain_conditions.items()
    ]
    passthrough_cols = [
        name for name in daily_df.columns if name not in ("month_name", "day_name")
    ]
    return daily_df.select(
        F.inline(F.array_compact(F.array(periods))), *passthrough_cols
    )


def calendar_rollup(facts_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Roll up demand, revenue and distance by day, month, quarter and year. Averages are per trip at every grain."""
    daily_df = _daily_totals(
        facts_df, calendar_df, "revenue", "occupancy_rate", "distance_km"
    )
    return (
        _explode_by_grain(daily_df, dict.fromkeys(_PERIOD_FORMATS, F.lit(True)))
        .groupBy("grain", "period_label", "month_name", "day_name")
        .agg(
            *_parse_measures(
                "sum(trips) AS total_trips",
                "sum(passenger_count) AS total_passengers",
                "sum(passenger_count) / sum(trips) AS avg_passengers",
                "sum(revenue) AS total_revenue",
                "sum(occupancy_rate) / sum(trips) AS avg_occupancy",
                "sum(distance_km) AS total_km",
            )
        )
    )


def drill_down(
    facts_df: DataFrame, calendar_df: DataFrame, year: int, month: int
) -> DataFrame:
    """Aggregate demand for ``year``, for each of its months, and for each day of ``month``."""
    daily_df = _daily_totals(
        facts_df.filter(
            F.col("date_key").between(year * 10000 + 101, year * 10000 + 1231)
        ),
        calendar_df,
    )
    return (
        _explode_by_grain(
            daily_df,
            {
                "year": F.lit(True),
                "month": F.lit(True),
                "day": F.col("month_num") == month,
            },
        )
        .groupBy("grain", "period_label", "month_name", "day_name")
        .agg(
            *_parse_measures(
                "sum(trips) AS trips", "sum(passenger_count) AS total_passengers"
            )
        )
    )


def rank_trips_for_day(facts_df: DataFrame, trip_date: date) -> DataFrame:
    """Rank the individual trips on ``trip_date`` by descending passenger count."""
    trips_df = facts_df.filter(F.col("date_key") == int(f"{trip_date:%Y%m%d}")).select(
        "row_id",
        F.lit(trip_date).alias("full_date"),
        "route_name",
        "passenger_count",
        "capacity",
        "occupancy_rate",
    )
    return number_rows(
        trips_df, [F.desc("passenger_count"), "row_id"], "trip_rank"
    ).rows


def route_slice(facts_df: DataFrame) -> DataFrame:
    """Return totals and averages per route, ranked by demand."""
    routes_df = facts_df.groupBy("route_name").agg(
        *_parse_measures(
            "count(*) AS trip_count",
            "sum(passenger_count) AS total_passengers",
            "avg(occupancy_rate) AS avg_occupancy_pct",
            "sum(revenue) AS total_revenue",
            "avg(distance_km) AS avg_distance_km",
        )
    )
    return number_rows(
        routes_df, [F.desc("total_passengers"), "route_name"], "demand_rank"
    ).rows


def airline_slice(facts_df: DataFrame) -> DataFrame:
    """Aggregate prices, durations and stops by airline."""
    return facts_df.groupBy(F.col("operator").alias("airline")).agg(
        *_parse_measures(
            "count(*) AS flight_count",
            "avg(price) AS avg_price",
            "min(price) AS min_price",
            "max(price) AS max_price",
            "avg(duration_minutes) AS avg_duration_min",
            "avg(num_stops) AS avg_stops",
        )
    )


def _filter_by_dates(facts_df: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Filter facts to the given dates. The calendar is safe to broadcast: it has one row per day regardless of fact volume."""
    return facts_df.join(
        F.broadcast(dates_df.select("date_key", "day_name")), "date_key"
    )


def month_weekday_dice(
    facts_df: DataFrame, calendar_df: DataFrame, month: int
) -> DataFrame:
    """Aggregate demand by route and weekday, excluding weekends, for ``month`` across all years."""
    weekdays_df = calendar_df.filter(
        (F.col("month_num") == month) & (F.col("is_weekend") == 0)
    )
    return (
        _filter_by_dates(facts_df, weekdays_df)
        .groupBy("route_name", "day_name")
        .agg(
            *_parse_measures(
                "avg(passenger_count) AS avg_passengers",
                "sum(passenger_count) AS total_passengers",
                "avg(occupancy_rate) AS avg_occupancy",
                "count(*) AS trip_count",
            )
        )
    )


def top_weekend_revenue(
    facts_df: DataFrame, calendar_df: DataFrame, limit: int
) -> DataFrame:
    """Return the route and weekend-day pairs with the highest revenue."""
    route_days_df = (
        _filter_by_dates(facts_df, calendar_df.filter("is_weekend = 1"))
        .groupBy("route_name", "day_name")
        .agg(
            *_parse_measures(
                "sum(revenue) AS total_revenue",
                "sum(passenger_count) AS total_passengers",
                "avg(occupancy_rate) AS avg_occupancy",
            )
        )
    )
    order_by = [F.desc("total_revenue"), "route_name", "day_name"]
    return get_top_rows(route_days_df, order_by, limit, "revenue_rank").select(
        "revenue_rank", *route_days_df.columns
    )


def network_kpis(facts_df: DataFrame) -> DataFrame:
    """Return network-wide KPIs as a single row."""
    return facts_df.selectExpr(
        "count(DISTINCT route_name) AS total_routes",
        "count(*) AS total_trips",
        "sum(passenger_count) AS total_passengers",
        "avg(passenger_count) AS avg_demand_per_trip",
        "max(passenger_count) AS peak_demand",
        "min(passenger_count) AS min_demand",
        "sum(revenue) AS total_revenue",
        "avg(revenue) AS avg_revenue_per_trip",
        "avg(occupancy_rate) AS avg_occupancy_pct",
    )


def summary_by_mode(facts_df: DataFrame) -> DataFrame:
    """Aggregate facts by transport mode. Measures that a mode doesn't populate are null."""
    return facts_df.groupBy("mode_name").agg(
        *_parse_measures(
            "count(*) AS record_count",
            "sum(passenger_count) AS total_passengers",
            "sum(revenue) AS total_revenue",
            "avg(price) AS avg_price",
        )
    )


def demand_by_weekday(facts_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    return (
        _daily_totals(facts_df, calendar_df)
        .groupBy("day_of_week", "day_name")
        .agg(
            *_parse_measures(
                "sum(passenger_count) / sum(trips) AS avg_passengers",
                "sum(passenger_count) AS total_passengers",
                "sum(trips) AS trip_count",
            )
        )
    )


def demand_by_holiday(facts_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    return (
        _daily_totals(facts_df, calendar_df)
        .groupBy(
            "is_holiday",
            F.expr("if(is_holiday = 1, 'Holiday', 'Normal Day') AS day_type"),
        )
        .agg(
            *_parse_measures(
                "sum(passenger_count) / sum(trips) AS avg_passengers",
                "sum(trips) AS trip_count",
            )
        )
    )


def top_priced_routes(facts_df: DataFrame, limit: int) -> DataFrame:
    """Return the routes with the highest average price. Routes without any price rank last."""
    routes_df = facts_df.groupBy("route_name").agg(
        *_parse_measures(
            "count(*) AS flight_count",
            "avg(price) AS avg_price",
            "min(price) AS cheapest_price",
            "max(price) AS most_expensive",
            "avg(num_stops) AS avg_stops",
            "avg(duration_minutes) AS avg_duration_min",
        )
    )
    order_by = [F.desc_nulls_last("avg_price"), "route_name"]
    return get_top_rows(routes_df, order_by, limit, "price_rank").select(
        "price_rank", *routes_df.columns
    )
