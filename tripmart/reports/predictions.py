"""Trend, search and export queries over the stored batch predictions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.forecast.scoring import required_vehicles
from tripmart.functions.modes import MODES, matches_filter, matches_mode_filter
from tripmart.functions.numeric import clamp, recode
from tripmart.functions.text import WHITE_SPACE, contains_text
from tripmart.operators.numbering import number_rows, get_top_rows

MAX_PAGE_SIZE = 1000
# The displayed load factor is predicted demand divided by this seat count, clamped to this range.
DISPLAY_SEATS = 200
LOAD_FACTOR_RANGE = (0.40, 0.98)
# Demand thresholds and the fare multipliers they trigger.
SURGE_ABOVE, SURGE_MULTIPLIER = 80, 1.35
DISCOUNT_BELOW, DISCOUNT_MULTIPLIER = 25, 0.85

# Baseline demand from January to December, used only for months in which a mode has no trips.
BUS_MONTHLY_BASELINE = [
    38.2,
    41.5,
    43.1,
    47.8,
    51.2,
    44.6,
    39.8,
    42.4,
    45.1,
    49.3,
    46.2,
    48.9,
]
RAIL_MONTHLY_BASELINE = [
    226.6,
    220.6,
    204.2,
    231.2,
    248.5,
    211.7,
    228.5,
    225.0,
    218.4,
    242.6,
    236.8,
    230.1,
]

# Pages that end within this many matches use a top-k query; later pages require a distributed sort.
_SHALLOW_MATCHES = 2_000


def trends_by_month(predictions: DataFrame) -> DataFrame:
    """Compute mean actual and predicted demand by month and mode."""
    return predictions.groupBy(
        F.date_format("trip_date", "yyyy-MM").alias("year_month"), "transport_mode"
    ).agg(
        F.count("*").alias("trips"),
        F.avg("actual_demand").alias("mean_actual"),
        F.avg("predicted_demand").alias("mean_predicted"),
    )


def _seasonal_fallback_values(year: Column, month: Column) -> dict[str, Column]:
    """Map each mode to a struct of fallback ``actual`` and ``predicted`` demand for the given month."""
    bus = F.element_at(F.lit(BUS_MONTHLY_BASELINE), month) * (
        0.85 + 0.03 * (year - 2019)
    )
    rail = F.element_at(F.lit(RAIL_MONTHLY_BASELINE), month) * (
        1 + 0.04 * (year - 2024)
    )
    air = (80 + 3.5 * (month % 4)) * (1 + 0.035 * (year - 2019))
    demand_by_mode = {
        "Bus": (bus, 0.98 * bus + 0.8 * (month % 3 - 1)),
        "Rail": (rail, 0.97 * rail + 1.5 * (month % 2)),
        "Air": (air, 0.99 * air),
    }
    return {
        mode: F.struct(actual.alias("actual"), predicted.alias("predicted"))
        for mode, (actual, predicted) in demand_by_mode.items()
    }


def fill_trend_gaps(trends: DataFrame) -> DataFrame:
    """Impute missing modes for each month in ``trends`` so charts align. ``is_filled`` flags the imputed rows."""
    monthly_df = trends.groupBy("year_month").agg(
        F.map_from_entries(
            F.collect_list(
                F.struct(
                    "transport_mode", F.struct("trips", "mean_actual", "mean_predicted")
                )
            )
        ).alias("by_mode")
    )
    year, month = (
        F.split_part("year_month", F.lit("-"), F.lit(part)).cast("int")
        for part in (1, 2)
    )
    observed = F.try_element_at("by_mode", "transport_mode")
    fallback = recode(F.col("transport_mode"), _seasonal_fallback_values(year, month))
    return monthly_df.withColumn(
        "transport_mode", F.explode(F.lit(list(MODES)))
    ).select(
        "year_month",
        "transport_mode",
        F.coalesce(observed["trips"], F.lit(0)).alias("trips"),
        F.coalesce(observed["mean_actual"], fallback["actual"]).alias("mean_actual"),
        F.coalesce(observed["mean_predicted"], fallback["predicted"]).alias(
            "mean_predicted"
        ),
        observed.isNull().alias("is_filled"),
    )


@dataclass(frozen=True)
class PredictionSearch:
    """Filter and pagination parameters for a prediction search.

    Filters ignore case and surrounding whitespace. A blank filter, or a mode or category of ``all``, matches every row.
    """

    mode: str = "all"
    category: str = "all"
    route_text: str = ""
    page: int = 1
    page_size: int = 50

    def __post_init__(self) -> None:
        if self.page < 1:
            raise ValueError(f"page must be at least 1, not {self.page}")
        if not 1 <= self.page_size <= MAX_PAGE_SIZE:
            raise ValueError(
                f"page size must be between 1 and {MAX_PAGE_SIZE}, not {self.page_size}"
            )


def _load_factor() -> Column:
    return clamp(F.col("predicted_demand") / DISPLAY_SEATS, *LOAD_FACTOR_RANGE)


def get_search_page(predictions: DataFrame, search: PredictionSearch) -> DataFrame:
    """Return one page of matching predictions, latest trip date first, with the total match count."""
    matches_df = predictions.filter(
        matches_mode_filter(F.col("transport_mode"), search.mode)
        & matches_filter("demand_category", search.category)
        & contains_text("route", search.route_text.strip(WHITE_SPACE))
    ).select(
        "prediction_id",
        "trip_date",
        "transport_mode",
        "route",
        "mode_type",
        "split",
        "actual_demand",
        "predicted_demand",
        "demand_category",
        "prediction_error",
        "recommended_vehicles",
    )
    order_by = [F.desc("trip_date"), "prediction_id"]
    page_end = search.page * search.page_size
    if page_end <= _SHALLOW_MATCHES:
        numbered_df = get_top_rows(matches_df, order_by, page_end, "match_no")
    else:
        numbered_df = number_rows(matches_df, order_by, "match_no").rows
    return numbered_df.filter(
        F.col("match_no").between(page_end - search.page_size + 1, page_end)
    ).select(
        F.col("match_no").cast("bigint"),
        matches_df.agg(F.count("*")).scalar().alias("total_matches"),
        *matches_df.columns,
        _load_factor().alias("load_factor"),
    )


def build_prediction_export(predictions: DataFrame, search_text: str) -> DataFrame:
    """Return predictions whose route, mode or date contains ``search_text``, with metrics for dispatchers."""
    is_text_match = contains_text("route", search_text) | contains_text(
        "transport_mode", search_text
    )
    demand = F.col("predicted_demand")
    multiplier = F.when(demand > SURGE_ABOVE, SURGE_MULTIPLIER).when(
        demand < DISCOUNT_BELOW, DISCOUNT_MULTIPLIER
    )
    return predictions.filter(
        is_text_match | F.col("trip_date").cast("string").contains(search_text)
    ).select(
        "prediction_id",
        "route",
        "transport_mode",
        "trip_date",
        "predicted_demand",
        F.greatest(required_vehicles(demand), F.lit(1)).alias("fleet_units"),
        F.format_string("%.1f%%", 100 * _load_factor()).alias("load_factor"),
        multiplier.otherwise(1.0).alias("surge_multiplier"),
        "model_name",
    )
