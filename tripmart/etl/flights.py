"""Cleaning and feature engineering for raw flights."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from tripmart.etl.cleaned import (
    OutlierBounds,
    CleaningResult,
    compute_outlier_fences,
    to_passenger_count,
)
from tripmart.etl.mapping import derived, parse_and_deduplicate
from tripmart.functions.calendar import calendar_fields
from tripmart.functions.parsing import (
    clock_minutes,
    duration_minutes,
    parse_date,
    parse_number,
    stop_count,
)
from tripmart.functions.text import route_name, tidy_name
from tripmart.operators.codes import build_codes, with_codes
from tripmart.operators.quantiles import Distributions
from tripmart.operators.skew import lookup_join
from tripmart.sources.scratch import DELTA_ENCODING_OPTIONS, stage

LOW_COST_TIER = 2
# Columns to impute, mapped to the fallback value used when the column is entirely null.
FILL_DEFAULTS = {"duration_minutes": 60.0, "passengers": 0.0}

_PARSERS = {
    "airline": derived(tidy_name, "airline"),
    "date_of_journey": derived(parse_date, "date_of_journey"),
    **{
        name: derived(tidy_name, name)
        for name in ("source_city", "destination_city", "additional_info")
    },
    "duration_minutes": derived(
        lambda text: duration_minutes(text).cast("double"), "duration"
    ),
    "num_stops": derived(stop_count, "total_stops"),
    "price": derived(parse_number, "price"),
    "passengers": derived(parse_number, "passengers"),
    "dep_minutes": derived(clock_minutes, "dep_time"),
    "arr_minutes": derived(clock_minutes, "arrival_time"),
}
CLEAN_COLUMNS = tuple(_PARSERS)
FEATURE_COLUMNS = (
    "dep_minutes",
    "arr_minutes",
    "year",
    "month_num",
    "day_num",
    "quarter",
    "dow",
    "is_weekend",
    "airline_tier",
    "route_pair",
    "airline_encoded",
    "route_encoded",
)


def parse_flights(
    raw: DataFrame, columns: Collection[str] = CLEAN_COLUMNS
) -> DataFrame:
    """Deduplicate flights and parse them into typed columns. Missing numbers and invalid dates become null."""
    return parse_and_deduplicate(raw, _PARSERS, columns)


def clean_flights(
    raw: DataFrame, columns: Collection[str] = CLEAN_COLUMNS
) -> CleaningResult:
    """Deduplicate flights, impute durations and passengers with medians and cap price outliers.

    Flights with a null date or price are retained. Only the requested ``columns`` are computed.
    """
    parsed_df = stage(parse_flights(raw, columns), options=DELTA_ENCODING_OPTIONS)
    defaults = {
        name: default for name, default in FILL_DEFAULTS.items() if name in columns
    }
    quantiles = dict.fromkeys(defaults, (0.5,)) | (
        {"price": (0.25, 0.75)} if "price" in columns else {}
    )
    distributions = Distributions(parsed_df, list(quantiles))
    distributions.locate(
        {
            name: distributions.ranks_for(name, levels)
            for name, levels in quantiles.items()
        }
    )

    medians = distributions.medians(defaults)
    clean_df = parsed_df.fillna(medians) if medians else parsed_df
    bounds = None
    if "passengers" in columns:
        clean_df = clean_df.withColumn("passengers", to_passenger_count())
    if "price" in columns and distributions.count("price"):
        bounds = OutlierBounds(
            "price",
            *compute_outlier_fences(
                *(distributions.quantile("price", q) for q in quantiles["price"])
            ),
        )
        clean_df = clean_df.withColumn("price", bounds.capped)
    return CleaningResult(
        "flights",
        clean_df.drop("copies"),
        parsed_df,
        medians,
        bounds,
        date_column="date_of_journey",
    )


def with_airline_tier(flights_df: DataFrame, airline_tiers_df: DataFrame) -> DataFrame:
    """Add ``airline_tier``, defaulting to the low-cost tier for airlines missing from the lookup table."""
    tiers_df = airline_tiers_df.selectExpr("airline", "tier AS airline_tier")
    return lookup_join(flights_df, tiers_df, ["airline"]).fillna(
        {"airline_tier": LOW_COST_TIER}
    )


def with_flight_features(
    flights_df: DataFrame, airline_tiers_df: DataFrame
) -> DataFrame:
    """Add ``FEATURE_COLUMNS`` to cleaned flights: calendar fields, airline tier, route name and label encodings."""
    enriched_df = flights_df.withColumns(
        {
            **calendar_fields("date_of_journey"),
            "route_pair": route_name("source_city", "destination_city"),
        }
    )
    encodings = {"airline": "airline_encoded", "route_pair": "route_encoded"}
    codes = build_codes(enriched_df, list(encodings))
    encoded_df = with_codes(
        with_airline_tier(enriched_df, airline_tiers_df),
        codes,
        encodings,
        in_blocks=False,
    )
    return encoded_df.select(
        *[name for name in flights_df.columns if name not in FEATURE_COLUMNS],
        *FEATURE_COLUMNS,
    )
