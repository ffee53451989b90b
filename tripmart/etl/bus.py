"""Cleaning of raw bus trips."""

from __future__ import annotations

from collections.abc import Collection
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.etl.cleaned import OutlierBounds, CleaningResult, compute_outlier_fences
from tripmart.etl.mapping import copied, derived, parse_and_deduplicate
from tripmart.functions.numeric import clamp
from tripmart.functions.parsing import parse_date, parse_number
from tripmart.functions.text import tidy_name
from tripmart.operators.quantiles import Distributions, interpolate, neighbour_ranks
from tripmart.sources.scratch import DELTA_ENCODING_OPTIONS, stage
from tripmart.sources.tables import BUS_COLUMNS

MEASURES = (
    "capacity",
    "passengers",
    "occupancy_rate",
    "distance_km",
    "fare_per_passenger",
    "revenue",
    "fuel_consumed_liters",
)

_PARSERS = {
    "bus_id": copied("bus_id"),
    **{name: derived(tidy_name, name) for name in ("route", "bus_type", "depot")},
    "trip_date": derived(parse_date, "trip_date"),
    **{name: derived(parse_number, name) for name in MEASURES},
    **{name: derived(tidy_name, name) for name in ("month_name", "day_of_week")},
}
_QUARTILES = (0.25, 0.75)


def parse_bus_columns(columns: Collection[str] = BUS_COLUMNS) -> list[Column]:
    """Return row-level expressions that parse or normalise the raw columns, in schema order."""
    return [
        rule.column().alias(name) for name, rule in _PARSERS.items() if name in columns
    ]


def parse_bus(raw: DataFrame, columns: Collection[str] = BUS_COLUMNS) -> DataFrame:
    """Deduplicate trips and parse them into typed columns. Missing numbers and invalid dates become null."""
    return parse_and_deduplicate(raw, _PARSERS, {*columns, "trip_date"})


def clean_bus(raw: DataFrame, columns: Collection[str] = BUS_COLUMNS) -> CleaningResult:
    """Drop duplicate and undated trips, impute missing measures with medians and cap passenger outliers.

    Medians are computed in separate scans that the optimiser can't prune afterwards, so pass only
    the required ``columns`` to avoid unnecessary work.
    """
    parsed_df = stage(parse_bus(raw, columns), options=DELTA_ENCODING_OPTIONS)
    dated_df = parsed_df.filter("trip_date IS NOT NULL").drop("copies")
    measures = [name for name in MEASURES if name in columns]
    distributions = Distributions(dated_df, measures)

    ranks = {name: distributions.ranks_for(name, [0.5]) for name in measures}
    if "passengers" in measures:
        ranks["passengers"] += _get_imputed_quartile_ranks(distributions)
    distributions.locate(ranks)

    medians = distributions.medians(dict.fromkeys(measures, 0.0))
    clean_df = dated_df.fillna(medians) if medians else dated_df
    bounds = None
    if "passengers" in measures:
        bounds = OutlierBounds(
            "passengers",
            upper=_compute_passenger_upper_fence(distributions, medians["passengers"]),
        )
        clean_df = clean_df.withColumn(
            "passengers", clamp(F.col("passengers"), 0.0, bounds.upper)
        )
    return CleaningResult(
        "bus",
        clean_df,
        parsed_df,
        medians,
        bounds,
        date_column="trip_date",
        drops_bad_dates=True,
    )


def _get_imputed_quartile_ranks(distributions: Distributions) -> list[int]:
    null_count = distributions.missing("passengers")
    row_count = distributions.count("passengers") + null_count
    return [
        rank - offset
        for q in _QUARTILES
        for rank in neighbour_ranks(row_count, q)
        for offset in (0, null_count)
    ]


def _compute_passenger_upper_fence(
    distributions: Distributions, fill_value: float
) -> float | None:
    """Compute the upper outlier fence of ``passengers`` after imputing nulls and clamping negatives to 0.

    Imputation inserts a run of equal values into the sorted observations, and clamping preserves their
    order. The cleaned value at each rank therefore follows from two observed ranks, with no extra scan.
    """
    null_count = distributions.missing("passengers")
    row_count = distributions.count("passengers") + null_count
    if not row_count:
        return None

    def cleaned_value_at(rank: int) -> float:
        shifted = distributions.value_at("passengers", rank - null_count)
        unshifted = distributions.value_at("passengers", rank)
        return max(0.0, median([shifted, fill_value, unshifted]))

    return compute_outlier_fences(
        *(interpolate(cleaned_value_at, row_count, q) for q in _QUARTILES)
    )[1]
