"""Cleaning of raw train schedules."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import partial, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.etl.cleaned import CleaningResult, to_passenger_count
from tripmart.etl.mapping import copied, derived, parse_and_deduplicate
from tripmart.functions.numeric import case_when, flag, recode
from tripmart.functions.parsing import elapsed_minutes, parse_number, timetable_minutes
from tripmart.functions.text import PADDING_PATTERN, tidy_name, trim_whitespace
from tripmart.operators.quantiles import Distributions
from tripmart.sources.scratch import DELTA_ENCODING_OPTIONS, stage

# Train types and the keywords that identify them in a train name; the first match wins.
TRAIN_TYPES = {
    "Rajdhani": ("RAJDHANI",),
    "Shatabdi": ("SHATABDI",),
    "Duronto": ("DURONTO",),
    "Garib_Rath": ("GARIB RATH",),
    "Superfast": ("SUPERFAST", "SF "),
    "Intercity": ("INTERCITY",),
    "Local": ("PASS", "EMU", "DMU"),
}
DEFAULT_TRAIN_TYPE = "Express"
# Coach classes that get a flag column, and the default for trains that list none.
COACH_CLASSES = ("1A", "2A", "3A", "SL", "GN")
DEFAULT_COACH_CLASS = "GN"
WEEKDAYS = ("mon", "tue", "wed", "thu", "fri")
WEEKEND_DAYS = ("sat", "sun")
# Measure columns and the fill value to use when the entire column is null.
MEASURE_DEFAULTS = {"distance_km": 500.0, "passengers": 0.0}


def train_type(name: Column | str) -> Column:
    upper_name = F.upper(name)
    rules = [
        (upper_name.rlike("|".join(keywords)), type_name)
        for type_name, keywords in TRAIN_TYPES.items()
    ]
    return case_when(rules, DEFAULT_TRAIN_TYPE)


def _duration_minutes(departure: str, arrival: str) -> Column:
    return elapsed_minutes(timetable_minutes(departure), timetable_minutes(arrival))


def _coach_classes(classes: str) -> Column:
    return F.coalesce(F.nullif(classes, F.lit("")), F.lit(DEFAULT_COACH_CLASS))


def _has_class(wanted: str, classes: str) -> Column:
    return flag(
        _coach_classes(classes).rlike(
            rf"(?:\A|,){PADDING_PATTERN}{wanted}{PADDING_PATTERN}(?:,|\z)"
        )
    )


def _count_stops(stops: str) -> Column:
    return F.coalesce(
        F.octet_length(stops) - F.octet_length(F.replace(stops, F.lit("|"))), F.lit(0)
    )


def _runs_on_days(
    days: Sequence[str], combine: Callable[[Column, Column], Column], listed: str
) -> Column:
    days_text = F.lower(listed)
    return flag(reduce(combine, map(days_text.contains, days)))


_SCHEDULE_PARSERS = {
    "train_no": copied("train_no"),
    **{
        name: derived(tidy_name, name)
        for name in ("train_name", "source_station", "destination_station")
    },
    **{name: derived(parse_number, name) for name in MEASURE_DEFAULTS},
    "dep_minutes": derived(timetable_minutes, "departure_time"),
    "arr_minutes": derived(timetable_minutes, "arrival_time"),
    "duration_minutes": derived(_duration_minutes, "departure_time", "arrival_time"),
    "train_type": derived(lambda name: train_type(trim_whitespace(name)), "train_name"),
}
_SERVICE_PARSERS = {
    **{
        f"has_{name.lower()}": derived(partial(_has_class, name), "classes")
        for name in COACH_CLASSES
    },
    "num_classes": derived(
        lambda classes: F.size(F.split(_coach_classes(classes), ",")), "classes"
    ),
    "num_intermediate_stops": derived(_count_stops, "intermediate_stops"),
    **{
        f"runs_{day}": derived(partial(_runs_on_days, [day], or_), "days_of_week")
        for day in WEEKDAYS + WEEKEND_DAYS
    },
    "runs_weekday": derived(partial(_runs_on_days, WEEKDAYS, or_), "days_of_week"),
    "runs_weekend": derived(partial(_runs_on_days, WEEKEND_DAYS, or_), "days_of_week"),
    "runs_daily": derived(
        partial(_runs_on_days, WEEKDAYS + WEEKEND_DAYS, and_), "days_of_week"
    ),
}
SCHEDULE_COLUMNS = (*_SCHEDULE_PARSERS, "train_type_encoded")
SERVICE_COLUMNS = tuple(_SERVICE_PARSERS)
CLEAN_COLUMNS = (*SCHEDULE_COLUMNS, *SERVICE_COLUMNS)


def parse_rail(raw: DataFrame, columns: Collection[str] = CLEAN_COLUMNS) -> DataFrame:
    """Return deduplicated schedules with typed columns and service flags. Missing numeric values are null."""
    return parse_and_deduplicate(raw, _SCHEDULE_PARSERS | _SERVICE_PARSERS, columns)


def clean_rail(
    raw: DataFrame, columns: Collection[str] = CLEAN_COLUMNS
) -> CleaningResult:
    """Deduplicate schedules, impute distance and passengers with their medians, and classify trains by type.

    Only the requested ``columns`` are computed.
    """
    output_columns = [name for name in CLEAN_COLUMNS if name in columns]
    required_columns = (
        [*output_columns, "train_type"]
        if "train_type_encoded" in output_columns
        else output_columns
    )
    parsed_df = stage(parse_rail(raw, required_columns), options=DELTA_ENCODING_OPTIONS)

    defaults = {
        name: default
        for name, default in MEASURE_DEFAULTS.items()
        if name in output_columns
    }
    medians = Distributions(parsed_df, list(defaults)).medians(defaults)
    clean_df = parsed_df.fillna(medians) if medians else parsed_df
    if "passengers" in output_columns:
        clean_df = clean_df.withColumn("passengers", to_passenger_count())
    if "train_type_encoded" in output_columns:
        distinct_types = sorted(
            row.train_type
            for row in parsed_df.select("train_type").distinct().collect()
        )
        codes = {type_name: code for code, type_name in enumerate(distinct_types)}
        clean_df = clean_df.withColumn(
            "train_type_encoded", recode(F.col("train_type"), codes).cast("bigint")
        )
    return CleaningResult(
        "railways", clean_df.select("row_id", *output_columns), parsed_df, medians
    )
