"""Edge-case tests for column expressions. The malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from tripmart.etl.rail import train_type
from tripmart.functions import calendar, modes, numeric, parsing, text
from tripmart.sources.tables import create_literal_df

TEXT_CASES = {
    text.tidy_name: {
        "ashby-brill": "Ashby-Brill",
        "3rd o'NEIL st": "3Rd O'Neil St",
        "\xa0\téVRY  (east) ": "Évry  (East)",
        "Already Tidy": "Already Tidy",
        "McKay": "Mckay",
        " \xa0": "Unknown",
        None: "Unknown",
    },
    parsing.parse_number: {
        "41": 41.0,
        " -4.50\t": -4.5,
        "1.2E+04": 12000.0,
        "999999999.5": 999999999.5,
        **dict.fromkeys(
            ["1e9", "1000000000", "NaN", "inf", "1,250", "4d", "4 4", "", None]
        ),
    },
    parsing.parse_date: {
        " 2024-02-29 ": date(2024, 2, 29),
        **dict.fromkeys(
            [
                "2023-02-29",
                "2024-2-9",
                "2024-02-09 08:00",
                "09/02/2024",
                "0000-01-01",
                None,
            ]
        ),
    },
    parsing.timetable_minutes: {
        "06:05": 365,
        " 7 : 30:59": 450,
        "25:99": 1599,
        "9": None,
        "9:15 PM": None,
        None: None,
    },
    parsing.clock_minutes: {
        "0:0": 0,
        " 23:59 ": 1439,
        "24:00": None,
        "12:60": None,
        "02:10 +1 day": None,
    },
    parsing.duration_minutes: {
        "2h 30min": 150,
        "1H": 60,
        "45 min": 45,
        " 2h05 ": 125,
        "2h 30m": None,
        "xh": None,
        "2:30": 0,
        None: 0,
    },
    parsing.stop_count: {
        "non-stop": 0,
        " 2 stops": 2,
        "3": 3,
        "2+ stops": 0,
        "1 NON": 0,
        "Stop": 0,
        None: 0,
    },
    train_type: {
        "X Sf Y": "Superfast",
        "X Sf": "Express",
        "Memu": "Local",
        "Duronto Rajdhani": "Rajdhani",
    },
    modes.requested_mode: {
        " BUSES": "Bus",
        None: "Bus",
        "Train\t": "Rail",
        "": "Air",
        "ferry": "Air",
    },
}


def evaluate_expression(spark, expr_fn, values, data_type="string") -> list:
    df = create_literal_df(spark, [[value] for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expr_fn(F.col("value"))).collect()]


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_function(spark, function):
    cases = TEXT_CASES[function]
    assert dict(zip(cases, evaluate_expression(spark, function, cases))) == cases


def test_split_route_splits_on_first_hyphen(spark):
    endpoints = evaluate_expression(
        spark,
        lambda route: F.array(*text.split_route(route)),
        ["A - B-C", "Loop", "-B", "A-"],
    )
    assert endpoints == [["A", "B-C"], ["Loop", None], ["", "B"], ["A", ""]]


def test_contains_text_is_literal_and_case_insensitive(spark):
    matches = evaluate_expression(
        spark, lambda value: text.contains_text(value, "A.(é"), ["xa.(Éy", "ab(é"]
    )
    assert matches == [True, False]


def test_rounds_half_to_even_and_saturates_on_overflow(spark):
    assert evaluate_expression(
        spark, numeric.round_half_even, [2.5, 3.5, -0.5, 1e300, None], "double"
    ) == [2, 4, 0, 2**62, None]


def test_clamp_preserves_null(spark):
    assert evaluate_expression(
        spark, lambda value: numeric.clamp(value, 0.0, 5.0), [-1.0, 9.0, None], "double"
    ) == [0, 5, None]


def test_elapsed_minutes_wraps_past_midnight(spark):
    durations = evaluate_expression(
        spark,
        lambda arrival: parsing.elapsed_minutes(F.lit(1380), arrival),
        [60, 1380, None],
        "int",
    )
    assert durations == [120, 0, None]


def test_calendar_fields_use_iso_weeks_and_monday_as_day_zero(spark):
    def build_calendar_struct(date_col):
        return F.struct(
            *[
                value.alias(name)
                for name, value in calendar.calendar_fields(date_col).items()
            ]
        )

    (sunday,) = evaluate_expression(
        spark, build_calendar_struct, [date(2021, 1, 3)], "date"
    )
    assert (sunday.year, sunday.week_of_year, sunday.dow, sunday.is_weekend) == (
        2021,
        53,
        6,
        1,
    )


@pytest.mark.parametrize(
    ("choice", "kept"),
    [
        (" Train ", ["Rail"]),
        ("AVIATION", ["Air"]),
        ("bus", ["Bus"]),
        (" ALL", modes.MODES),
        ("", modes.MODES),
        ("ferry", []),
    ],
)
def test_mode_filter_resolves_aliases(spark, choice, kept):
    matches = evaluate_expression(
        spark, lambda mode: modes.matches_mode_filter(mode, choice), modes.MODES
    )
    assert matches == [mode in kept for mode in modes.MODES]
