"""Lenient parsers for string columns in raw exports. Malformed input returns null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions.text import PADDING_PATTERN, trim_whitespace

MAX_MAGNITUDE = 1e9
MINUTES_PER_DAY = 1440

_PLAIN_NUMBER_PATTERN = r"\A\d{1,8}+(?:\.\d*+)?\z"
_NUMBER_PATTERN = rf"\A{PADDING_PATTERN}([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?){PADDING_PATTERN}\z"
_ISO_DATE_PATTERN = (
    rf"\A{PADDING_PATTERN}((?!0000)\d{{4}}-\d\d-\d\d){PADDING_PATTERN}\z"
)
_TIMETABLE_TIME_PATTERN = rf"\A{PADDING_PATTERN}(\d{{1,4}}){PADDING_PATTERN}:{PADDING_PATTERN}(\d{{1,4}}){PADDING_PATTERN}(?::|\z)"
_CLOCK_TIME_PATTERN = (
    rf"\A{PADDING_PATTERN}([01]?\d|2[0-3]):([0-5]?\d){PADDING_PATTERN}\z"
)
_DURATION_PATTERN = r"\A(?:\d{1,4} *h(?: *\d{1,4}(?: *min)?)?|\d{1,4} *min)\z"


def _extract_group(
    text: Column | str, pattern: str, data_type: str, group: int = 1
) -> Column:
    """Extract a capture group and cast it, returning null if there is no match.

    Avoids ``regexp_extract``, which returns "" on no match; casting that incurs an internal exception.
    """
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0).try_cast(
        data_type
    )


def parse_number(text: Column | str) -> Column:
    """Parse a plain or scientific decimal with magnitude below 1e9. ``NaN``, ``inf`` and ``1,250`` return null.

    Most values are plain digits and are cast directly, which is three times faster.
    """
    text = F.col(text) if isinstance(text, str) else text
    number = _extract_group(text, _NUMBER_PATTERN, "double")
    return F.when(text.rlike(_PLAIN_NUMBER_PATTERN), text.try_cast("double")).when(
        F.abs(number) < MAX_MAGNITUDE, number
    )


def parse_date(text: Column | str) -> Column:
    """Parse a valid calendar date in strict ``YYYY-MM-DD`` format."""
    return _extract_group(text, _ISO_DATE_PATTERN, "date")


def _parse_minutes(text: Column | str, pattern: str) -> Column:
    return _extract_group(text, pattern, "int", 1) * 60 + _extract_group(
        text, pattern, "int", 2
    )


def timetable_minutes(text: Column | str) -> Column:
    """Parse ``H:M`` or ``H:M:S`` into minutes. Ranges aren't validated, because timetables run past 24:00."""
    return _parse_minutes(text, _TIMETABLE_TIME_PATTERN)


def clock_minutes(text: Column | str) -> Column:
    """Parse a time between ``0:00`` and ``23:59`` into minutes after midnight."""
    return _parse_minutes(text, _CLOCK_TIME_PATTERN)


def elapsed_minutes(departure: Column, arrival: Column) -> Column:
    """Return the trip duration in minutes. An arrival before the departure is treated as the next day."""
    elapsed = arrival - departure
    return F.when(elapsed < 0, elapsed + MINUTES_PER_DAY).otherwise(elapsed)


def duration_minutes(text: Column | str) -> Column:
    """Parse a duration such as ``2h 30min``, ``2h05``, ``3h`` or ``45min`` into minutes.

    Returns 0 if the text has no unit, and null if it has a unit but is malformed.
    """
    normalised = F.lower(trim_whitespace(text))
    hours = F.coalesce(_extract_group(normalised, r"\A(\d+) *h", "int"), F.lit(0))
    minutes = F.coalesce(
        _extract_group(normalised, r"(\d+)(?: *min)?\z", "int"), F.lit(0)
    )
    return (
        F.when(normalised.rlike(_DURATION_PATTERN), hours * 60 + minutes)
        .when(normalised.rlike("h|min"), None)
        .otherwise(0)
    )


def stop_count(text: Column | str) -> Column:
    """Parse the stop count from text such as ``2 stops``. Returns 0 for ``non-stop`` and malformed input."""
    trimmed = trim_whitespace(text)
    count = _extract_group(trimmed, r"\A(\d{1,4})(?: |\z)", "int")
    return F.coalesce(F.when(~trimmed.rlike("(?i)non"), count), F.lit(0))
