"""Column expressions that derive calendar fields from a date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions.numeric import flag

SATURDAY = 5


def is_weekend(day: Column | str) -> Column:
    return F.weekday(day) >= SATURDAY


def calendar_fields(day: Column | str) -> dict[str, Column]:
    """Return the calendar features of a date. Weekdays start at Monday = 0; weeks are ISO weeks."""
    return {
        "year": F.year(day),
        "month_num": F.month(day),
        "day_num": F.dayofmonth(day),
        "dow": F.weekday(day),
        "is_weekend": flag(is_weekend(day)),
        "quarter": F.quarter(day),
        "week_of_year": F.weekofyear(day),
    }


def month_day_key(day: Column | str) -> Column:
    """Return the month and day as an ``mmdd`` integer."""
    return F.month(day) * 100 + F.dayofmonth(day)


def date_key(day: Column | str) -> Column:
    """Return the date as a ``yyyymmdd`` integer."""
    return F.year(day) * 10000 + month_day_key(day)


def month_name(day: Column | str) -> Column:
    return F.date_format(day, "MMMM")


def day_name(day: Column | str) -> Column:
    return F.date_format(day, "EEEE")
