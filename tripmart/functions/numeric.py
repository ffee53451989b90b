"""Numeric and conditional column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_COUNT = float(2**62)


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def clamp(value: Column, low: float | None = None, high: float | None = None) -> Column:
    """Clamp a value to optional bounds. Unlike ``greatest`` and ``least``, this preserves nulls."""
    branches = [(value < low, low)] if low is not None else []
    branches += [(value > high, high)] if high is not None else []
    return case_when(branches, value)


def round_half_even(value: Column) -> Column:
    """Round to the nearest integer, with ties to even. Extreme values saturate instead of overflowing."""
    return F.rint(clamp(value, -_MAX_COUNT, _MAX_COUNT)).cast("bigint")


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or 0 if ``total`` is zero or either input is null."""
    return F.coalesce(F.try_divide(100.0 * part, total), F.lit(0.0))


def case_when(branches: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the result of the first matching ``(condition, result)`` branch, or ``default`` if none match."""
    case_expr = None
    for condition, result in branches:
        case_expr = (
            F.when(condition, result)
            if case_expr is None
            else case_expr.when(condition, result)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def recode(key: Column, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """Look up ``key`` in a small dictionary using a CASE expression."""
    return case_when(
        ((key == map_key, result) for map_key, result in mapping.items()), default
    )


def hash_to_uniform(hash_value: Column) -> Column:
    """Map a 64-bit hash to a uniform value in (0, 1] that is deterministic across runs and retries."""
    return F.greatest(hash_value / 2.0**64 + 0.5, F.lit(2.0**-64))
