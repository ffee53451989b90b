"""Lag and rolling-window features over a route's most recent trips.

Training, request scoring and the history stream all share these definitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SHORT_WINDOW = 7
LONG_WINDOW = 14


def compute_window_features(lag_exprs: Sequence[str]) -> dict[str, Column]:
    """Build the window features from ``LONG_WINDOW`` SQL expressions, newest first and null beyond the history."""
    short_lags = lag_exprs[:SHORT_WINDOW]
    long_lags = lag_exprs[:LONG_WINDOW]
    # Shifting by the newest value keeps the variance exact for equal values and numerically stable for large ones.
    deltas = [f"({lag} - {lag_exprs[0]})" for lag in short_lags]
    sum_of_squares = f"{_sum_expr([f'{delta} * {delta}' for delta in deltas])} - pow({_sum_expr(deltas)}, 2) / {_count_expr(short_lags)}"
    expressions = {
        "lag_1": short_lags[0],
        "lag_7": short_lags[-1],
        "rolling_mean_7": f"try_divide({_sum_expr(short_lags)}, {_count_expr(short_lags)})",
        "rolling_mean_14": f"try_divide({_sum_expr(long_lags)}, {_count_expr(long_lags)})",
        "rolling_max_7": f"greatest({', '.join(short_lags)})",
        "rolling_min_7": f"least({', '.join(short_lags)})",
        "rolling_std_7": f"if({short_lags[1]} IS NULL, NULL, sqrt(greatest({sum_of_squares}, 0) / ({_count_expr(short_lags)} - 1)))",
    }
    return {name: F.expr(expression) for name, expression in expressions.items()}


def compute_window_features_from_array(
    array_column: str, field: str
) -> dict[str, Column]:
    """Build the window features from ``field`` of an array of structs ordered newest first."""
    return compute_window_features(
        [f"get({array_column}, {index}).{field}" for index in range(LONG_WINDOW)]
    )


def _sum_expr(exprs: Sequence[str]) -> str:
    return f"({' + '.join(f'coalesce({expr}, 0d)' for expr in exprs)})"


def _count_expr(exprs: Sequence[str]) -> str:
    when_clauses = " ".join(
        f"WHEN {expr} IS NULL THEN {index}" for index, expr in enumerate(exprs)
    )
    return f"CASE {when_clauses} ELSE {len(exprs)} END"
