"""Column means and standard deviations for centring and scaling."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

# Relative tolerance below which differences are treated as floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-13


class ColumnStats(NamedTuple):
    mean: float
    deviation: float

    def centred(self, column: str) -> str:
        """Return a SQL expression for the column minus its mean, or exactly 0 if the column is constant."""
        return f"({column} - {self.mean!r}d)" if self.deviation else "0d"


def compute_column_stats(
    df: DataFrame, columns: Sequence[str], stddev_fn: str = "stddev_pop"
) -> dict[str, ColumnStats]:
    """Compute each column's mean and standard deviation (exactly 0 if constant or empty) in one scan."""
    stats_row = df.selectExpr(
        *[
            f"array(avg({name}), {stddev_fn}({name}), min({name}), max({name}))"
            for name in columns
        ]
    ).first()
    return {
        name: ColumnStats(
            mean or 0.0,
            (
                stddev
                if stddev and col_max - col_min > _ROUNDING_TOLERANCE * abs(mean)
                else 0.0
            ),
        )
        for name, (mean, stddev, col_min, col_max) in zip(columns, stats_row)
    }
