"""Thresholds for classifying demand as low, medium or high."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.features.columns import TARGET
from tripmart.operators.quantiles import exact_quantiles

CATEGORIES = ("Low", "Medium", "High")
QUANTILES = (0.33, 0.66)


class DemandThresholds(NamedTuple):
    low: float = 30.0
    high: float = 50.0

    @classmethod
    def calibrate(cls, training_trips: DataFrame) -> DemandThresholds:
        """Compute thresholds at approximately the tertiles of training demand, or use the defaults if it is empty."""
        low, high = exact_quantiles(training_trips, TARGET, QUANTILES)
        return cls() if low is None else cls(low, high)

    def category(self, demand: Column) -> Column:
        """Classify ``demand``. Values equal to a threshold are medium."""
        return (
            F.when(demand < self.low, "Low")
            .when(demand > self.high, "High")
            .otherwise("Medium")
        )

    def describe(self, trips: DataFrame) -> DataFrame:
        """Return a single row with the thresholds and the number of ``trips`` in each category."""
        category = self.category(F.col(TARGET))
        return trips.agg(
            F.lit(self.low).alias("low_threshold"),
            F.lit(self.high).alias("high_threshold"),
            *[
                F.count_if(category == name).alias(f"{name.lower()}_trips")
                for name in CATEGORIES
            ],
        )
