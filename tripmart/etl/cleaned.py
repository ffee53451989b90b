"""Cleaning results, outlier bounds and audit reports for a single source."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.numeric import clamp

OUTLIER_IQR_MULTIPLIER = 3


def compute_outlier_fences(
    q1: float, q3: float, iqr_multiplier: float = OUTLIER_IQR_MULTIPLIER
) -> tuple[float, float]:
    """Return the lower and upper fences, ``iqr_multiplier`` interquartile ranges beyond the quartiles."""
    return q1 - iqr_multiplier * (q3 - q1), q3 + iqr_multiplier * (q3 - q1)


def to_passenger_count() -> Column:
    """Convert the imputed ``passengers`` column to a non-negative integer, truncating fractions."""
    return F.greatest("passengers", F.lit(0.0)).cast("bigint")


@dataclass(frozen=True)
class OutlierBounds:
    """Optional lower and upper bounds for capping outliers in one column."""

    column: str
    lower: float | None = None
    upper: float | None = None

    @property
    def capped(self) -> Column:
        return clamp(F.col(self.column), self.lower, self.upper)


@dataclass(frozen=True)
class CleaningResult:
    """A cleaned ``table`` and its ``parsed`` input, which is deduplicated and typed but not imputed or capped."""

    source: str
    table: DataFrame
    parsed: DataFrame
    medians: Mapping[str, float]
    cap: OutlierBounds | None = None
    date_column: str | None = None
    drops_bad_dates: bool = False

    @property
    def _kept(self) -> str:
        return f"{self.date_column} IS NOT NULL" if self.drops_bad_dates else "true"

    def audit(self) -> DataFrame:
        """Return a one-row summary of dropped rows, imputed and capped values, and the bounds applied."""
        bounds = self.cap or OutlierBounds("passengers")
        imputed_df = self.parsed.withColumn(
            "was_missing", F.isnull("passengers")
        ).fillna(dict(self.medians))
        return imputed_df.agg(
            F.lit(self.source).alias("source_dataset"),
            F.expr("coalesce(sum(copies), 0) AS raw_rows"),
            F.expr("coalesce(sum(copies - 1), 0) AS repeats_removed"),
            F.count_if(
                F.isnull(self.date_column) if self.date_column else F.lit(False)
            ).alias("bad_dates"),
            F.expr(f"count_if({self._kept} AND was_missing) AS passengers_filled"),
            F.expr(f"count_if({self._kept} AND passengers < 0) AS passengers_raised"),
            F.count_if(
                F.expr(self._kept) & (bounds.capped != F.col(bounds.column))
            ).alias("values_capped"),
            F.lit(self.medians["passengers"]).alias("passenger_median"),
            F.lit(bounds.lower).cast("double").alias("lower_limit"),
            F.lit(bounds.upper).cast("double").alias("upper_limit"),
        )

    def fill_report(self) -> DataFrame:
        """Return one row per imputed column with its null count among retained rows and its fill value."""
        column_stats = [
            F.struct(
                F.lit(column).alias("column_name"),
                F.count_if(F.isnull(column)).alias("values_filled"),
                F.lit(median).alias("fill_value"),
            )
            for column, median in self.medians.items()
        ]
        stats_df = self.parsed.filter(self._kept).agg(
            F.count("*").alias("clean_rows"), F.array(column_stats).alias("fills")
        )
        return stats_df.select(
            F.lit(self.source).alias("source_dataset"), F.inline("fills"), "clean_rows"
        )
