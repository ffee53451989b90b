"""Single-pass approximate aggregations with bounded error, for inputs where exact results are too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.features.columns import ROUTE_KEY, TARGET
from tripmart.functions.modes import ALL_MODES_LABEL

# A quantile sketch with accuracy A has a relative rank error of at most 1/A.
QUARTILE_ACCURACY = 10_000
MEDIAN_ACCURACY = 1_000
# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_PRECISION = 14


def estimate_quartiles(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the exact non-null count and approximate quartiles of each measure."""
    measure_structs = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("value_count"),
            F.percentile_approx(name, [0.25, 0.5, 0.75], QUARTILE_ACCURACY).alias(
                "quartiles"
            ),
        )
        for name in measures
    ]
    return df.select(F.inline(F.array(measure_structs))).selectExpr(
        "measure",
        "value_count",
        "quartiles[0] AS q1",
        "quartiles[1] AS median_value",
        "quartiles[2] AS q3",
    )


def estimate_route_medians(trips: DataFrame) -> DataFrame:
    """Estimate the median demand of each route. Sketches merge map-side, so hot keys shuffle little data."""
    return trips.groupBy(*ROUTE_KEY).agg(
        F.count("*").alias("trips"),
        F.percentile_approx(TARGET, 0.5, MEDIAN_ACCURACY).alias("median_estimate"),
    )


def estimate_distinct_routes(trips: DataFrame) -> DataFrame:
    """Estimate distinct routes by mode and year, with totals. Totals merge the HLL sketches to avoid a rescan."""
    return (
        trips.groupBy(
            "transport_mode", F.year("trip_date").cast("string").alias("year_label")
        )
        .agg(
            F.count("*").alias("trips"),
            F.hll_sketch_agg("route", DISTINCT_PRECISION).alias("routes"),
        )
        .cube("transport_mode", "year_label")
        .agg(
            F.sum("trips").alias("trips"),
            F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("routes_estimate"),
        )
        .fillna(ALL_MODES_LABEL)
    )
