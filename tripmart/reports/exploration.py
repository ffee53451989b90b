"""Descriptive statistics for exploratory analysis of the raw and cleaned data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.etl.cleaned import compute_outlier_fences
from tripmart.functions.calendar import is_weekend
from tripmart.functions.parsing import parse_number
from tripmart.functions.text import contains_text, trim_whitespace
from tripmart.operators.quantiles import Distributions, exact_quantiles
from tripmart.session import run_concurrently
from tripmart.sources.scratch import stage
from tripmart.sources.tables import create_literal_df

QUARTILES = (0.25, 0.5, 0.75)
WHISKER_IQR_MULTIPLIER = 1.5


def _demand_aggregates() -> list[Column]:
    return [F.count("*").alias("trips"), F.avg("passengers").alias("avg_passengers")]


def missing_value_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null, blank and distinct values in every string column, scanning each table once.

    Counts are pre-aggregated by value, so the exact distinct count needs no second pass.
    """
    columns = {
        name: [column for column, dtype in table.dtypes if dtype == "string"]
        for name, table in tables.items()
    }
    unpivoted_dfs = [
        table.unpivot(
            [F.lit(name).alias("table_name")], columns[name], "column_name", "value"
        )
        for name, table in tables.items()
    ]
    key_cols = ["table_name", "column_name"]
    counts_df = (
        reduce(DataFrame.union, unpivoted_dfs)
        .groupBy(*key_cols, "value")
        .agg(F.count("*").alias("cells"))
        .groupBy(*key_cols)
        .agg(
            F.sum("cells").alias("total_rows"),
            F.sum(F.when(F.isnull("value"), F.col("cells"))).alias("null_count"),
            F.sum(F.when(trim_whitespace("value") == "", F.col("cells"))).alias(
                "blank_count"
            ),
            F.count("value").alias("distinct_count"),
        )
    )
    column_keys = [(name, column) for name in columns for column in columns[name]]
    all_columns_df = create_literal_df(
        counts_df.sparkSession, column_keys, "table_name string, column_name string"
    )
    return all_columns_df.join(counts_df, key_cols, "left").fillna(0)


def numeric_profile(raw_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Parse string columns as numbers and compute counts, mean, standard deviation, min, max and exact quartiles."""
    numeric_df = stage(
        raw_df.select([parse_number(name).alias(name) for name in measures])
    )

    def compute_quantiles() -> tuple[Distributions, dict]:
        distributions = Distributions(numeric_df, measures)
        return distributions, distributions.quantiles([0.0, *QUARTILES, 1.0])

    moments_df = numeric_df.selectExpr(
        *[f"array(avg({name}), stddev_samp({name})) AS {name}" for name in measures]
    )
    (distributions, quantiles), moments = run_concurrently(
        raw_df.sparkSession, compute_quantiles, moments_df.first
    )
    return create_literal_df(
        raw_df.sparkSession,
        [
            (
                name,
                distributions.count(name),
                distributions.missing(name),
                *moments[name],
                *quantiles[name],
            )
            for name in measures
        ],
        "measure string, value_count bigint, missing_count bigint, mean_value double, std_value double, "
        "min_value double, q1 double, median_value double, q3 double, max_value double",
    )


def compute_box_plot_stats(df: DataFrame, column: str) -> DataFrame:
    """Return a single row with the quartiles, whiskers and outlier counts of a column."""
    q1, median, q3 = (
        F.lit(quartile).cast("double")
        for quartile in exact_quantiles(df, column, QUARTILES)
    )
    lower_fence, upper_fence = compute_outlier_fences(q1, q3, WHISKER_IQR_MULTIPLIER)
    value = F.col(column)
    return df.agg(
        F.count(value).alias("trips"),
        F.min(value).alias("min_value"),
        F.min(F.when(value >= lower_fence, value)).alias("lower_whisker"),
        q1.alias("q1"),
        median.alias("median_value"),
        q3.alias("q3"),
        F.max(F.when(value <= upper_fence, value)).alias("upper_whisker"),
        F.max(value).alias("max_value"),
        F.count_if(value < lower_fence).alias("low_outliers"),
        F.count_if(value > upper_fence).alias("high_outliers"),
    )


def mean_demand_by_group(trips: DataFrame) -> DataFrame:
    """Compute mean demand by route, day of week and day type (weekend or weekday) in a single scan."""
    dimensions_df = trips.select(
        "passengers",
        "route",
        F.weekday("trip_date").cast("string").alias("dow"),
        F.when(is_weekend("trip_date"), "Weekend")
        .otherwise("Weekday")
        .alias("day_type"),
    )
    unpivoted_df = dimensions_df.unpivot(
        "passengers", ["route", "dow", "day_type"], "dimension", "group_label"
    )
    return unpivoted_df.groupBy("dimension", "group_label").agg(*_demand_aggregates())


def monthly_demand(trips: DataFrame) -> DataFrame:
    """Return mean demand as a monthly time series with no gaps. Months without trips have a null mean."""
    monthly_df = trips.groupBy(F.last_day("trip_date").alias("month_end")).agg(
        *_demand_aggregates()
    )
    month_spine_df = trips.selectExpr(
        "explode(sequence(trunc(min(trip_date), 'month'), trunc(max(trip_date), 'month'), INTERVAL 1 MONTH)) AS month"
    ).select(F.last_day("month").alias("month_end"))
    return month_spine_df.join(monthly_df, "month_end", "left").fillna({"trips": 0})


def route_demand_for_service_class(trips: DataFrame, search_text: str) -> DataFrame:
    """Aggregate demand by route for trips whose service class contains ``search_text``."""
    return (
        trips.filter(contains_text("bus_type", search_text))
        .groupBy("route")
        .agg(*_demand_aggregates())
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each ordered pair of columns, using rows where both are non-null.

    The correlation is null if either column is constant across those rows.
    """
    pairs = list(combinations_with_replacement(columns, 2))
    pair_structs_sql = ", ".join(
        f"struct(double({a}) AS x, double({b}) AS y)" for a, b in pairs
    )
    pair_stats_df = (
        df.selectExpr(f"posexplode(array({pair_structs_sql})) AS (pair_no, pair)")
        .selectExpr("pair_no", "pair.x", "pair.y")
        .dropna()
        .groupBy("pair_no")
        .agg(
            F.expr("count(*) AS pair_count"),
            F.expr("min(x) < max(x) AND min(y) < max(y) AS varies"),
            F.expr(
                "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)) AS pearson"
            ),
        )
    )
    matrix_cells = [
        (a, b, pairs.index((a, b) if (a, b) in pairs else (b, a)))
        for a, b in product(columns, repeat=2)
    ]
    return (
        create_literal_df(
            df.sparkSession,
            matrix_cells,
            "feature_a string, feature_b string, pair_no int",
        )
        .join(pair_stats_df, "pair_no", "left")
        .selectExpr(
            "feature_a",
            "feature_b",
            "coalesce(pair_count, 0) AS pair_count",
            "if(varies, if(feature_a = feature_b, 1d, greatest(-1d, least(1d, pearson))), NULL) AS correlation",
        )
    )
