"""Feature engineering jobs that prepare trips of all modes for the demand models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.features import serving, timeline
from tripmart.features.columns import ENCODED_FEATURES, TARGET, TRIP_KEY
from tripmart.features.demand import (
    METADATA_COLUMNS,
    TIMELINE_INPUTS,
    build_demand_features,
)
from tripmart.features.unified import UNIFIED_TRIPS
from tripmart.forecast.categories import DemandThresholds
from tripmart.operators.codes import build_codes
from tripmart.plans.workspace import Workspace
from tripmart.session import run_concurrently


def unified_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Conform bus, rail and air trips to one schema, estimating distance, fare or seats where a source lacks them."""
    return Workspace(spark, data_dir, output_dir).trips(*UNIFIED_TRIPS.types)


def time_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Number all trips chronologically and split them 70/15/15 into training, validation and test sets."""
    return (
        Workspace(spark, data_dir, output_dir)
        .timeline()
        .trips.select(*TRIP_KEY, "trip_date", "trip_no", "split")
    )


def split_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise each split's size, date range and mean demand per mode, to reveal drift between the splits."""
    return timeline.describe_splits(
        Workspace(spark, data_dir, output_dir).splits(TARGET)
    )


def category_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the label encodings for routes, service types and operators."""
    return Workspace(spark, data_dir, output_dir).write_codes().table


def demand_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the 26 model features for every trip, using only data available before departure."""
    workspace = Workspace(spark, data_dir, output_dir)
    trips_df = workspace.trips(*TIMELINE_INPUTS)
    inputs = run_concurrently(
        spark,
        lambda: timeline.build_timeline(trips_df),
        lambda: build_codes(
            timeline.assign_trip_dates(trips_df), list(ENCODED_FEATURES)
        ),
        lambda: workspace.raw("holidays"),
    )
    return build_demand_features(*inputs).drop(*METADATA_COLUMNS)


def training_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feature matrix, imputing missing history from training statistics only."""
    return (
        Workspace(spark, data_dir, output_dir)
        .write_matrix()
        .rows.drop(*METADATA_COLUMNS, "filled_mask")
    )


def expanding_folds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Describe the three expanding-window cross-validation folds used for hyperparameter tuning."""
    return timeline.describe_folds(
        Workspace(spark, data_dir, output_dir).splits(TARGET)
    )


def demand_thresholds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate the thresholds between low, medium and high demand on the training split."""
    train_df = Workspace(spark, data_dir, output_dir).splits(TARGET).split("train")
    return DemandThresholds.calibrate(train_df).describe(train_df)


def route_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each route's latest and overall demand statistics for scoring new trips."""
    workspace = Workspace(spark, data_dir, output_dir)
    return serving.store_route_history(
        workspace.store, workspace.timeline("route", TARGET).trips
    ).routes
