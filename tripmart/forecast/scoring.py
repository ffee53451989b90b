"""Score historical trips and forecast requests: predicted demand, demand category and vehicle count."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.features.columns import TARGET
from tripmart.features.matrix import TrainingMatrix
from tripmart.features.serving import (
    MEAN_KEYS,
    RouteHistory,
    with_request_features,
    with_what_if_features,
)
from tripmart.forecast.categories import DemandThresholds
from tripmart.forecast.models import DemandModel
from tripmart.functions.calendar import date_key, is_weekend
from tripmart.functions.numeric import recode, round_half_even

VEHICLE_CAPACITY = 50
OVERBOOKING_FACTOR = 1.1

# Rule-based fallback when no model is saved: load factor, weekend/holiday uplift and fare sensitivity.
DEFAULT_LOAD_FACTORS = {"Bus": 0.70, "Rail": 0.75, "Air": 0.82}
DAY_OFF_EXTRA_RIDERS = 12
FARE_PER_LOST_RIDER = 150
RULE_MODEL_NAME = "rule"
# Vehicle type label returned in responses for each transport mode.
VEHICLE_TYPES = {"Bus": "Buses", "Rail": "Trains / Coaches", "Air": "Aircrafts"}

PREDICTION_COLUMNS = (
    "prediction_id",
    "transport_mode",
    "row_id",
    "trip_date",
    "date_key",
    "route",
    "mode_type",
    "split",
    "actual_demand",
    "raw_prediction",
    "predicted_demand",
    "demand_category",
    "prediction_error",
    "recommended_vehicles",
    "vehicle_capacity",
    "model_name",
)
DISPATCH_COLUMNS = ("predicted_demand", "demand_category", "recommended_vehicles")


def required_vehicles(
    demand: Column, vehicle_capacity: Column | int = VEHICLE_CAPACITY
) -> Column:
    return F.ceil(demand / vehicle_capacity)


def _with_dispatch(
    df: DataFrame, estimate: Column, thresholds: DemandThresholds
) -> DataFrame:
    demand = F.col("predicted_demand")
    return (
        df.withColumn("raw_prediction", estimate)
        .withColumn("predicted_demand", round_half_even(F.col("raw_prediction")))
        .withColumns(
            {
                "demand_category": thresholds.category(demand),
                "recommended_vehicles": required_vehicles(
                    demand, F.col("vehicle_capacity")
                ),
            }
        )
    )


def _occupancy_and_revenue_columns() -> list[Column]:
    return [
        F.expr(
            "least(100d * predicted_demand / greatest(1, capacity), 100d) AS occupancy_expected_pct"
        ),
        F.expr("predicted_demand * fare_per_passenger AS estimated_revenue"),
    ]


def _is_day_off() -> Column:
    return (F.col("is_holiday") == 1) | is_weekend("trip_date")


def score_trips(
    matrix: TrainingMatrix, model: DemandModel, thresholds: DemandThresholds
) -> DataFrame:
    """Return ``PREDICTION_COLUMNS`` for every trip, plus the untruncated target column for evaluation."""
    trips = matrix.coded_with(model.origin.codes).rows.withColumns(
        {
            "prediction_id": F.col("trip_no"),
            "date_key": date_key("trip_date"),
            "actual_demand": F.col(TARGET).cast("bigint"),
            "vehicle_capacity": F.lit(VEHICLE_CAPACITY),
            "model_name": F.lit(model.name),
        }
    )
    return (
        _with_dispatch(trips, model.prediction(), thresholds)
        .withColumn("prediction_error", F.expr("actual_demand - predicted_demand"))
        .select(*PREDICTION_COLUMNS, TARGET)
    )


@dataclass(frozen=True)
class RequestScorer:
    """A model and the historical lookup tables it needs to score batch or streaming requests."""

    model: DemandModel
    thresholds: DemandThresholds
    history: RouteHistory
    means: dict[str, DataFrame]

    def with_tables(
        self, transform: Callable[[DataFrame, str], DataFrame]
    ) -> RequestScorer:
        """Return a copy of the scorer with each lookup table replaced by ``transform(table, key_column)``."""
        lineage = self.model.origin
        encodings = lineage.codes._replace(
            table=transform(lineage.codes.table, "category")
        )
        return RequestScorer(
            replace(self.model, origin=lineage._replace(codes=encodings)),
            self.thresholds,
            replace(self.history, routes=transform(self.history.routes, "route")),
            {
                name: transform(table, MEAN_KEYS[name][-1])
                for name, table in self.means.items()
            },
        )

    def score(self, requests: DataFrame) -> DataFrame:
        """Score normalised requests, capping the demand estimate at 110% of capacity."""
        features_df = with_request_features(
            requests, self.history, self.means, self.model.origin.codes
        )
        estimate = F.greatest(
            F.least(self.model.output(), OVERBOOKING_FACTOR * F.col("capacity")),
            F.lit(0.0),
        )
        request_columns = (
            "request_id",
            "transport_mode",
            "route",
            "trip_date",
            "capacity",
            "vehicle_capacity",
        )
        return _with_dispatch(features_df, estimate, self.thresholds).select(
            *request_columns, "raw_prediction", *DISPATCH_COLUMNS
        )


def score_what_if_requests(
    requests: DataFrame,
    history: RouteHistory,
    model: DemandModel | None,
    thresholds: DemandThresholds,
) -> DataFrame:
    """Return demand, vehicles, occupancy, revenue, route history and factor impacts for each request.

    Falls back to the rule-based estimate if ``model`` is None.
    """
    features_df = with_what_if_features(
        requests, history, model.origin.codes if model else None
    )
    estimate = F.greatest(model.output() if model else _rule_estimate(), F.lit(1.0))
    return _with_dispatch(features_df, estimate, thresholds).select(
        *("request_id", "transport_mode", "route", "trip_date", "distance_km"),
        F.lit(model.name if model else RULE_MODEL_NAME).alias("model_name"),
        "raw_prediction",
        *DISPATCH_COLUMNS,
        recode(F.col("transport_mode"), VEHICLE_TYPES).alias("vehicle_type"),
        *_occupancy_and_revenue_columns(),
        "historical_median",
        F.col("rolling_mean_7").alias("recent_mean"),
        F.col("rolling_std_7").alias("recent_std"),
        "sample_trips",
        *[
            factor.impact.alias(f"{name}_impact")
            for name, factor in _build_demand_factors().items()
        ],
    )


def estimate_by_rule(requests: DataFrame, thresholds: DemandThresholds) -> DataFrame:
    """Score what-if requests with the rule-based estimate, which needs no model or route history."""
    scored_df = _with_dispatch(
        requests, F.greatest(_rule_estimate(), F.lit(1.0)), thresholds
    )
    return scored_df.select(
        "request_id",
        "transport_mode",
        *DISPATCH_COLUMNS,
        *_occupancy_and_revenue_columns(),
    )


def _rule_estimate() -> Column:
    baseline_riders = F.col("capacity") * recode(
        F.col("transport_mode"), DEFAULT_LOAD_FACTORS
    )
    extra_riders = F.when(_is_day_off(), DAY_OFF_EXTRA_RIDERS).otherwise(0)
    return (
        baseline_riders
        + extra_riders
        - F.col("fare_per_passenger") / FARE_PER_LOST_RIDER
    )


class _DemandFactor(NamedTuple):
    label: str
    impact: Column
    is_positive: Column


def _build_demand_factors() -> dict[str, _DemandFactor]:
    median = F.col("historical_median")
    trend = F.coalesce("rolling_mean_7", median)
    is_day_off = _is_day_off()
    return {
        "baseline": _DemandFactor("Route Baseline", 0.4 * median, F.lit(True)),
        "capacity": _DemandFactor(
            "Vehicle Capacity", 0.25 * F.col("capacity"), F.lit(True)
        ),
        "trend": _DemandFactor(
            "7-Day Trend (Rolling Mean)", 0.3 * (trend - median), trend >= median
        ),
        "fare": _DemandFactor(
            "Fare Level", -F.col("fare_per_passenger") / 100, F.lit(False)
        ),
        "weekend_holiday": _DemandFactor(
            "Weekend / Holiday Factor",
            F.when(is_day_off, 8.5).otherwise(-3.2),
            is_day_off,
        ),
        "distance": _DemandFactor(
            "Route Distance", 0.02 * F.col("distance_km"), F.lit(True)
        ),
    }


def compute_heuristic_impacts(requests: DataFrame) -> DataFrame:
    """Return six heuristic demand factors per request. Requests must include the route history columns."""
    factor_structs = [
        F.struct(
            F.lit(label).alias("factor"),
            impact.alias("impact"),
            F.when(is_positive, "positive").otherwise("negative").alias("direction"),
        )
        for label, impact, is_positive in _build_demand_factors().values()
    ]
    return requests.select("request_id", F.inline(F.array(factor_structs)))
