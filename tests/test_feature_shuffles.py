"""Tests that categorical encoding avoids a row-level shuffle of trips, regardless of dictionary size."""

from __future__ import annotations

from tests.support import assert_same_rows, get_shuffle_columns
from tripmart.features.columns import ENCODED_FEATURES
from tripmart.features.demand import build_demand_features
from tripmart.features.timeline import build_timeline
from tripmart.operators.codes import build_codes


def test_codes_too_large_to_broadcast_are_joined_in_blocks(spark, as_if_large):
    trips_df = spark.range(200, numPartitions=1).selectExpr(
        "if(id % 3 = 0, 'Bus', 'Air') AS transport_mode",
        "id AS row_id",
        "date_add(date'2024-01-01', int(id)) AS trip_date",
        "string(id % 7) AS route",
        "CASE WHEN id > 9 THEN '0' WHEN id > 0 THEN string(id) END AS mode_type",
        "CASE WHEN id < 190 THEN '0' WHEN id > 190 THEN string(id - 190) END AS operator",
        *[
            f"double(id) AS {name}"
            for name in ("passengers", "capacity", "distance_km", "fare_per_passenger")
        ],
    )
    holidays_df = spark.sql(
        "SELECT '01-26' AS month_day, 'Republic Day' AS holiday_name"
    )
    features_df = build_demand_features(
        build_timeline(trips_df),
        build_codes(trips_df, list(ENCODED_FEATURES)),
        holidays_df,
    )
    assert not any("row_id" in columns for columns in get_shuffle_columns(features_df))
    code_exprs = [
        f"coalesce(bigint({column}), -1) AS {feature}"
        for column, feature in ENCODED_FEATURES.items()
    ]
    assert_same_rows(
        features_df.select("row_id", *ENCODED_FEATURES.values()),
        trips_df.selectExpr("row_id", *code_exprs),
    )
