"""Check that route means by month and service type are computed with a single shuffle of compressed totals."""

from __future__ import annotations

from datetime import date

from tests.support import get_shuffle_columns
from tripmart.features.serving import build_route_means
from tripmart.sources.tables import create_literal_df


def test_route_means_skip_nulls_and_shuffle_once(spark, as_if_large):
    trips = [
        ("Bus", "A-B", "Express", date(2024, 1, 5), 10.0),
        ("Bus", "A-B", "Local", date(2023, 1, 6), 20.0),
        ("Bus", "A-B", "Local", date(2024, 2, 7), 40.0),
        ("Bus", "A-B", "Local", date(2024, 3, 7), None),
        ("Air", "A-B", None, date(2024, 2, 7), 7.0),
        ("Air", None, None, None, 1.0),
    ]
    schema = "transport_mode string, route string, mode_type string, trip_date date, passengers double"
    means_df = build_route_means(create_literal_df(spark, trips * 3, schema))
    assert get_shuffle_columns(means_df) == [["bucket", "block"]]
    assert {row[:2]: row[2:] for row in means_df.collect()} == {
        ("Bus", "A-B"): ({1: 15.0, 2: 40.0, 3: None}, {"Express": 10.0, "Local": 30.0}),
        ("Air", "A-B"): ({2: 7.0}, {}),
        ("Air", None): ({}, {}),
    }
