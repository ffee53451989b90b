"""Tests for loading, reloading and validating the warehouse."""

from __future__ import annotations

import pytest
from tests.support import to_pandas, create_df
from tripmart.warehouse.facts import with_trip_id


def test_trip_ids_are_unique_for_extreme_row_ids(spark):
    trips_df = create_df(
        spark,
        source_dataset=["bus", "flights"] * 2,
        row_id=[2**63 - 1] * 2 + [-(2**63)] * 2,
    )
    assert to_pandas(with_trip_id(trips_df, "fact_id")).fact_id.nunique() == 4


def test_trip_id_is_independent_of_other_rows(spark):
    base_df = create_df(
        spark,
        source_dataset=["bus", "railways", "flights"] * 2,
        row_id=[7] * 3 + [-7] * 3,
    )
    extreme_df = create_df(spark, source_dataset=["bus"], row_id=[2**62])
    base_rows, all_rows = (
        set(with_trip_id(df, "fact_id").collect())
        for df in (base_df, base_df.union(extreme_df))
    )
    assert base_rows < all_rows and len({trip.fact_id for trip in all_rows}) == 7
