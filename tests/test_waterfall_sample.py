"""Tests that sampling waterfall explanations avoids a full sort of the test set."""

from __future__ import annotations

from tests.support import get_shuffle_columns
from tripmart.plans.forecasting import sample_waterfalls


def test_shuffles_only_steps_of_sampled_trips(spark, data_dir):
    steps_df = sample_waterfalls(spark, data_dir, size=5, steps=3)
    assert all(
        "step_no" in columns or "sum" in columns
        for columns in get_shuffle_columns(steps_df)
    )
    assert steps_df.count() == 5 * 4
