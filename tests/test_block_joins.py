"""Tests that joins over compressed blocks match native Spark joins."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows
from tripmart.operators.blocks import join_in_buckets
from tripmart.operators.skew import lookup_join


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("right_rows", [0, 60])
def test_matches_spark_join_for_null_duplicate_and_unmatched_keys(
    spark, as_if_large, how, right_rows
):
    left = spark.range(500).selectExpr(
        "nullif(id % 50, 3) AS key", "id", "timestamp_seconds(id) AS seen_at"
    )
    right = spark.range(right_rows).selectExpr(
        "nullif(id % 40, 5) AS key", "string(id) AS name"
    )
    assert_same_rows(
        join_in_buckets(left, right, ["key"], how, 500), left.join(right, "key", how)
    )


def test_skewed_lookup_join_supports_bucketed_join(spark, as_if_large):
    skewed_df = spark.range(900).selectExpr("if(id % 2 = 0, 0, id % 70) AS key", "id")
    lookup_df = spark.range(50).selectExpr("id AS key", "id * 3 AS code")
    assert_same_rows(
        lookup_join(skewed_df, lookup_df, ["key"], shuffle_join=join_in_buckets),
        skewed_df.join(lookup_df, "key", "left"),
    )
