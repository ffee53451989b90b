"""Tests that operators that shuffle compressed blocks match their row-based equivalents."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tripmart.operators import repeats
from tripmart.operators.blocks import BUCKET_ROWS, choose_bucket_count
from tripmart.operators.history import with_history
from tripmart.operators.numbering import number_rows_by_quantile, number_rows
from tripmart.operators.skew import find_hot_keys, two_scan_lookup_join, rows_per_task


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which half the rows share one key and some keys are null."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 90) END AS key"
    return spark.range(1, 3001).selectExpr("id", key_expr, "id % 11 / 3 AS value")


@pytest.fixture
def entries(spark):
    return spark.range(60).selectExpr(
        "if(id = 0, 'hot', nullif(string(id), '2')) AS key", "id + 100 AS code"
    )


def test_rows_per_bucket_and_task_are_bounded_for_large_tables(spark):
    assert (
        10**9 / choose_bucket_count(spark, 10**9) <= BUCKET_ROWS
        and rows_per_task(spark, 10**9) <= BUCKET_ROWS
    )


def test_history_with_lookup_matches_window_functions_and_left_join(
    rows, entries, as_if_large
):
    hot_keys = find_hot_keys(rows, ["key"])
    window = Window.partitionBy("key").orderBy("id")
    actual = with_history(
        rows,
        hot_keys,
        position="id",
        value="value",
        means={"mean": []},
        lags=1,
        entries=entries,
    )
    mean = F.avg("value").over(window.rowsBetween(Window.unboundedPreceding, -1))
    expected = rows.join(entries, "key", "left").withColumns(
        {"previous_1": F.lag("value").over(window), "mean": mean}
    )
    assert hot_keys.hashes
    assert_same_rows(actual, expected.select(actual.columns))


def test_two_scan_lookup_join_matches_left_join(rows, entries, as_if_large):
    assert_same_rows(
        two_scan_lookup_join(rows, entries, ["key"]), rows.join(entries, "key", "left")
    )


@pytest.mark.parametrize("condition", ["true", "false"])
def test_quantile_row_numbering_matches_standard_numbering(
    rows, as_if_large, condition
):
    rows = rows.filter(condition)
    sort_cols = ["value", "id"]
    actual = number_rows_by_quantile(rows, sort_cols, F.col("value"), "number")
    expected = number_rows(rows, sort_cols, "number")
    assert actual.total == expected.total
    assert_same_rows(actual.rows, expected.rows)


@pytest.mark.parametrize("keep", [[], ["key"], ["key", "text"]])
def test_large_table_deduplication_matches_small_table_path(
    rows, as_if_large, monkeypatch, keep
):
    raw_df = rows.selectExpr(
        "id AS row_id", "key", "elt(int(id % 3 + 1), '', 'é', NULL) AS text"
    )
    expected = repeats.deduplicate_with_counts(raw_df.union(raw_df), keep)
    monkeypatch.setattr(repeats, "_LONG_TABLE_BYTES", 0)
    assert_same_rows(
        repeats.deduplicate_with_counts(raw_df.union(raw_df), keep), expected
    )
