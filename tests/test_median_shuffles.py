"""Check that group medians are computed with a single shuffle of compressed counts."""

from __future__ import annotations

from tests.support import assert_same_rows, get_shuffle_columns
from tripmart.operators import quantiles
from tripmart.sources.scratch import stage


def test_group_medians_shuffle_counts_once_as_blocks(spark, as_if_large, monkeypatch):
    shuffles = []
    monkeypatch.setattr(
        quantiles,
        "stage",
        lambda df: shuffles.extend(get_shuffle_columns(df)) or stage(df),
    )
    input_df = spark.range(3001).selectExpr(
        "nullif(id % 40, 3) AS key", "nullif(id * id % 97, 5) - 20d AS value"
    )
    expected = (
        input_df.dropna().groupBy("key").agg({"value": "median"}).toDF("key", "middle")
    )
    assert_same_rows(
        quantiles.group_medians(input_df, ["key"], "value", "middle"), expected
    )
    assert shuffles == [["bucket", "block"]]
    assert quantiles.group_medians(
        input_df.filter("value > 999"), ["key"], "value", "middle"
    ).isEmpty()
