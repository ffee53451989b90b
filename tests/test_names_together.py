"""Check that deduplicating a large table spreads a hot key across partitions and keeps every other key in one."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tripmart.etl.mapping import derived, parse_and_deduplicate
from tripmart.functions.text import tidy_name
from tripmart.operators import repeats


def test_only_hot_key_is_spread_across_partitions(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(repeats, "_LONG_TABLE_BYTES", 0)
    raw_df = spark.range(3000, numPartitions=3).selectExpr(
        "id AS row_id",
        "if(id % 2 = 0, '0', nullif(string(id % 100), '1')) AS route",
        "string(id % 2000) AS remark",
    )
    parsed_df = parse_and_deduplicate(
        raw_df, {"route": derived(tidy_name, "route")}, ["route"]
    )
    actual = parsed_df.withColumn("partition", F.spark_partition_id()).toArrow()

    partitions_per_route = (
        actual.to_pandas().groupby("route", dropna=False)["partition"].nunique()
    )
    assert partitions_per_route.pop("0") == 3
    assert partitions_per_route.tolist() == [1] * 50
    deduplicated_df = raw_df.groupBy("route", "remark").agg(
        F.min("row_id").alias("row_id"), F.count("*").alias("copies")
    )
    expected = deduplicated_df.select(
        "row_id", tidy_name("route").alias("route"), "copies"
    )
    assert_same_rows(actual.drop_columns("partition"), expected)
