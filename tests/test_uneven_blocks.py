"""Tests that a bucket can combine blocks from unevenly sized partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripmart.operators.blocks import apply_to_buckets


def test_bucket_combines_blocks_from_large_and_small_partitions(spark):
    """The first partition (120 MB) is packed in several chunks, the second in one. ``id`` is non-nullable."""
    df = spark.range(60_000, numPartitions=2).withColumn(
        "text", F.expr("repeat('x', if(id < 30000, 4000, 1))")
    )
    ids_df = apply_to_buckets(
        df,
        F.col("id"),
        2,
        lambda bucket: bucket.select(["id"]).to_batches(),
        df.select("id").schema.toNullable(),
    )
    assert sorted(ids_df.toArrow()["id"].to_pylist()) == list(range(60_000))
