"""Hash bucketing by key, so that a lookup of a few keys reads only a few Parquet pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_COLUMN = "bucket"
_NUM_BUCKETS = 4096


def _hash_bucket(key: Column | str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(_NUM_BUCKETS)).cast("int")


def cluster_by_bucket(df: DataFrame, key: str) -> DataFrame:
    """Add ``BUCKET_COLUMN``, then repartition and sort so each bucket is written as contiguous pages in one file."""
    return (
        df.withColumn(BUCKET_COLUMN, _hash_bucket(key))
        .repartition(BUCKET_COLUMN)
        .sortWithinPartitions(BUCKET_COLUMN)
    )


def build_bucket_filter(df: DataFrame, *keys: str) -> Column:
    """Build a Parquet pushdown predicate that matches the buckets of the values in the ``keys`` columns."""
    buckets_df = df.select(
        F.explode(F.array(*map(_hash_bucket, keys))).alias(BUCKET_COLUMN)
    ).agg(F.collect_set(BUCKET_COLUMN))
    bucket_list_sql = ", ".join(map(str, buckets_df.first()[0]))
    return F.expr(
        f"{BUCKET_COLUMN} IN ({bucket_list_sql})" if bucket_list_sql else "false"
    )
