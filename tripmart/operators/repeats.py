"""Row deduplication and content hashing."""

from __future__ import annotations

from collections.abc import Collection, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.blocks import BATCH_ROWS, apply_to_buckets, choose_bucket_count
from tripmart.operators.skew import estimate_size_bytes, find_hot_keys

# Below this on-disk size, packing rows for the shuffle isn't worth the Python worker startup cost.
_LONG_TABLE_BYTES = 8 * 2**20


def deduplicate_with_counts(
    rows: DataFrame, keep: Collection[str], together: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on all columns except ``row_id``, returning the minimum id, the ``keep`` columns and ``copies``.

    Partial aggregation merges duplicates before the shuffle, so heavily duplicated rows cause no skew.
    Columns outside ``keep`` are still part of the deduplication key, but are shuffled only as a 128-bit
    fingerprint; the collision probability for a trillion rows is about 1e-15.

    Large tables are partitioned by ``together``, a subset of the kept columns, except for hot keys. This keeps
    per-partition string cardinality stable as the table grows, so it compresses as well as a small table.
    """
    data_cols = [name for name in rows.columns if name != "row_id"]
    kept_cols = [name for name in data_cols if name in keep]
    hashed_cols = [name for name in data_cols if name not in keep]
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    hash_args = ", ".join(f"`{name}`, isnull(`{name}`)" for name in hashed_cols)
    fingerprint = [
        F.expr(f"xxhash64({seed}, {hash_args})") for seed in (1, 2) if hashed_cols
    ]
    if estimate_size_bytes(rows) > _LONG_TABLE_BYTES:
        hashes = [
            hash_expr.alias(f"_fingerprint{i}")
            for i, hash_expr in enumerate(fingerprint)
        ]
        return _deduplicate_in_buckets(
            rows.select(*kept_cols, *hashes, "row_id"), together
        ).select("row_id", *kept_cols, "copies")
    deduplicated_df = rows.groupBy(*kept_cols, *fingerprint).agg(
        F.min("row_id").alias("row_id"), F.count("*").alias("copies")
    )
    return deduplicated_df.select("row_id", *kept_cols, "copies")


def _deduplicate_in_buckets(rows: DataFrame, together: Sequence[str]) -> DataFrame:
    counted_df = rows.withColumn("copies", F.lit(1).cast("bigint"))
    keys = rows.drop("row_id").columns
    columns = counted_df.columns
    total_rows = rows.count()
    bucket_key = F.xxhash64(*keys)
    if together:
        bucket_key = F.when(
            find_hot_keys(rows, together, total_rows).is_hot, bucket_key
        ).otherwise(F.xxhash64(*together))

    def merge_duplicates(table: pa.Table) -> pa.Table:
        aggregated = table.group_by(keys, use_threads=False).aggregate(
            [("row_id", "min"), ("copies", "sum")]
        )
        return aggregated.rename_columns(
            {"row_id_min": "row_id", "copies_sum": "copies"}
        ).select(columns)

    return apply_to_buckets(
        counted_df,
        bucket_key,
        choose_bucket_count(rows.sparkSession, total_rows),
        lambda bucket: merge_duplicates(bucket)
        .sort_by("row_id")
        .to_batches(BATCH_ROWS),
        counted_df.schema.toNullable(),
        combine=merge_duplicates,
    )


def content_digest(columns: Sequence[str]) -> Column:
    """Return a 32-byte SHA-256 digest of the columns that distinguishes nulls, empty strings and value positions."""
    return F.unhex(F.sha2(F.to_json(F.array(*columns)), 256))
