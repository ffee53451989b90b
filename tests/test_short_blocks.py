"""Check that blocks stay compact and preserve column types when a high bucket count leaves few rows per block."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripmart.operators import blocks


def test_small_blocks_have_low_per_row_overhead():
    rng = np.random.default_rng(2)
    table = pa.table(
        {f"measure_{i}": rng.integers(0, 60_000, 20_000) for i in range(12)}
    )
    small_table = table.slice(0, 200)
    assert len(blocks._serialise_block(small_table)) / len(small_table) < 1.3 * len(
        blocks._serialise_block(table)
    ) / len(table)


@pytest.mark.parametrize("count", [30, 6000])
def test_column_types_round_trip_through_block_shuffle(spark, count):
    df = spark.range(count, numPartitions=1).selectExpr(
        "id",
        "nullif(string(id), '3') AS name",
        "timestamp_seconds(id) AS seen_at",
        "timestamp_ntz'2024-05-01 10:00:00' AS local_time",
        "make_dt_interval(int(id)) AS wait",
        "array(id, NULL) AS items",
        "if(id > 2, map('a', id / 3), NULL) AS means",
        "if(id > 4, struct(id, date'2024-05-01' AS day), NULL) AS place",
    )
    shuffled_df = blocks.apply_to_buckets(
        df, F.col("id"), 2, lambda bucket: bucket.to_batches(), df.schema.toNullable()
    )
    assert sorted(shuffled_df.collect()) == df.collect()
