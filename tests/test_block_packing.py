"""Tests that a task emits one block per bucket, and only after consuming all of its input."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from tripmart.operators import blocks


def test_multi_chunk_task_emits_one_block_per_bucket(spark, monkeypatch):
    df = spark.range(900).selectExpr(
        "id",
        "nullif(string(id % 7), '0') AS name",
        "if(id % 5 = 0, NULL, named_struct('day', date_from_unix_date(int(id)), 'share', id / 3)) AS seed",
    )
    captured_funcs = []
    original_map_in_arrow = type(df).mapInArrow

    def spy_map_in_arrow(self, func, schema):
        captured_funcs.append(func)
        return original_map_in_arrow(self, func, schema)

    monkeypatch.setattr(type(df), "mapInArrow", spy_map_in_arrow)
    monkeypatch.setattr(blocks, "_CHUNK_BYTES", 1)
    blocks.apply_to_buckets(
        df, F.col("id"), 3, lambda bucket: bucket.to_batches(), df.schema.toNullable()
    )
    pack, unpack = captured_funcs

    nullable_df = df.withColumn(
        "seed", F.col("seed").cast("struct<day: date, share: double>")
    )
    bucketed_table = nullable_df.withColumn("_bucket", F.expr("int(id % 3)")).toArrow()
    input_batches = iter(bucketed_table.to_batches(50))
    output_blocks = []
    for block in pack(input_batches):
        assert next(input_batches, None) is None
        output_blocks.append(block)

    assert sorted(block["bucket"][0].as_py() for block in output_blocks) == [0, 1, 2]
    expected = bucketed_table.drop_columns("_bucket").to_pylist()
    for block in output_blocks:
        assert (
            pa.Table.from_batches(unpack([block])).to_pylist()
            == expected[block["bucket"][0].as_py() :: 3]
        )
