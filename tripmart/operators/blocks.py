"""Bucketed processing that shuffles rows as compressed columnar blocks.

This is an alternative to ``groupBy(bucket).applyInArrow`` for large tables with small fields. Spark shuffles such
rows at several times their stored size and then sorts them, spilling to disk if needed. Here rows are shuffled as
Parquet blocks and each bucket gets its own partition, so Spark has nothing to sort or spill.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmart.operators.skew import rows_per_task
from tripmart.session import get_shuffle_partitions

BUCKET_ROWS = 400_000
BATCH_ROWS = 2**15

_CHUNK_BYTES = 64 * 2**20
_BUCKETS_PER_TASK = 8


def choose_bucket_count(spark: SparkSession, total_rows: int) -> int:
    """Return a bucket count that keeps the cores busy and limits each bucket to about ``BUCKET_ROWS`` rows."""
    max_useful_tasks = math.ceil(total_rows / rows_per_task(spark, total_rows))
    parallelism = min(
        max_useful_tasks,
        get_shuffle_partitions(spark),
        max(8, 2 * spark.sparkContext.defaultParallelism),
    )
    return max(1, parallelism, math.ceil(total_rows / BUCKET_ROWS))


def coalesce_buckets(buckets: DataFrame, total_rows: int) -> DataFrame:
    """Coalesce the output of a block shuffle to several buckets per task, as input for the next block shuffle.

    Every task writes one block per bucket, so with one task per bucket, doubling the rows halves the block size and
    hurts compression. A coalesced task still processes one bucket at a time and keeps the other rows compressed.
    """
    spark = buckets.sparkSession
    num_buckets = choose_bucket_count(spark, total_rows)
    num_tasks = max(
        2 * spark.sparkContext.defaultParallelism,
        math.ceil(num_buckets / _BUCKETS_PER_TASK),
    )
    return buckets.coalesce(num_tasks) if num_tasks < num_buckets else buckets


def apply_to_buckets(
    rows: DataFrame,
    partition_key: Column,
    count: int,
    func: Callable[[pa.Table], Iterable[pa.RecordBatch]],
    schema: StructType,
    combine: Callable[[pa.Table], pa.Table] = lambda rows: rows,
) -> DataFrame:
    """Bucket ``rows`` by ``partition_key`` modulo ``count`` and apply ``func`` to each bucket.

    Bucket n becomes output partition n. ``combine`` is an optional map-side combiner, applied to subsets of a
    bucket's rows before the shuffle.
    """
    arrow_schema = to_arrow_schema(rows.schema.toNullable())

    def read_blocks(blocks: list[bytes]) -> pa.Table:
        # Single-fragment and merged blocks differ in column nullability, so cast each one before concatenating.
        return pa.concat_tables(
            _deserialise_block(block).cast(arrow_schema) for block in blocks
        ).combine_chunks()

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Buffer a task's rows as compressed fragments and emit one block per bucket, as small blocks compress poorly.

        All input is read before any output is emitted, so the worker's socket never fills in both directions.
        """
        fragments_by_bucket = defaultdict(list)
        for chunk in _combine_batches(batches):
            bucket_ids = chunk["_bucket"].to_numpy()
            payload = chunk.drop_columns("_bucket")
            sort_order = np.argsort(bucket_ids, kind="stable")
            for row_indices in np.split(
                sort_order, np.flatnonzero(np.diff(bucket_ids[sort_order])) + 1
            ):
                fragments_by_bucket[bucket_ids[row_indices[0]]].append(
                    _serialise_block(combine(payload.take(row_indices)))
                )
        while fragments_by_bucket:
            bucket_id, fragments = fragments_by_bucket.popitem()
            block = (
                fragments[0]
                if len(fragments) == 1
                else _serialise_block(read_blocks(fragments))
            )
            yield pa.record_batch(
                {"bucket": pa.array([bucket_id], pa.int32()), "block": [block]}
            )

    def process_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if blocks := [block.as_py() for batch in batches for block in batch["block"]]:
            yield from func(read_blocks(blocks))

    # Parquet accepts a null struct only if its fields are nullable too. Avoid casting other columns: each cast would
    # double the constraints that the optimiser infers from an expression over all columns.
    columns = [
        (
            F.col(field.name)
            if field.dataType == source_field.dataType
            else F.col(field.name).cast(field.dataType)
        )
        for source_field, field in zip(rows.schema, rows.schema.toNullable())
    ]
    bucketed_df = rows.select(
        *columns, F.pmod(partition_key, F.lit(count)).cast("int").alias("_bucket")
    )
    blocks_df = bucketed_df.mapInArrow(pack_blocks, "bucket int, block binary")
    return blocks_df.repartitionById(count, "bucket").mapInArrow(process_bucket, schema)


def join_in_buckets(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, left_rows: int
) -> DataFrame:
    """Run an ``inner`` or ``left`` join of two large tables. The join ``keys`` must not be skewed."""
    left_columns = left.columns
    right_fields = [field for field in right.schema if field.name not in keys]
    join_type = {"inner": "inner", "left": "left outer"}[how]
    right_columns = [field.name for field in right_fields]

    def join_bucket(bucket: pa.Table) -> Iterator[pa.RecordBatch]:
        def get_indexed_keys(side: str) -> pa.Table:
            row_indices = np.flatnonzero(
                bucket["_is_left"].to_numpy() == (side == "_left")
            )
            return (
                bucket.select(keys).take(row_indices).append_column(side, [row_indices])
            )

        index_pairs = get_indexed_keys("_left").join(
            get_indexed_keys("_right"), keys, join_type=join_type, use_threads=False
        )
        for batch in (
            index_pairs.select(["_left", "_right"])
            .sort_by("_left")
            .to_batches(BATCH_ROWS)
        ):
            sides = bucket.select(left_columns).take(batch["_left"]), bucket.select(
                right_columns
            ).take(batch["_right"])
            yield from pa.table(
                sides[0].columns + sides[1].columns, left_columns + right_columns
            ).to_batches()

    union_df = left.withColumn("_is_left", F.lit(True)).unionByName(
        right.withColumn("_is_left", F.lit(False)), allowMissingColumns=True
    )
    num_buckets = choose_bucket_count(left.sparkSession, left_rows + right.count())
    return apply_to_buckets(
        union_df,
        F.xxhash64(*keys),
        num_buckets,
        join_bucket,
        StructType([*left.schema, *right_fields]).toNullable(),
    )


def compute_group_ids(
    rows: pa.Table, keys: Sequence[str], within: np.ndarray | int = 0
) -> np.ndarray:
    """Return each row's zero-based group ID, grouping by ``keys`` and ``within``. Nulls compare equal."""
    for key in keys:
        encoded = rows[key].combine_chunks().dictionary_encode("encode")
        within = pd.factorize(
            within * len(encoded.dictionary) + encoded.indices.to_numpy()
        )[0]
    return within


def _combine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= _CHUNK_BYTES:
            chunk = pa.Table.from_batches(buffer).combine_chunks()
            buffer = []
            buffered_bytes = 0
            yield chunk
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _choose_encoding(column: pa.ChunkedArray) -> str | None:
    """Return a Parquet encoding for ``column``, or None for dictionary encoding, which only helps if values repeat."""
    if column.type == pa.int64():
        num_decreases = np.count_nonzero(np.diff(column.drop_null().to_numpy()) < 0)
        return (
            "DELTA_BINARY_PACKED"
            if num_decreases <= len(column) // 1000
            else "BYTE_STREAM_SPLIT"
        )
    if column.type != pa.float64():
        return None
    distinct_ratio = len(column.unique()) / max(1, len(column) - column.null_count)
    if distinct_ratio > 0.95:
        return "BYTE_STREAM_SPLIT"
    return "PLAIN" if distinct_ratio > 0.5 else None


def _serialise_block(rows: pa.Table) -> bytes:
    """Serialise ``rows`` as compressed Parquet, prefixed with the decompressed length.

    Blocks shrink as the bucket count grows, so omit the Arrow schema and compress the footer too to limit overhead.
    """
    sink = pa.BufferOutputStream()
    encodings = {
        name: encoding
        for name in rows.column_names
        if (encoding := _choose_encoding(rows[name]))
    }
    pq.write_table(
        rows,
        sink,
        compression="zstd",
        use_dictionary=[name for name in rows.column_names if name not in encodings],
        column_encoding=encodings,
        write_statistics=False,
        store_schema=False,
    )
    parquet_buffer = sink.getvalue()
    return len(parquet_buffer).to_bytes(4) + pa.compress(
        parquet_buffer, "zstd", asbytes=True
    )


def _deserialise_block(block: bytes) -> pa.Table:
    parquet_buffer = pa.decompress(block[4:], int.from_bytes(block[:4]), "zstd")
    return pq.ParquetFile(pa.BufferReader(parquet_buffer)).read(use_threads=False)
