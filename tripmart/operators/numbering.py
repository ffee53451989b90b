"""Global row numbering that avoids the single-task bottleneck of an unpartitioned window."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.numeric import case_when
from tripmart.operators.blocks import BATCH_ROWS, apply_to_buckets, choose_bucket_count
from tripmart.sources.scratch import DELTA_ENCODING_OPTIONS, stage

# monotonically_increasing_id() stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


class NumberedRows(NamedTuple):
    rows: DataFrame
    group_sizes: dict[Any, int]

    @property
    def total(self) -> int:
        return sum(self.group_sizes.values())


def number_rows(
    rows: DataFrame,
    order_cols: Sequence[Column | str],
    output: str,
    within: str | None = None,
) -> NumberedRows:
    """Assign consecutive row numbers from 1, ordered by ``order_cols``, which should have no ties.

    The rows are range partitioned on the full sort key, which also spreads out a skewed leading value,
    and staged, which fixes each row's partition and offset even if executors are lost later. Only
    partition sizes are collected. Numbering restarts for each value of ``within``, which must have a
    small, bounded cardinality.
    """
    sort_key = [within, *order_cols] if within else order_cols
    sorted_df = rows.repartitionByRange(*sort_key).sortWithinPartitions(*sort_key)
    return _number_sorted_rows(stage(_with_monotonic_id(sorted_df)), output, within)


def number_rows_by_quantile(
    rows: DataFrame, order_cols: Sequence[str], range_key: Column, output: str
) -> NumberedRows:
    """Number rows like ``number_rows``, but with a much smaller shuffle.

    ``rows`` should be cheap to scan and must have no nulls in ``order_cols``. Range boundaries are
    quantiles of ``range_key``, a number that is non-decreasing in sort order and has few ties.
    """
    num_buckets = choose_bucket_count(rows.sparkSession, rows.count())
    sort_key = [(name, "ascending") for name in order_cols]
    columns = rows.columns
    sorted_df = apply_to_buckets(
        with_quantile_bucket(rows, range_key, num_buckets),
        F.col("_quantile"),
        num_buckets,
        lambda bucket: bucket.select(columns).sort_by(sort_key).to_batches(BATCH_ROWS),
        rows.schema.toNullable(),
    )
    return _number_sorted_rows(
        stage(_with_monotonic_id(sorted_df), options=DELTA_ENCODING_OPTIONS),
        output,
        None,
    )


def with_quantile_bucket(rows: DataFrame, range_key: Column, count: int) -> DataFrame:
    """Add ``_quantile``, a 0-based index into at most ``count`` roughly equal-frequency buckets of ``range_key``."""
    if count < 2:
        return rows.withColumn("_quantile", F.lit(0))
    keyed_df = rows.withColumn("_progress", range_key)
    discretizer = QuantileDiscretizer(numBuckets=count, relativeError=0.1 / count)
    return (
        discretizer.setInputCol("_progress")
        .setOutputCol("_quantile")
        .fit(keyed_df)
        .transform(keyed_df)
        .drop("_progress")
    )


def row_offset_in_partition(monotonic_id: Column) -> Column:
    """Extract a row's 0-based offset within its partition from its ``monotonically_increasing_id``."""
    return monotonic_id.bitwiseAND(2**_ROW_OFFSET_BITS - 1)


def _with_monotonic_id(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_place", F.monotonically_increasing_id())


def _number_sorted_rows(
    staged_df: DataFrame, output: str, within: str | None
) -> NumberedRows:
    group = F.col(within) if within else F.lit(None)
    partition_id = F.expr(f"int(shiftright(_place, {_ROW_OFFSET_BITS}))")
    segments = (
        staged_df.groupBy(partition_id, group.alias("_group"))
        .agg(F.count("*"), F.min("_place"))
        .collect()
    )

    partition_sizes = Counter()
    group_sizes = Counter()
    for partition_no, value, size, _ in sorted(
        segments, key=lambda segment: segment[-1]
    ):
        partition_sizes[partition_no] += size
        group_sizes[value] += size
    partition_starts = accumulate(
        (partition_sizes[i] for i in range(max(partition_sizes, default=0))), initial=1
    )
    starts_array = F.expr(
        f"array({', '.join(f'{start}L' for start in partition_starts)})"
    )
    row_number = F.get(starts_array, partition_id) + row_offset_in_partition(
        F.col("_place")
    )
    if within:
        group_offsets = zip(group_sizes, accumulate(group_sizes.values(), initial=0))
        row_number -= case_when(
            [(group.eqNullSafe(value), offset) for value, offset in group_offsets], 0
        )
    return NumberedRows(
        staged_df.withColumn(output, row_number).drop("_place"), dict(group_sizes)
    )


def get_top_rows(
    rows: DataFrame, order_cols: Sequence[Column | str], limit: int, output: str
) -> DataFrame:
    """Return the first ``limit`` rows by ``order_cols``, numbered from 1. The limit is applied before the window."""
    return (
        rows.orderBy(*order_cols)
        .limit(limit)
        .withColumn(output, F.row_number().over(Window.orderBy(*order_cols)))
    )
