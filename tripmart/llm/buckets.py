"""Skew-resistant grouping of rows by key, into buckets whose size stays bounded even for hot keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.documents import settle


def filter_duplicate_keys(
    df: DataFrame, key: str, part_size: int, weight: Column | None = None
) -> DataFrame:
    """Keep rows whose key occurs more than once, adding ``parts``: the number of ``part_size`` chunks the key needs.

    Counts are partially aggregated before the shuffle. They are materialised so that Spark broadcasts
    them only if they are small, and otherwise splits hot-key partitions with a skew join.
    """
    key_counts = df.groupBy(key).agg(
        F.sum(F.lit(1) if weight is None else weight).alias("size")
    )
    duplicate_keys = key_counts.filter("size > 1").select(
        key, F.ceil(F.col("size") / part_size).alias("parts")
    )
    return df.join(settle(duplicate_keys), key)


def map_buckets(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to Arrow batches sorted by the bigint column ``bucket``. No bucket is split across batches.

    Most buckets have two or three rows, so processing many per call is far cheaper than ``applyInArrow``.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            buckets = batch["bucket"].to_numpy()
            last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
            pending = [batch[last_bucket_start:]]
            if last_bucket_start:
                yield from func(batch[:last_bucket_start])
        for batch in pending:
            yield from func(batch)

    return (
        df.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(process_partition, schema)
    )
