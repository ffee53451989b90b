"""Helpers for streaming incoming Parquet files, deduplicating records and starting queries."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.operators.numbering import row_offset_in_partition
from tripmart.operators.skew import estimate_size_bytes
from tripmart.session import overridden_settings, get_shuffle_partitions
from tripmart.sources import filesystem
from tripmart.sources.store import TableStore
from tripmart.sources.tables import SCHEMAS

_MIN_REPLAY_FILE_BYTES = 64 << 10
# Tables up to this on-disk size have so few input partitions that a shuffle is needed to give every core a file.
_SMALL_TABLE_THRESHOLD_BYTES = 16 << 20
# Duplicates can arrive arbitrarily late, so state never expires. RocksDB keeps it on disk instead of on the heap.
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class FileStreamSource:
    """A landing directory for the Parquet files of one raw ``table``.

    Without a trigger ``interval`` such as ``"1 minute"``, the query processes the available files and stops.
    ``state_partitions`` is fixed when the query first starts and defaults to the shuffle partition count.
    """

    path: str
    table: str
    files_per_batch: int = 1000
    interval: str | None = None
    state_partitions: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Stream all files regardless of age. By default, Spark skips files over a week older than the newest."""
        reader = spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )
        return reader.schema(SCHEMAS[self.table]).parquet(self.path)

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        store: TableStore,
        write_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a streaming query, checkpointing alongside its tables so that the same call resumes it."""
        spark = stream_df.sparkSession
        settings = {
            key: spark.conf.get(key, None) or value
            for key, value in _ROCKSDB_STATE_CONF.items()
        }
        settings["spark.sql.shuffle.partitions"] = str(
            self.state_partitions or get_shuffle_partitions(spark)
        )
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(write_batch)
            .trigger(**trigger)
        )
        with overridden_settings(spark, settings):
            return writer.option(
                "checkpointLocation", f"{store.root}/_progress/{name}"
            ).start()


def create_replay_source(
    store: TableStore, table: str, df: DataFrame, num_batches: int
) -> FileStreamSource:
    """Create a file source that replays a raw table to backfill a stream in roughly ``num_batches`` micro-batches.

    The files are stored alongside the stream's tables so that an interrupted backfill can resume.
    """
    backfill_table = f"{table}_backfill"
    if not store.exists(backfill_table):
        store.replace(backfill_table, _partition_round_robin(df, num_batches))
    source_dir = store.newest_folder(backfill_table)
    num_files = sum(
        file.endswith(".parquet")
        for file in filesystem.list_directory(store.spark, source_dir)
    )
    files_per_batch = max(1, math.ceil(num_files / num_batches))
    state_partitions = min(max(2, files_per_batch), get_shuffle_partitions(store.spark))
    return FileStreamSource(
        source_dir, table, files_per_batch, state_partitions=state_partitions
    )


def _partition_round_robin(df: DataFrame, num_batches: int) -> DataFrame:
    """Partition a stored table round-robin so adjacent rows arrive separately. Each partition becomes one file.

    Large tables are scanned once per batch to avoid a shuffle, which would move several times their on-disk size.
    """
    if (size_bytes := max(1, estimate_size_bytes(df))) <= _SMALL_TABLE_THRESHOLD_BYTES:
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        return df.repartition(
            num_batches
            * min(
                num_cores, math.ceil(size_bytes / num_batches / _MIN_REPLAY_FILE_BYTES)
            )
        )
    bucketed_df = df.withColumn(
        "_turn", row_offset_in_partition(F.monotonically_increasing_id()) % num_batches
    )
    return reduce(
        DataFrame.union,
        [bucketed_df.filter(F.col("_turn") == i) for i in range(num_batches)],
    ).drop("_turn")


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, however late the duplicates arrive. Only the keys are kept in state.

    Spark's streaming deduplication has no map-side combine, so each Arrow batch is deduplicated
    before the shuffle. This prevents a burst of retries from overloading a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch[key].dictionary_encode().indices, return_index=True)[1]
            )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )
