"""Iterative NumPy map-reduce over a table, for algorithms that MLlib doesn't provide.

Rows are grouped once into shards of bounded size and staged, one shard per table row. Each pass maps
every shard to a small summary, and Spark merges the summaries with a tree reduction. Merges always run
in shard order, so sums are bitwise reproducible regardless of task placement or retries.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.session import eager_shuffle_cleanup, get_shuffle_partitions
from tripmart.sources.filesystem import OwnedDirectory
from tripmart.sources.scratch import create_scratch_dir, stage

MergeFn = Callable[[Any, Any], Any]

_FAN_IN = 32
_SUMMARIES_SCHEMA = "shard bigint, summary binary"
_PARTS_SCHEMA = f"part bigint, {_SUMMARIES_SCHEMA}"
# Shards are megabytes each. Writing one file per shard lets Spark distribute them evenly across tasks.
_WIDE_ROW_WRITE_OPTIONS = {
    "maxRecordsPerFile": "1",
    "compression": "snappy",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}


@dataclass(frozen=True)
class Shards:
    """A set of ``count`` staged shards whose states and summaries are NumPy arrays in plain containers."""

    table: DataFrame
    count: int
    folder: OwnedDirectory

    @classmethod
    def pack(
        cls,
        rows: DataFrame,
        shard_key: Column,
        count: int,
        init_state: Callable[[pa.Table], Any],
    ) -> Shards:
        """Shard rows by the uniformly distributed integer ``shard_key`` and build each state with ``init_state``."""

        def pack_shard(key, shard_rows):
            return pa.table(
                {
                    "shard": [key[0].as_py()],
                    "state": [pickle.dumps(init_state(shard_rows))],
                }
            )

        num_partitions = min(count, get_shuffle_partitions(rows.sparkSession))
        shard_id = F.pmod(shard_key, F.lit(count)).cast("int")
        partitioned_df = rows.withColumn("shard", shard_id).repartitionById(
            num_partitions, "shard"
        )
        return cls._staged(
            partitioned_df.groupBy("shard").applyInArrow(
                pack_shard, "shard bigint, state binary"
            ),
            count,
        )

    @classmethod
    def _staged(cls, table: DataFrame, count: int) -> Shards:
        scratch_dir = create_scratch_dir(table.sparkSession, "shards")
        return cls(
            stage(table, scratch_dir, _WIDE_ROW_WRITE_OPTIONS), count, scratch_dir
        )

    def copied(
        self, num_replicas: int, init_replica: Callable[[int, Any], Any]
    ) -> Shards:
        """Replicate each shard, building states with ``init_replica(replica_id, state)``, and release the originals."""
        first_id = F.col("shard") * num_replicas
        count = self.count * num_replicas
        table = self.table.select(
            F.explode(F.sequence(first_id, first_id + num_replicas - 1)).alias("shard"),
            "state",
        )
        replicated = replace(
            self,
            table=table.repartitionById(count, F.col("shard").cast("int")),
            count=count,
        )
        return replicated.advance(
            lambda shard_id, state: (init_replica(shard_id % num_replicas, state), 0),
            max,
        )[0]

    def map_states(
        self, map_fn: Callable[[Any], Iterator[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        states_df = self.table.select("shard", "state")
        return states_df.mapInArrow(
            lambda batches: (
                batch
                for _, state in _deserialise_states(batches)
                for batch in map_fn(state)
            ),
            schema,
        )

    def summarise(self, summary_fn: Callable[[Any], Any], merge_fn: MergeFn) -> Any:
        """Apply ``summary_fn`` to each shard's state and return the merged result."""

        def summarise_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard_id, state in _deserialise_states(batches):
                yield pa.record_batch(
                    {"shard": [shard_id], "summary": [pickle.dumps(summary_fn(state))]}
                )

        summaries_df = self.table.select("shard", "state").mapInArrow(
            summarise_shards, _SUMMARIES_SCHEMA
        )
        return _tree_reduce(summaries_df, self.count, merge_fn)

    def advance(
        self, step_fn: Callable[[int, Any], tuple[Any, Any]], merge_fn: MergeFn
    ) -> tuple[Shards, Any]:
        """Apply ``step_fn(shard_id, state) -> (new_state, summary)`` to each shard and release the originals."""

        def step_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard_id, state in _deserialise_states(batches):
                new_state, summary = map(pickle.dumps, step_fn(shard_id, state))
                yield pa.record_batch(
                    {"shard": [shard_id], "summary": [summary], "state": [new_state]}
                )

        updated_df = self.table.select("shard", "state").mapInArrow(
            step_shards, f"{_SUMMARIES_SCHEMA}, state binary"
        )
        new_shards = self._staged(updated_df, self.count)
        self.release()
        return new_shards, _tree_reduce(
            new_shards.table.select("shard", "summary"), self.count, merge_fn
        )

    def summarise_parts(
        self, parts_fn: Callable[[Any], Iterator[tuple[int, Any]]], merge_fn: MergeFn
    ) -> Iterator[tuple]:
        """Like ``summarise``, but reduce by part number, so the driver collects only one merged summary per part."""

        def summarise_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard_id, state in _deserialise_states(batches):
                for part, summary in parts_fn(state):
                    yield _serialise_summary(part, shard_id, summary)

        return _merge_parts(
            self.table.select("shard", "state").mapInArrow(
                summarise_shards, _PARTS_SCHEMA
            ),
            self.count,
            merge_fn,
        )

    def release(self) -> None:
        self.folder.remove()


def summarise_rows(
    rows: DataFrame, summary_fn: Callable[[pa.RecordBatch], Any], merge_fn: MergeFn
) -> Any:
    """Summarise a DataFrame in a single pass, without staging shards. Return None if it is empty."""

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = (summary_fn(batch) for batch in batches if batch.num_rows)
        if (first := next(summaries, None)) is not None:
            merged = pickle.dumps(reduce(merge_fn, summaries, first))
            yield pa.record_batch(
                {"shard": [TaskContext.get().partitionId()], "summary": [merged]}
            )

    return _tree_reduce(
        rows.mapInArrow(summarise_partition, _SUMMARIES_SCHEMA),
        rows.rdd.getNumPartitions(),
        merge_fn,
    )


def as_numpy(columns: Sequence[pa.Array | pa.ChunkedArray]) -> list[np.ndarray]:
    return [np.asarray(column, dtype=np.float64) for column in columns]


def _deserialise_states(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Any]]:
    for batch in batches:
        for shard_id, state in zip(batch["shard"], batch["state"]):
            yield shard_id.as_py(), pickle.loads(state.as_buffer())


def _serialise_summary(part: int, shard: int, summary: Any) -> pa.RecordBatch:
    return pa.record_batch(
        {"part": [part], "shard": [shard], "summary": [pickle.dumps(summary)]}
    )


def _merge_parts(
    parts: DataFrame, count: int, merge_fn: MergeFn
) -> Iterator[tuple[int, Any]]:
    """Reduce summaries by part on the executors, streaming them through ``merge_fn`` one at a time."""
    fan_in = _FAN_IN**2

    def merge_sorted_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for (part, parent), group in groupby(
            rows, lambda row: (row[0].as_py(), row[1].as_py() // fan_in)
        ):
            yield _serialise_summary(
                part,
                parent,
                reduce(merge_fn, (pickle.loads(row[2].as_buffer()) for row in group)),
            )

    num_partitions = parts.sparkSession.sparkContext.defaultParallelism
    while count > 1:
        partitioned_df = parts.repartitionById(
            num_partitions, F.expr(f"int(part + shard div {fan_in})")
        )
        parts = partitioned_df.sortWithinPartitions("part", "shard").mapInArrow(
            merge_sorted_groups, _PARTS_SCHEMA
        )
        count = math.ceil(count / fan_in)
    with eager_shuffle_cleanup(parts.sparkSession):
        totals = parts.toArrow()
    return (
        (part.as_py(), pickle.loads(total.as_buffer()))
        for part, total in zip(totals["part"], totals["summary"])
    )


def _tree_reduce(summaries_df: DataFrame, count: int, merge_fn: MergeFn) -> Any:
    """Merge level by level, so that neither a task nor the driver merges more than ``_FAN_IN`` summaries at once."""

    def merge_in_shard_order(group: pa.Table) -> Any:
        return reduce(
            merge_fn,
            (
                pickle.loads(summary.as_buffer())
                for summary in group.sort_by("shard")["summary"]
            ),
        )

    def merge_group(key, group):
        return pa.table(
            {
                "shard": [key[0].as_py()],
                "summary": [pickle.dumps(merge_in_shard_order(group))],
            }
        )

    while count > _FAN_IN:
        groups = summaries_df.withColumn(
            "parent", F.expr(f"shard div {_FAN_IN}")
        ).groupBy("parent")
        summaries_df = groups.applyInArrow(merge_group, _SUMMARIES_SCHEMA)
        count = math.ceil(count / _FAN_IN)
    last_level = summaries_df.toArrow()
    return merge_in_shard_order(last_level) if last_level.num_rows else None
