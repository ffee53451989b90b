"""A keyed table that supports micro-batch upserts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.buckets import (
    BUCKET_COLUMN,
    cluster_by_bucket,
    build_bucket_filter,
)
from tripmart.sources.store import TableStore


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: each batch appends only its changed rows, and reads return the latest version per key.

    Compaction removes older row versions. A replayed batch supersedes its earlier attempt. If batches
    also read from the table, set ``looked_up_by`` to bucket it by the lookup key.
    """

    store: TableStore
    name: str
    keys: tuple[str, ...]
    looked_up_by: str | None = None

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        versioned_df = self._laid_out(
            updates_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )
        self.store.append_batch(
            self.name,
            versioned_df,
            batch_id,
            lambda df: self._laid_out(self._newest(df)),
        )

    def exists(self, before: int | None = None) -> bool:
        return self.store.exists(self.name, before)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally limited to batches prior to ``before`` and to keys in ``matching``."""
        versions_df = self.store.read(self.name, before)
        if matching is not None:
            if self.looked_up_by:
                versions_df = versions_df.filter(
                    build_bucket_filter(matching, self.looked_up_by)
                )
            versions_df = versions_df.join(
                matching.select(*self.keys).distinct(), list(self.keys), "left_semi"
            )
        return self._newest(versions_df).drop("batch_id", BUCKET_COLUMN)

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return cluster_by_bucket(df, self.looked_up_by) if self.looked_up_by else df

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        value_struct = F.struct(
            *[name for name in versions_df.columns if name not in self.keys]
        )
        return (
            versions_df.groupBy(*self.keys)
            .agg(F.max_by(value_struct, "batch_id").alias("row"))
            .select(*self.keys, "row.*")
        )
