"""Tests that a large table is fully replayed in the requested number of batches without a shuffle."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tripmart.sources.scratch import stage
from tripmart.sources.store import TableStore
from tripmart.streaming.arrivals import create_replay_source


def test_splits_large_table_into_batches_without_shuffle(spark, store, monkeypatch):
    # Synthetic route names compress poorly, so few rows are needed for a large table. Every row appears twice.
    route = F.concat(
        *[F.sha2(F.expr(f"concat(row_id, '-{part}')"), 512) for part in range(8)]
    )
    trips_df = stage(
        spark.range(0, 80_000, 1, 4)
        .selectExpr("id div 2 AS row_id")
        .withColumn("route", route)
    )
    plans, original_replace = [], TableStore.replace

    def spy_replace(self, name, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_replace(self, name, df)

    monkeypatch.setattr(TableStore, "replace", spy_replace)
    source = create_replay_source(store, "bus_trips", trips_df, 3)
    assert create_replay_source(store, "bus_trips", trips_df, 3) == source
    assert len(plans) == 1 and "Exchange" not in plans[0]

    assert_same_rows(spark.read.parquet(source.path), trips_df)
    ids_per_file = [
        pq.read_table(file, columns=["row_id"])["row_id"]
        for file in Path(source.path).glob("*.parquet")
    ]
    assert len(ids_per_file) == 3 * source.files_per_batch
    assert all(len(ids.unique()) == len(ids) for ids in ids_per_file)
