"""Lags and expanding means over ordered, possibly heavily skewed groups.

A regular window sends each group to one task. Here a hot group is split into slices of consecutive
positions, and each slice is prefixed with a few seed rows that summarise all preceding slices: the
running totals and the latest values. Seeds go through the same shuffle as the data rows, so the
table is still shuffled only once, and results match those of a regular window.

Slices are distributed across buckets of bounded size, and all statistics of a bucket are computed in one task.
Spark's window functions would sort the increasingly wide rows once per mean.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tripmart.operators.blocks import (
    BATCH_ROWS,
    apply_to_buckets,
    choose_bucket_count,
    compute_group_ids,
)
from tripmart.operators.numbering import with_quantile_bucket
from tripmart.operators.skew import HotKeys, rows_per_task

_EMPTY_MEAN_SQL = "named_struct('mean', '', 'total', 0d, 'size', 0L)"


def lag_column_names(num_lags: int) -> list[str]:
    """Return the names of the lag columns that ``with_history`` adds, most recent first."""
    return [f"previous_{lag}" for lag in range(1, num_lags + 1)]


def get_latest_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    limit: int,
) -> DataFrame:
    """Collect each group's last ``limit`` rows into ``latest``, an array of structs sorted newest first.

    Each struct holds ``order_cols`` and ``value_cols``. Spark also applies the rank limit before the
    shuffle, so a hot group shuffles only a few rows per input partition.
    """
    newest_first = Window.partitionBy(*keys).orderBy(*map(F.desc, order_cols))
    return (
        rows.withColumn("_back", F.row_number().over(newest_first))
        .where(F.col("_back") <= limit)
        .groupBy(*keys)
        .agg(
            F.sort_array(
                F.collect_list(F.struct(*order_cols, *value_cols)), asc=False
            ).alias("latest")
        )
    )


def with_slices(rows: DataFrame, range_key: Column, total_rows: int) -> DataFrame:
    """Slice unnumbered rows for ``with_history`` by quantiles of ``range_key``, a number non-decreasing in row order."""
    return with_quantile_bucket(
        rows,
        range_key,
        math.ceil(total_rows / rows_per_task(rows.sparkSession, total_rows)),
    )


def with_history(
    rows: DataFrame,
    hot_keys: HotKeys,
    *,
    position: str,
    value: str,
    means: Mapping[str, Sequence[str]],
    lags: int = 0,
    seed_source: DataFrame | None = None,
    entries: DataFrame | None = None,
) -> DataFrame:
    """Add lags and expanding means computed over the preceding rows in each row's group.

    ``position`` is a gapless row number, or any sort key if the rows were prepared by ``with_slices``.
    ``value`` must not be null. ``means`` maps each output column to the additional keys that preceding
    rows must match. ``lags`` adds ``lag_column_names(lags)``. Seeds are computed from ``seed_source``, if
    given: the same rows in a form that is cheaper to scan. ``entries``, a lookup table with at most one row
    per group, is left joined within the same shuffle.
    """
    keys = list(hot_keys.keys)
    slice_no = F.expr(
        "int(_quantile)"
        if "_quantile" in rows.columns
        else f"{position} div {hot_keys.fair_share}"
    )
    sliced_df = rows.withColumns(
        {
            "_slice": F.when(hot_keys.is_hot, slice_no).otherwise(0),
            "_seed": F.lit(None).cast(
                "struct<mean: string, total: double, size: bigint>"
            ),
        }
    )
    if hot_keys.hashes:
        hot_df = (
            (rows if seed_source is None else seed_source)
            .where(hot_keys.is_hot)
            .withColumn("_slice", slice_no)
        )
        # Pre-aggregate at the finest grain so that all means share one scan.
        grain_cols = dict.fromkeys(
            [
                *keys,
                "_slice",
                *(key for extra_keys in means.values() for key in extra_keys),
            ]
        )
        subtotals_df = hot_df.groupBy(*grain_cols).agg(
            F.sum(value).alias("total"), F.count("*").alias("size")
        )
        seed_dfs = [
            _build_running_total_seeds(subtotals_df, [*keys, *extra_keys], name)
            for name, extra_keys in means.items()
        ]
        seed_dfs += (
            [_build_lag_seeds(hot_df, keys, position, value, lags)] if lags else []
        )
        for seed_df in seed_dfs:
            sliced_df = sliced_df.unionByName(seed_df, allowMissingColumns=True)

    joined_fields = (
        []
        if entries is None
        else [field for field in entries.schema if field.name not in keys]
    )
    if joined_fields:
        lookup_df = entries.dropna(subset=keys).withColumns(
            {"_slice": F.lit(0), "_seed": F.expr(_EMPTY_MEAN_SQL)}
        )
        if hot_keys.hashes:
            hot_lookup_df = lookup_df.drop("_slice").join(
                F.broadcast(subtotals_df.select(*keys, "_slice").distinct()), keys
            )
            lookup_df = lookup_df.where(~hot_keys.is_hot).unionByName(hot_lookup_df)
        sliced_df = sliced_df.unionByName(
            lookup_df.withColumn("_is_entry", F.lit(True)), allowMissingColumns=True
        )

    stat_fields = [
        StructField(name, DoubleType()) for name in (*lag_column_names(lags), *means)
    ]
    compute_history = partial(
        _compute_bucket_history,
        columns=rows.columns,
        joined=[field.name for field in joined_fields],
        keys=[*keys, "_slice"],
        position=position,
        value=value,
        means=means,
        lags=lags,
    )
    num_buckets = choose_bucket_count(rows.sparkSession, hot_keys.total_rows)
    # Assign consecutive slices of a hot group to consecutive buckets.
    bucket_key = F.pmod(F.xxhash64(*keys), F.lit(num_buckets)) + F.col("_slice")
    schema = StructType([*rows.schema, *joined_fields, *stat_fields]).toNullable()
    return apply_to_buckets(sliced_df, bucket_key, num_buckets, compute_history, schema)


def _compute_bucket_history(
    bucket: pa.Table,
    *,
    columns: list[str],
    joined: list[str],
    keys: list[str],
    position: str,
    value: str,
    means: Mapping[str, Sequence[str]],
    lags: int,
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's data rows, excluding seeds, with their ``columns``, ``joined`` columns, lags and means."""
    group_ids = compute_group_ids(bucket, keys)
    positions = bucket.select([position]).flatten()
    sort_key = [(name, "ascending") for name in ("_group", *positions.column_names)]
    order = pc.sort_indices(
        positions.append_column("_group", [group_ids]),
        sort_key,
        null_placement="at_start",
    ).to_numpy()
    entry_index_by_group = np.full(len(bucket), -1)
    if joined:
        is_entry = bucket["_is_entry"].is_valid().to_numpy()
        entry_index_by_group[group_ids[is_entry]], order = (
            np.flatnonzero(is_entry),
            order[~is_entry[order]],
        )

    is_data, values = bucket["_seed"].is_null().to_numpy(), bucket[
        value
    ].to_numpy().astype(float)
    has_value, (seed_mean_names, *seed_stats) = (
        bucket[value].is_valid().to_numpy(),
        bucket["_seed"].flatten(),
    )
    seed_stats = [seed_stat.fill_null(0).to_numpy() for seed_stat in seed_stats]
    mean_arrays = []
    for name, extra_keys in means.items():
        is_seed = pc.equal(seed_mean_names, name).fill_null(False).to_numpy()
        terms = [
            np.select([is_data, is_seed], [row_stat, seed_stat])
            for row_stat, seed_stat in zip((values, 1.0), seed_stats)
        ]
        mean_arrays.append(
            _compute_prior_means(
                *(term[order] for term in terms),
                compute_group_ids(bucket, extra_keys, group_ids)[order],
            )
        )

    group_ids, values, has_value, data_indices = (
        group_ids[order],
        values[order],
        has_value[order],
        np.flatnonzero(is_data[order]),
    )
    for start in range(0, len(data_indices), BATCH_ROWS):
        batch_indices = data_indices[start : start + BATCH_ROWS]
        entry_indices = entry_index_by_group[group_ids[batch_indices]]
        output = bucket.select(columns).take(order[batch_indices]).columns
        output += [
            bucket[name].take(pa.array(entry_indices, mask=entry_indices < 0))
            for name in joined
        ]
        for lag in range(1, lags + 1):
            lag_indices = np.maximum(batch_indices - lag, 0)
            has_lag = (
                (batch_indices >= lag)
                & (group_ids[lag_indices] == group_ids[batch_indices])
                & has_value[lag_indices]
            )
            output.append(pa.array(values[lag_indices], mask=~has_lag))
        output += [mean.take(batch_indices) for mean in mean_arrays]
        yield from pa.table(
            output, [*columns, *joined, *lag_column_names(lags), *means]
        ).to_batches()


def _compute_prior_means(
    totals: np.ndarray, counts: np.ndarray, group: np.ndarray
) -> pa.Array:
    """Return the expanding mean within each group, excluding the current row; null if nothing precedes it."""
    cumulative = (
        pd.DataFrame({"total": totals, "rows": counts})
        .groupby(group, sort=False)
        .cumsum(skipna=False)
    )
    prior = cumulative.groupby(group, sort=False).shift(fill_value=0.0)
    return pa.array(
        (prior.total / prior.rows).to_numpy(), mask=prior.rows.to_numpy() == 0
    )


def _build_running_total_seeds(
    subtotals_df: DataFrame, keys: list[str], mean: str
) -> DataFrame:
    """Build one seed row per slice with the sum and count of all preceding slices. Its null position sorts first."""
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed = F.struct(
        F.lit(mean).alias("mean"),
        F.sum("total").over(preceding_slices).alias("total"),
        F.sum("size").over(preceding_slices).alias("size"),
    )
    totals_df = subtotals_df.groupBy(*keys, "_slice").agg(
        F.sum("total").alias("total"), F.sum("size").alias("size")
    )
    return totals_df.select(*keys, "_slice", seed.alias("_seed"))


def _build_lag_seeds(
    hot_df: DataFrame, keys: list[str], position: str, value: str, num_lags: int
) -> DataFrame:
    """Return the ``num_lags`` rows preceding each slice. No slice is empty, so they lie within ``num_lags`` slices."""
    preceding_slices = (
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(-num_lags, -1)
    )
    preceding_rows = F.slice(
        F.sort_array(
            F.flatten(F.collect_list("latest").over(preceding_slices)), asc=False
        ),
        1,
        num_lags,
    )
    return (
        get_latest_per_group(hot_df, [*keys, "_slice"], [position], [value], num_lags)
        .withColumn("before", preceding_rows)
        .select(
            *keys, "_slice", F.inline("before"), F.expr(_EMPTY_MEAN_SQL).alias("_seed")
        )
    )
