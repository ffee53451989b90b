"""Exact quantiles without collecting a column's values into a single task.

Spark's ``percentile`` merges every distinct value of a group into a single task. Here values are
only counted per band (histogram bin), and the bands that contain the target ranks are refined iteratively.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.numeric import case_when
from tripmart.operators.blocks import (
    BATCH_ROWS,
    apply_to_buckets,
    choose_bucket_count,
    compute_group_ids,
)
from tripmart.sources.scratch import stage

_BANDS_PER_DOUBLING = 256
_REFINEMENT_BANDS = 4096


def _magnitude_band(column: str, bands_per_doubling: int) -> Column:
    """Return a log-scale band index that is non-decreasing in the value and does not require the column's range."""
    log_magnitude_sql = f"log2(1 + least(abs({column}), 1e12d))"
    return F.expr(
        f"floor(signum({column}) * {log_magnitude_sql} * {bands_per_doubling})"
    )


def neighbour_ranks(count: int, probability: float) -> tuple[int, int]:
    """Return the 0-based ranks between which a quantile of ``count`` values is interpolated."""
    position = (count - 1) * probability
    return math.floor(position), math.ceil(position)


def interpolate(
    value_at: Callable[[int], float], count: int, probability: float
) -> float:
    lower_rank, upper_rank = neighbour_ranks(count, probability)
    return value_at(lower_rank) + (value_at(upper_rank) - value_at(lower_rank)) * (
        (count - 1) * probability - lower_rank
    )


class _Band(NamedTuple):
    first_rank: int
    size: int
    low: float
    high: float

    def known_value(self, rank: int) -> float | None:
        if rank == self.first_rank or self.low == self.high:
            return self.low
        return self.high if rank == self.first_rank + self.size - 1 else None


class Distributions:
    """Exact order statistics of several columns of finite numbers; nulls are ignored.

    All columns share each scan, and each scan is a count with map-side aggregation and a bounded
    result size. Small integers take one scan. Each additional scan narrows a band by a factor of 4096,
    so a trillion distinct values take about four. ``rows`` should be cheap to rescan.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[str]):
        self._columns = list(columns)
        casts_sql = ", ".join(f"double(`{name}`)" for name in self._columns)
        self._values = rows.selectExpr(
            f"posexplode(array({casts_sql})) AS (measure, value)"
        )
        self._bands: dict[str, list[_Band]] = {name: [] for name in self._columns}
        self._missing = dict.fromkeys(self._columns, 0)
        band_stats = (
            self._tally(F.col("measure"), _magnitude_band("value", _BANDS_PER_DOUBLING))
            if columns
            else []
        )
        for column_index, size, low, high in band_stats:
            name = self._columns[column_index]
            if low is None:
                self._missing[name] = size
            else:
                self._bands[name].append(_Band(self.count(name), size, low, high))

    def count(self, column: str) -> int:
        bands = self._bands[column]
        return bands[-1].first_rank + bands[-1].size if bands else 0

    def missing(self, column: str) -> int:
        return self._missing[column]

    def ranks_for(self, column: str, probabilities: Iterable[float]) -> list[int]:
        return [
            rank
            for probability in probabilities
            for rank in neighbour_ranks(self.count(column), probability)
        ]

    def locate(self, ranks: Mapping[str, Iterable[int]]) -> None:
        """Resolve all ``ranks`` in shared scans, so that looking them up later needs no further scan."""
        targets = [
            (name, rank)
            for name, column_ranks in ranks.items()
            for rank in column_ranks
            if 0 <= rank < self.count(name)
        ]
        while unresolved := {
            (name, band)
            for name, rank in targets
            if (band := self._band_at(name, rank)).known_value(rank) is None
        }:
            self._refine(sorted(unresolved))

    def value_at(self, column: str, rank: int) -> float:
        """Return the value at a 0-based rank, or -inf/+inf if the rank is below/above the valid range."""
        if not 0 <= rank < self.count(column):
            return -math.inf if rank < 0 else math.inf
        self.locate({column: [rank]})
        return self._band_at(column, rank).known_value(rank)

    def quantile(
        self, column: str, probability: float, default: float | None = None
    ) -> float | None:
        """Return a linearly interpolated quantile, or ``default`` if the column has no non-null values."""
        if not self.count(column):
            return default
        self.locate({column: self.ranks_for(column, [probability])})
        return interpolate(
            lambda rank: self.value_at(column, rank), self.count(column), probability
        )

    def quantiles(
        self, probabilities: Sequence[float]
    ) -> dict[str, list[float | None]]:
        """Return the requested quantiles for every column."""
        self.locate(
            {name: self.ranks_for(name, probabilities) for name in self._columns}
        )
        return {
            name: [self.quantile(name, probability) for probability in probabilities]
            for name in self._columns
        }

    def medians(self, defaults: Mapping[str, float]) -> dict[str, float]:
        """Return the median of each column in ``defaults``, or its default if it has no non-null values."""
        self.locate({name: self.ranks_for(name, [0.5]) for name in defaults})
        return {
            name: self.quantile(name, 0.5, default)
            for name, default in defaults.items()
        }

    def _band_at(self, column: str, rank: int) -> _Band:
        bands = self._bands[column]
        return bands[bisect_right(bands, rank, key=lambda band: band.first_rank) - 1]

    def _tally(self, group: Column, band: Column) -> list[tuple]:
        """Return ``(group, size, low, high)`` per band, sorted by group and band; null groups are excluded."""
        band_stats = (
            self._values.select(group.alias("group"), band.alias("band"), "value")
            .filter("`group` IS NOT NULL")
            .groupBy("group", "band")
            .agg(
                F.expr("count(*) AS size"),
                F.expr("min(value) AS low"),
                F.expr("max(value) AS high"),
            )
            .toArrow()
            .sort_by([("group", "ascending"), ("band", "ascending")])
        )
        return list(
            zip(
                *(
                    band_stats[name].to_pylist()
                    for name in ("group", "size", "low", "high")
                )
            )
        )

    def _refine(self, unresolved: list[tuple[str, _Band]]) -> None:
        group_cases, sub_band_cases = [], []
        for index, (name, band) in enumerate(unresolved):
            low, high = f"{band.low!r}d", f"{band.high!r}d"
            in_band = F.expr(
                f"measure = {self._columns.index(name)} AND value BETWEEN {low} AND {high}"
            )
            group_cases.append((in_band, index))
            sub_band_cases.append(
                (
                    in_band,
                    F.expr(
                        f"floor((value - {low}) / ({high} - {low}) * {_REFINEMENT_BANDS})"
                    ),
                )
            )
        band_stats = self._tally(case_when(group_cases), case_when(sub_band_cases))

        next_rank = [band.first_rank for _, band in unresolved]
        for name, band in unresolved:
            self._bands[name].remove(band)
        for index, size, low, high in band_stats:
            self._bands[unresolved[index][0]].append(
                _Band(next_rank[index], size, low, high)
            )
            next_rank[index] += size
        for bands in self._bands.values():
            bands.sort()


def exact_quantiles(
    rows: DataFrame, column: str, probabilities: Sequence[float]
) -> list[float | None]:
    return Distributions(rows, [column]).quantiles(probabilities)[column]


def group_medians(
    rows: DataFrame, keys: Sequence[str], column: str, output: str
) -> DataFrame:
    """Compute the exact median of ``column`` per group, for any number of groups and any degree of skew.

    Values are pre-aggregated into narrow bands before the first shuffle, so only a short list of bands is sorted
    per group. ``rows`` is rescanned only if a band containing a group's median has several distinct values.
    """
    values = rows.filter(F.col(column).isNotNull()).dropna(subset=list(keys))
    values = values.select(*keys, F.col(column).cast("double").alias("value"))
    values = values.withColumn("band", _magnitude_band("value", _REFINEMENT_BANDS))
    median_bands_df = stage(_find_median_bands(values, list(keys)))
    middle_values_df = median_bands_df.filter("low = high").select(
        *keys, F.col("low").alias("value")
    )
    if not (unresolved_df := median_bands_df.filter("low != high")).isEmpty():
        cumulative_count = F.sum("size").over(
            Window.partitionBy(*keys, "band").orderBy("value")
        )
        middle_values_df = middle_values_df.unionByName(
            values.groupBy(*keys, "band", "value")
            .agg(F.count("*").alias("size"))
            .join(unresolved_df, [*keys, "band"])
            .withColumn(
                "value_rank", F.col("band_rank") + cumulative_count - F.col("size")
            )
            .filter(_contains_median_sql("value_rank", "size"))
            .select(*keys, "value")
        )
    return middle_values_df.groupBy(*keys).agg(F.avg("value").alias(output))


def _find_median_bands(values: DataFrame, keys: list[str]) -> DataFrame:
    """Return the one or two bands with each group's middle values, plus their first rank and the group's ``total``."""
    bands_df = values.select(
        *keys,
        "band",
        *map(F.expr, ("1L AS band_size", "value AS low", "value AS high")),
    )
    columns = bands_df.columns

    def merge_bands(table: pa.Table) -> pa.Table:
        aggregations = [("band_size", "sum"), ("low", "min"), ("high", "max")]
        aggregated = table.group_by([*keys, "band"], use_threads=False).aggregate(
            aggregations
        )
        return aggregated.rename_columns(
            {f"{name}_{func}": name for name, func in aggregations}
        ).select(columns)

    def select_median_bands(bucket: pa.Table) -> list[pa.RecordBatch]:
        bands = merge_bands(bucket)
        group_ids = compute_group_ids(bands, keys, np.zeros(len(bands), np.intp))
        order = np.lexsort((bands["band"].to_numpy(), group_ids))
        group_ids = group_ids[order]
        sizes = bands["band_size"].to_numpy()[order]
        group_totals = np.add.reduceat(
            sizes, np.flatnonzero(np.diff(group_ids, prepend=-1))
        )
        total = group_totals[group_ids]
        first_rank = (
            np.cumsum(sizes)
            - sizes
            - (np.cumsum(group_totals) - group_totals)[group_ids]
        )
        contains_median = (first_rank <= total // 2) & (
            first_rank + sizes > (total - 1) // 2
        )
        median_bands = bands.take(order[contains_median]).append_column(
            "total", [total[contains_median]]
        )
        return median_bands.append_column(
            "band_rank", [first_rank[contains_median]]
        ).to_batches(BATCH_ROWS)

    schema = bands_df.selectExpr(
        "*", "0L AS total", "0L AS band_rank"
    ).schema.toNullable()
    num_buckets = choose_bucket_count(values.sparkSession, values.count())
    return apply_to_buckets(
        bands_df,
        F.xxhash64(*keys),
        num_buckets,
        select_median_bands,
        schema,
        combine=merge_bands,
    )


def _contains_median_sql(first_rank: str, size: str) -> str:
    return f"{first_rank} <= total div 2 AND {first_rank} + {size} > (total - 1) div 2"
