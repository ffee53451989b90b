"""Chronological ordering of trips, train/validation/test splits and cross-validation folds."""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass
from datetime import date
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.modes import MODES
from tripmart.functions.numeric import case_when
from tripmart.operators.numbering import (
    number_rows_by_quantile,
    number_rows,
    get_top_rows,
)

HOLDOUT_PERCENT = 15
NUM_FOLDS = 3

_SORT_COLUMNS = ["trip_date", "transport_mode", "row_id"]

# Rail schedules have no date. A linear congruential mapping of row_id spreads them evenly over 2019 to 2024.
_RAIL_START_DATE = date(2019, 1, 1)
_RAIL_DAYS = 2192
_RAIL_STRIDE = 1355
_RAIL_OFFSET = 42


class SplitSizes(NamedTuple):
    train: int
    val: int
    test: int

    @classmethod
    def of(cls, num_trips: int) -> SplitSizes:
        holdout_size = max(1, HOLDOUT_PERCENT * num_trips // 100)
        test = min(holdout_size, num_trips)
        val = min(holdout_size, num_trips - test)
        return cls(num_trips - val - test, val, test)

    @property
    def total(self) -> int:
        return sum(self)


class Fold(NamedTuple):
    """A fold that trains on trips 1 to ``fit_through`` and validates on later trips up to ``check_through``."""

    number: int
    fit_through: int
    check_through: int


@dataclass(frozen=True)
class Timeline:
    """Dated trips with a consecutive chronological row number, ``trip_no``, and a ``split`` label. Cheap to scan."""

    trips: DataFrame
    sizes: SplitSizes

    def split(self, name: str) -> DataFrame:
        return self.trips.filter(F.col("split") == name)


def rail_service_date(row_id: Column) -> Column:
    """Derive a deterministic date for a schedule. The ID is reduced modulo the period first to avoid overflow."""
    period = F.lit(_RAIL_DAYS)
    day_offset = F.pmod(_RAIL_STRIDE * F.pmod(row_id, period) + _RAIL_OFFSET, period)
    return F.date_add(F.lit(_RAIL_START_DATE), day_offset.cast("int"))


def assign_trip_dates(trips: DataFrame) -> DataFrame:
    """Assign synthetic dates to rail trips and drop flights with no date."""
    trip_date = F.when(
        F.col("transport_mode") == "Rail", rail_service_date(F.col("row_id"))
    ).otherwise(F.col("trip_date"))
    return trips.withColumn("trip_date", trip_date).filter("trip_date IS NOT NULL")


def _with_splits(trips: DataFrame, sizes: SplitSizes) -> Timeline:
    trip_no = F.col("trip_no")
    split = (
        F.when(trip_no <= sizes.train, "train")
        .when(trip_no <= sizes.train + sizes.val, "val")
        .otherwise("test")
    )
    return Timeline(trips.withColumn("split", split), sizes)


def _chronological_sort_key() -> Column:
    """Return a numeric key that is monotonic in (date, mode, row ID).

    The row ID term stays below 0.5, so it only breaks ties within a date and mode.
    """
    mode_rank = sum((F.col("transport_mode") > name).cast("int") for name in MODES)
    tiebreaker = (
        F.signum("row_id") * F.log1p(F.abs(F.col("row_id").cast("double"))) / 100
    )
    return F.unix_date("trip_date").cast("double") * len(MODES) + mode_rank + tiebreaker


def build_timeline(trips: DataFrame) -> Timeline:
    """Split unified trips 70/15/15 chronologically, so evaluation data never predates training data."""
    numbered = number_rows_by_quantile(
        assign_trip_dates(trips), _SORT_COLUMNS, _chronological_sort_key(), "trip_no"
    )
    return _with_splits(numbered.rows, SplitSizes.of(numbered.total))


def build_coarse_timeline(trips: DataFrame) -> Timeline:
    """Build the same splits as ``build_timeline`` without a global sort.

    ``trip_no`` is rounded up to the next fold or split boundary. Boundaries are located from row counts per date
    and mode, which are safe to collect because the calendar bounds their number. Only groups that contain a
    boundary are sorted.
    """
    trips = assign_trip_dates(trips)
    daily_counts = sorted(trips.groupBy(*_SORT_COLUMNS[:2]).count().collect())
    cumulative_counts = list(accumulate(row["count"] for row in daily_counts))
    sizes = SplitSizes.of(cumulative_counts[-1] if daily_counts else 0)
    boundaries = {
        sizes.train,
        sizes.train + sizes.val,
        *(fold.fit_through for fold in build_expanding_folds(sizes)),
    } - {0}
    group_by_boundary = {
        boundary: bisect_left(cumulative_counts, boundary)
        for boundary in sorted(boundaries)
    }

    def is_in_group(index: int) -> Column:
        return (F.col("trip_date") == daily_counts[index].trip_date) & (
            F.col("transport_mode") == daily_counts[index].transport_mode
        )

    group_offset = case_when(
        (is_in_group(index), cumulative_counts[index] - daily_counts[index]["count"])
        for index in group_by_boundary.values()
    )
    candidates_df = trips.select(
        *_SORT_COLUMNS, group_offset.cast("bigint").alias("earlier")
    ).filter("earlier IS NOT NULL")
    numbered_df = number_rows(candidates_df, ["row_id"], "place", within="earlier").rows
    boundary_rows = (
        numbered_df.selectExpr("earlier + place AS end", *_SORT_COLUMNS)
        .filter(F.col("end").isin(*boundaries))
        .collect()
    )
    sort_key = F.struct(*_SORT_COLUMNS)
    key_type = "struct<trip_date: date, transport_mode: string, row_id: bigint>"
    rules = [
        (sort_key <= F.struct(*map(F.lit, key_values)).cast(key_type), boundary)
        for boundary, *key_values in sorted(boundary_rows)
    ]
    return _with_splits(
        trips.withColumn("trip_no", case_when(rules, sizes.total)), sizes
    )


def describe_splits(timeline: Timeline) -> DataFrame:
    """Return the row count, date range and mean demand for each split and mode."""
    return timeline.trips.groupBy("split", "transport_mode").agg(
        F.count("*").alias("trips"),
        F.min("trip_date").alias("first_date"),
        F.max("trip_date").alias("last_date"),
        F.avg("passengers").alias("avg_passengers"),
    )


def build_expanding_folds(sizes: SplitSizes, num_folds: int = NUM_FOLDS) -> list[Fold]:
    """Build expanding-window folds with equal-sized validation sets, ending where the test split begins."""
    train_val_size = sizes.train + sizes.val
    fold_size = train_val_size // (num_folds + 1)
    boundaries = [
        train_val_size - remaining * fold_size for remaining in range(num_folds, -1, -1)
    ]
    return [
        Fold(number, boundaries[number - 1], boundaries[number])
        for number in range(1, num_folds + 1)
        if fold_size
    ]


def describe_folds(timeline: Timeline) -> DataFrame:
    """Return row counts, boundary dates and mean demand for each fold's training and validation sets."""
    folds = F.array(
        [F.struct(*map(F.lit, fold)) for fold in build_expanding_folds(timeline.sizes)]
    )
    typed_folds = folds.cast(
        "array<struct<fold_no: int, fit_through: bigint, check_through: bigint>>"
    )
    return (
        timeline.trips.select(
            "trip_no", "trip_date", "passengers", F.inline(typed_folds)
        )
        .filter("trip_no <= check_through")
        .withColumn("fits", F.expr("trip_no <= fit_through"))
        .groupBy("fold_no")
        .agg(
            F.expr("count_if(fits) AS fit_rows"),
            F.expr("count_if(NOT fits) AS check_rows"),
            F.expr("max(trip_date) FILTER (WHERE fits) AS fit_last_date"),
            F.expr("min(trip_date) FILTER (WHERE NOT fits) AS check_first_date"),
            F.expr("max(trip_date) FILTER (WHERE NOT fits) AS check_last_date"),
            F.expr("avg(passengers) FILTER (WHERE fits) AS fit_mean"),
            F.expr("avg(passengers) FILTER (WHERE NOT fits) AS check_mean"),
        )
    )


def sample_test_trips(timeline: Timeline, size: int, seed: int) -> DataFrame:
    """Return a uniform sample of test trips. Ordering by a seeded hash makes it independent of input row order."""
    order_by = [
        F.xxhash64(F.lit(seed), "transport_mode", "row_id"),
        "transport_mode",
        "row_id",
    ]
    return get_top_rows(timeline.split("test"), order_by, size, "sample_no")
