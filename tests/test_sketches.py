"""Tests that approximate aggregates stay within their error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests.awkward_data import make_dirty_tables
from tests.support import to_pandas, run_reference_sql, create_df, write_tables
from tripmart.plans import exploration
from tripmart.reports import sketches


def assert_quartiles_within_rank_error(estimate, values: pd.Series) -> None:
    assert estimate.value_count == values.count()
    for probability, quartile in zip(
        (0.25, 0.5, 0.75), (estimate.q1, estimate.median_value, estimate.q3)
    ):
        assert (values < quartile).sum() <= (probability + 0.001) * values.count() + 1
        assert (values <= quartile).sum() >= (probability - 0.001) * values.count() - 1


def assert_medians_within_rank_error(
    estimates: pd.DataFrame, trips: pd.DataFrame
) -> None:
    merged = trips.merge(estimates, how="outer", validate="m:1")
    for _, group in merged.groupby(["transport_mode", "route"]):
        residuals = group.passengers - group.median_estimate
        assert (group.trips == len(group)).all() and max(
            (residuals < 0).mean(), (residuals > 0).mean()
        ) <= 0.51


def assert_route_counts_within_error(
    estimates: pd.DataFrame, trips: pd.DataFrame
) -> None:
    trips = trips.assign(year_label=trips.trip_date.astype(str).str[:4])
    for column in ("transport_mode", "year_label"):
        trips = pd.concat([trips, trips.assign(**{column: "All"})])
    exact = trips.groupby(["transport_mode", "year_label"], as_index=False).route.agg(
        ["size", "nunique"]
    )
    merged = exact.merge(estimates, how="outer", validate="1:1")
    assert (merged.trips == merged["size"]).all()
    assert (
        (merged.routes_estimate - merged["nunique"]).abs()
        <= (0.05 * merged["nunique"]).clip(2)
    ).all()


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_dir, tmp_path) -> str:
    return (
        data_dir
        if request.param == "sample"
        else write_tables(tmp_path, **make_dirty_tables())
    )


def test_cleaning_quantiles(spark, data_dir):
    parsed_by_source = {
        "bus": to_pandas(run_reference_sql("bus_parsed", data_dir)).dropna(
            subset="trip_date"
        ),
        "railways": to_pandas(run_reference_sql("rail_parsed", data_dir)),
        "flights": to_pandas(run_reference_sql("flights_parsed", data_dir)),
    }
    estimates = exploration.approx_cleaning_quantiles(spark, data_dir).collect()
    assert len(estimates) == 11
    for estimate in estimates:
        assert_quartiles_within_rank_error(
            estimate, parsed_by_source[estimate.source_dataset][estimate.measure]
        )


def test_route_estimates(spark, data_dir):
    trips = to_pandas(run_reference_sql("timeline", data_dir))
    assert_medians_within_rank_error(
        to_pandas(exploration.approx_route_medians(spark, data_dir)),
        trips.query("split == 'train'"),
    )
    assert_route_counts_within_error(
        to_pandas(exploration.approx_distinct_routes(spark, data_dir)), trips
    )


def test_error_bounds_hold_when_sketches_exceed_capacity_and_merge(spark):
    rng, num_rows = np.random.default_rng(4), 300_000
    trips = pd.DataFrame(
        {
            "transport_mode": rng.choice(["Bus", "Air"], num_rows),
            "trip_date": (
                pd.Timestamp("2022-01-01")
                + pd.to_timedelta(rng.integers(0, 800, num_rows), "D")
            ).date,
            "route": rng.integers(0, 100_000, num_rows).astype(str),
            "passengers": np.sort(rng.lognormal(3, 1, num_rows)),
        }
    )
    df = create_df(spark, **trips)
    assert_quartiles_within_rank_error(
        sketches.estimate_quartiles(df, ["passengers"]).first(), trips.passengers
    )
    assert_route_counts_within_error(
        to_pandas(sketches.estimate_distinct_routes(df)), trips
    )
    one_route = trips.assign(route="A-B")
    assert_medians_within_rank_error(
        to_pandas(sketches.estimate_route_medians(create_df(spark, **one_route))),
        one_route,
    )
