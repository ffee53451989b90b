"""Test clustering, anomaly detection and their reports against pandas."""

from __future__ import annotations

from functools import cache

import pandas as pd
import pytest

from tests.awkward_data import make_dirty_tables
from tests.support import to_pandas, write_tables
from tripmart.mining import anomalies
from tripmart.mining.clusters import get_cluster_names
from tripmart.plans.catalogue import JOBS

ROUTE_KEY = ["transport_mode", "route"]


@pytest.fixture(scope="module", params=["sample", "awkward"])
def tables(request, data_dir, tmp_path_factory) -> str:
    return (
        data_dir
        if request.param == "sample"
        else write_tables(tmp_path_factory.mktemp("awkward"), **make_dirty_tables())
    )


@pytest.fixture(scope="module")
def run(spark, tables, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("output"))
    return cache(lambda name: to_pandas(JOBS[name](spark, tables, output_dir)))


def test_cluster_names():
    assert [get_cluster_names(count) for count in (1, 2, 5)] == [
        ["Single Cluster"],
        ["Low Demand", "High Demand"],
        [
            "Low Demand",
            "Medium Demand",
            "Peak-Dependent",
            "Peak-Dependent",
            "High Demand",
        ],
    ]


def test_watchlist_includes_fallback_rows_for_modes_without_anomalies(spark):
    scored_df = spark.range(1000).selectExpr(
        "CASE WHEN id < 7 THEN 'Air' WHEN id < 700 THEN 'Bus' ELSE 'Rail' END AS transport_mode",
        "id AS row_id",
        "'A-B' AS route",
        "'Plain' AS mode_type",
        *[f"double(id % 100) AS {name}" for name in anomalies.FEATURES],
        "-0.5 - id % 3 / 10 AS anomaly_score",
        "int(id >= 990) AS is_anomaly",
    )
    watchlist = to_pandas(anomalies.build_watchlist(scored_df)).sort_values(
        "overall_rank"
    )
    assert set(watchlist.row_id) == {
        *range(7),
        *range(8, 8 + 3 * 34, 3),
        *range(990, 1000),
    }
    assert (watchlist.is_fallback == (watchlist.transport_mode != "Rail")).all()
    assert list(watchlist.row_id) == list(
        watchlist.sort_values(["anomaly_score", "transport_mode", "row_id"]).row_id
    )
    assert (
        watchlist.mode_rank == watchlist.groupby("transport_mode").cumcount() + 1
    ).all()
    assert (
        watchlist.reason.str.startswith("Surge")
        == watchlist.occupancy_rate.between(15, 90)
    ).all()
