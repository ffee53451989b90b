"""K-means clustering of routes by demand profile."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.features.columns import ROUTE_KEY
from tripmart.functions.modes import MODES
from tripmart.mining.routes import (
    PROFILE_COLUMNS,
    SCALED_PROFILE_COLUMNS,
    with_scaled_profile,
)
from tripmart.operators.kmeans import KMeansSearch
from tripmart.sources.tables import create_literal_df

MAX_CLUSTERS = 8
SWEEP_N_INIT = 10
FINAL_N_INIT = 20
SEED = 42


class _SweepResult(NamedTuple):
    k: int
    routes: int
    inertia: float
    silhouette: float
    is_chosen: bool


def _run_sweep(search: KMeansSearch) -> list[_SweepResult]:
    clusterings = search.best_of(
        range(2, min(search.size - 1, search.max_clusters) + 1), SWEEP_N_INIT
    )
    silhouettes = search.silhouettes(clusterings)
    best_k = min(silhouettes, key=lambda k: (-silhouettes[k], k), default=None)
    return [
        _SweepResult(k, search.size, model.inertia, silhouettes[k], k == best_k)
        for k, model in clusterings.items()
    ]


def sweep_cluster_counts(profiles_df: DataFrame) -> DataFrame:
    """Return the inertia and silhouette score for each feasible k, marking the best silhouette as chosen."""
    search = KMeansSearch(
        with_scaled_profile(profiles_df),
        SCALED_PROFILE_COLUMNS,
        ROUTE_KEY,
        MAX_CLUSTERS,
        SEED,
    )
    schema = (
        "k int, routes bigint, inertia double, silhouette double, is_chosen boolean"
    )
    return create_literal_df(profiles_df.sparkSession, _run_sweep(search), schema)


def get_cluster_names(num_clusters: int) -> list[str]:
    """Return a name for each cluster, in ascending order of demand."""
    if num_clusters == 1:
        return ["Single Cluster"]
    middle_names = ["Medium Demand", *["Peak-Dependent"] * num_clusters][
        : num_clusters - 2
    ]
    return ["Low Demand", *middle_names, "High Demand"]


def cluster_routes(
    profiles_df: DataFrame, num_clusters: int | None = None
) -> DataFrame:
    """Add ``cluster_no`` (ordered by ascending mean demand) and ``cluster_name`` to the route profiles.

    If ``num_clusters`` is omitted, it is selected by silhouette score.
    """
    if num_clusters is not None and num_clusters < 1:
        raise ValueError(
            f"the number of clusters must be at least 1, not {num_clusters}"
        )
    scaled_df = with_scaled_profile(profiles_df)
    search = KMeansSearch(
        scaled_df, SCALED_PROFILE_COLUMNS, ROUTE_KEY, num_clusters or MAX_CLUSTERS, SEED
    )
    if num_clusters is None:
        num_clusters = next(
            (candidate.k for candidate in _run_sweep(search) if candidate.is_chosen), 1
        )
    num_clusters = max(1, min(num_clusters, search.max_clusters))

    cluster_no = F.lit(0)
    if num_clusters > 1:
        model = search.best_of([num_clusters], FINAL_N_INIT)[num_clusters]
        demand_order = np.argsort(
            model.means[:, PROFILE_COLUMNS.index("avg_passengers")], kind="stable"
        )
        cluster_no = F.get(
            F.lit(np.argsort(demand_order).tolist()),
            model.cluster_of(SCALED_PROFILE_COLUMNS),
        )
    clustered_df = scaled_df.select(
        *profiles_df.columns, cluster_no.alias("cluster_no")
    )
    return clustered_df.withColumn(
        "cluster_name", F.get(F.lit(get_cluster_names(num_clusters)), "cluster_no")
    )


def _route_count_aggregates() -> list[Column]:
    return [
        F.expr(f"count_if(transport_mode = '{mode}') AS {mode.lower()}_routes")
        for mode in MODES
    ]


def _mean_metric_aggregates() -> list[Column]:
    return [
        F.avg(name).alias(name)
        for name in ("avg_passengers", "avg_occupancy", "avg_fare")
    ]


def summarise_clusters(clustered_df: DataFrame) -> DataFrame:
    """Return each cluster's size, route count per mode and mean metrics, weighting all routes equally."""
    return clustered_df.groupBy("cluster_no", "cluster_name").agg(
        F.count("*").alias("total_routes"),
        *_route_count_aggregates(),
        *_mean_metric_aggregates(),
    )


def summarise_cluster_modes(clustered_df: DataFrame) -> DataFrame:
    """Return route counts, trip counts and mean metrics per cluster and mode."""
    return clustered_df.groupBy("cluster_no", "cluster_name", "transport_mode").agg(
        F.count("*").alias("routes"),
        F.sum("trip_count").alias("trips"),
        *_mean_metric_aggregates(),
    )


def demand_by_cluster_and_mode(clustered_df: DataFrame) -> DataFrame:
    """Pivot mean route demand with cluster names as rows and modes as columns, filling empty cells with 0."""
    demand_aggregates = [
        F.expr(
            f"coalesce(avg(avg_passengers) FILTER (WHERE transport_mode = '{mode}'), 0d) AS {mode.lower()}_demand"
        )
        for mode in MODES
    ]
    return clustered_df.groupBy("cluster_name").agg(
        *demand_aggregates, *_route_count_aggregates()
    )
