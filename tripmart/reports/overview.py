"""Headline KPIs and the route catalogue for the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.features.columns import ROUTE_KEY
from tripmart.functions.modes import ALL_MODES_LABEL, MODES
from tripmart.functions.numeric import percentage, recode
from tripmart.operators.numbering import number_rows

MAX_SHORTLIST_ROUTES = 100


def build_headline_kpis(
    trips: DataFrame, metrics: DataFrame, watchlist_size: int, clusters: DataFrame
) -> DataFrame:
    """Return one row of KPIs: record and route counts of the modelled ``trips``, test metrics, anomalies, clusters."""
    test_metrics_df = metrics.filter(
        (F.col("split") == "test") & (F.col("transport_mode") == ALL_MODES_LABEL)
    )
    anomaly_count = F.lit(watchlist_size).cast("bigint")
    counts_df = trips.selectExpr(
        "count(*) AS total_records",
        "count(DISTINCT route) AS total_routes",
        *[
            f"count_if(transport_mode = '{mode}') AS {mode.lower()}_records"
            for mode in MODES
        ],
    )
    return counts_df.select(
        "*",
        test_metrics_df.select("mae").scalar().alias("model_mae"),
        test_metrics_df.select("r2").scalar().alias("model_r2"),
        anomaly_count.alias("anomaly_count"),
        percentage(anomaly_count, F.col("total_records")).alias("anomaly_rate_pct"),
        clusters.agg(F.count_distinct("cluster_no").cast("int"))
        .scalar()
        .alias("cluster_count"),
    )


def build_route_catalogue(clusters: DataFrame) -> DataFrame:
    """Return all clustered routes with row numbers ordered by name, both globally and within each mode."""
    stat_cols = (
        "trip_count",
        "avg_passengers",
        "avg_fare",
        "avg_distance_km",
        "avg_occupancy",
        "cluster_name",
    )
    by_mode = number_rows(
        clusters.select(*ROUTE_KEY, *stat_cols),
        ["route"],
        "mode_no",
        within="transport_mode",
    )
    mode_route_count = recode(F.col("transport_mode"), by_mode.group_sizes).cast(
        "bigint"
    )
    return number_rows(
        by_mode.rows, ["route", "transport_mode"], "catalog_no"
    ).rows.select(
        *ROUTE_KEY,
        "catalog_no",
        "mode_no",
        mode_route_count.alias("mode_routes"),
        *stat_cols,
    )


def build_route_shortlists(
    catalogue: DataFrame, max_routes: int = MAX_SHORTLIST_ROUTES
) -> DataFrame:
    """Collect the first ``max_routes`` route names of each mode into a sorted array for a drop-down menu."""
    shortlist_df = catalogue.filter(F.col("mode_no") <= max_routes)
    return shortlist_df.groupBy("transport_mode").agg(
        F.sort_array(F.collect_list("route")).alias("routes")
    )
