"""Jobs that produce the dashboard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.mining.anomalies import get_watchlist_size
from tripmart.plans.workspace import Workspace
from tripmart.reports import corridors, overview, predictions


def overview_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row of headline KPIs: records, routes, model accuracy, anomalies and clusters."""
    workspace = Workspace(spark, data_dir, output_dir)
    clusters, anomalies, metrics = workspace.mining_and_metrics()
    return overview.build_headline_kpis(
        workspace.matrix.rows, metrics, get_watchlist_size(anomalies), clusters
    )


def route_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List all routes by name with their summary statistics and cluster, and write each mode's shortlist."""
    workspace = Workspace(spark, data_dir, output_dir)
    catalogue_df = overview.build_route_catalogue(workspace.clusters())
    workspace.store.replace(
        "route_shortlists", overview.build_route_shortlists(catalogue_df)
    )
    return catalogue_df


def monthly_trends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare actual and predicted demand per month and mode."""
    return predictions.trends_by_month(
        Workspace(spark, data_dir, output_dir).predictions()
    )


def monthly_trends_filled(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Align monthly trends across modes, imputing missing months from seasonal templates and flagging them."""
    return predictions.fill_trend_gaps(monthly_trends(spark, data_dir, output_dir))


def prediction_search_page(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    mode: str = " Train ",
    category: str = "high",
    route_text: str = "AR",
    page: int = 2,
    page_size: int = 50,
) -> DataFrame:
    """Search the stored predictions by mode, category and route text, and return one page, newest first."""
    query = predictions.PredictionSearch(mode, category, route_text, page, page_size)
    return predictions.get_search_page(
        Workspace(spark, data_dir, output_dir).predictions(), query
    )


def prediction_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    search: str = "2024",
) -> DataFrame:
    """Export the predictions that match ``search`` to CSV, and return the rows read back from the export."""
    workspace = Workspace(spark, data_dir, output_dir)
    export_df = predictions.build_prediction_export(workspace.predictions(), search)
    return workspace.store.replace("prediction_export", export_df, file_format="csv")


def _load_corridors(workspace: Workspace) -> DataFrame:
    return corridors.find_corridors(
        workspace.route_profiles(), workspace.raw("transit_hubs")
    )


def corridor_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank and bucket the hub-to-hub corridors by demand, occupancy and fare."""
    return corridors.rank_corridors(
        _load_corridors(Workspace(spark, data_dir, output_dir))
    )


def corridor_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise corridor demand, occupancy, fare and fleet for the national and regional views."""
    return corridors.summarise_corridors(
        _load_corridors(Workspace(spark, data_dir, output_dir))
    )
