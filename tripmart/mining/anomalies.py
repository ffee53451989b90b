"""Trip anomaly detection and reporting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.features.columns import ROUTE_KEY, TRIP_KEY
from tripmart.functions.modes import ALL_MODES_LABEL, MODES
from tripmart.functions.numeric import flag, percentage, recode
from tripmart.operators.isolation_forest import isolation_score
from tripmart.operators.numbering import number_rows
from tripmart.operators.quantiles import Distributions
from tripmart.sources.scratch import stage
from tripmart.sources.tables import create_literal_df

FEATURES = ("passengers", "occupancy_rate", "distance_km", "fare_per_passenger")
TRIP_COLUMNS = (*TRIP_KEY, "route", "mode_type", *FEATURES)
NUM_TREES = 200
SAMPLE_SIZE = 256
SEED = 42
CONTAMINATION = 0.05

TOP_ROUTES_PER_MODE = 10
TOP_ROUTES_OVERALL = 15
FALLBACK_PERCENT = 5
FALLBACK_MIN_TRIPS = 20
NORMAL_OCCUPANCY_RANGE = (15, 90)


def _get_score_distributions(scored_df: DataFrame, scopes: list[str]) -> Distributions:
    score_exprs = [
        f"if('{scope}' IN (transport_mode, '{ALL_MODES_LABEL}'), anomaly_score, NULL) AS `{scope}`"
        for scope in scopes
    ]
    return Distributions(scored_df.selectExpr(*score_exprs), scopes)


def score_anomalies(
    trips: DataFrame, contamination: float = CONTAMINATION
) -> DataFrame:
    """Score unified trips with a single isolation forest and flag those below the ``contamination`` quantile.

    ``is_anomaly`` uses the global threshold and ``is_mode_anomaly`` uses the threshold for the trip's mode.
    """
    score = isolation_score(
        trips, FEATURES, TRIP_KEY, trees=NUM_TREES, sample_size=SAMPLE_SIZE, seed=SEED
    )
    scored_df = stage(trips.select(*TRIP_COLUMNS, score.alias("anomaly_score")))
    quantiles = _get_score_distributions(
        scored_df, [ALL_MODES_LABEL, *MODES]
    ).quantiles([contamination])
    thresholds = {
        scope: F.lit(threshold).cast("double")
        for scope, (threshold,) in quantiles.items()
    }
    return scored_df.withColumns(
        {
            "is_anomaly": flag(F.col("anomaly_score") < thresholds[ALL_MODES_LABEL]),
            "is_mode_anomaly": flag(
                F.col("anomaly_score") < recode(F.col("transport_mode"), thresholds)
            ),
        }
    )


def anomaly_reason() -> Column:
    is_occupancy_outlier = ~F.col("occupancy_rate").between(*NORMAL_OCCUPANCY_RANGE)
    return F.when(is_occupancy_outlier, "Extreme occupancy deviation").otherwise(
        "Surge demand vs route baseline"
    )


def _counts() -> list[Column]:
    return [
        F.expr("count_if(is_anomaly = 1) AS anomalies"),
        F.expr("count(*) AS trips"),
    ]


def _explode_mode_scopes() -> Column:
    return F.explode(F.array("transport_mode", F.lit(ALL_MODES_LABEL)))


def anomaly_rate_by_mode(scored_df: DataFrame) -> DataFrame:
    """Return anomaly counts and rates per mode and overall, including modes with no trips."""
    scopes_df = create_literal_df(
        scored_df.sparkSession,
        [[scope] for scope in (*MODES, ALL_MODES_LABEL)],
        "transport_mode string",
    )
    counts_df = (
        scored_df.groupBy("transport_mode")
        .agg(*_counts())
        .withColumn("transport_mode", _explode_mode_scopes())
        .groupBy("transport_mode")
        .agg(F.sum("trips").alias("trips"), F.sum("anomalies").alias("anomalies"))
    )
    rates_df = scopes_df.join(counts_df, "transport_mode", "left").fillna(0)
    return rates_df.withColumn(
        "anomaly_pct", percentage(F.col("anomalies"), F.col("trips"))
    )


def get_top_anomaly_routes(scored_df: DataFrame) -> DataFrame:
    """Return the routes with the most anomalies, per mode and overall.

    The constant rank limit lets Spark prune each partition to its top rows before the window shuffle.
    """
    rank_window = Window.partitionBy("scope").orderBy(F.desc("anomalies"), *ROUTE_KEY)
    return (
        scored_df.groupBy(*ROUTE_KEY)
        .agg(*_counts())
        .filter("anomalies > 0")
        .withColumn("scope", _explode_mode_scopes())
        .withColumn("route_rank", F.row_number().over(rank_window))
        .filter(
            f"route_rank <= {TOP_ROUTES_OVERALL} AND (scope = '{ALL_MODES_LABEL}' OR route_rank <= {TOP_ROUTES_PER_MODE})"
        )
        .select("scope", "route_rank", *ROUTE_KEY, "anomalies", "trips")
    )


def _fallback_quota(trips: int) -> int:
    return min(trips, max(FALLBACK_MIN_TRIPS, trips * FALLBACK_PERCENT // 100))


def get_watchlist_size(scored_df: DataFrame) -> int:
    mode_counts = scored_df.groupBy("transport_mode").agg(*_counts()).collect()
    return sum(row.anomalies or _fallback_quota(row.trips) for row in mode_counts)


def build_watchlist(scored_df: DataFrame) -> DataFrame:
    """Return flagged trips with a reason, ranked from most to least anomalous.

    Modes with no anomalies fall back to their lowest-scoring trips.
    """
    mode_counts = scored_df.groupBy("transport_mode").agg(*_counts()).collect()
    quotas = {
        row.transport_mode: _fallback_quota(row.trips)
        for row in mode_counts
        if not row.anomalies
    }
    # Find the cutoff score for each quota first to avoid sorting the other 95% of those modes' trips.
    distributions = _get_score_distributions(scored_df, list(quotas))
    distributions.locate({mode: [quota - 1] for mode, quota in quotas.items()})
    cutoffs = {
        mode: distributions.value_at(mode, quota - 1) for mode, quota in quotas.items()
    }

    mode = F.col("transport_mode")
    is_anomaly = F.col("is_anomaly") == 1
    candidates_df = scored_df.filter(
        is_anomaly | (F.col("anomaly_score") <= recode(mode, cutoffs))
    ).select(
        *TRIP_COLUMNS,
        "anomaly_score",
        (~is_anomaly).alias("is_fallback"),
        anomaly_reason().alias("reason"),
    )
    ranked_df = number_rows(
        candidates_df, ["anomaly_score", "row_id"], "mode_rank", within="transport_mode"
    ).rows
    selected_df = ranked_df.filter(
        ~F.col("is_fallback") | (F.col("mode_rank") <= recode(mode, quotas))
    )
    watchlist_df = number_rows(
        selected_df, ["anomaly_score", *TRIP_KEY], "overall_rank"
    ).rows
    return watchlist_df.select(*candidates_df.columns, "overall_rank", "mode_rank")
