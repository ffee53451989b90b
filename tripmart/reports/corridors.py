"""Reports on corridors, which are routes between two transit hubs."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.features.columns import ROUTE_KEY
from tripmart.forecast.scoring import required_vehicles
from tripmart.functions.modes import ALL_MODES_LABEL, MODES
from tripmart.functions.numeric import case_when
from tripmart.functions.text import split_route
from tripmart.operators.numbering import number_rows
from tripmart.operators.skew import lookup_join
from tripmart.sources.tables import create_literal_df

# Source column and tiers for each metric. Thresholds are inclusive lower bounds; the last tier is the default.
METRIC_COLUMNS = {
    "demand": "avg_passengers",
    "occupancy": "avg_occupancy",
    "fare": "avg_fare",
}
TIER_THRESHOLDS = {
    "demand": ({200: "Trunk", 70: "Medium"}, "Regional"),
    "occupancy": ({92: "Critical", 85: "High"}, "Balanced"),
    "fare": ({3000: "Premium", 500: "Express"}, "Basic"),
}
SCOPES = ("national", "regional")


def _rounded_metric(metric: str) -> Column:
    """Round a metric so that floating-point error from summation order cannot affect its tier."""
    return F.round(METRIC_COLUMNS[metric], 6)


def _metric_tier(metric: str) -> Column:
    thresholds, default_tier = TIER_THRESHOLDS[metric]
    return case_when(
        (
            (_rounded_metric(metric) >= threshold, tier)
            for threshold, tier in thresholds.items()
        ),
        default_tier,
    )


def find_corridors(profiles_df: DataFrame, hubs_df: DataFrame) -> DataFrame:
    """Filter route profiles to hub-to-hub routes, adding metric tiers and the fleet size for an average trip."""
    routes_df = profiles_df.withColumns(
        dict(zip(("from_hub", "to_hub"), split_route("route")))
    )
    corridors_df = routes_df
    for hub_col in ("from_hub", "to_hub"):
        lookup_df = hubs_df.selectExpr(
            f"hub_name AS {hub_col}", f"in_home_region AS {hub_col}_is_home"
        )
        corridors_df = lookup_join(
            corridors_df, lookup_df, [hub_col], key_source=routes_df
        ).filter(F.isnotnull(f"{hub_col}_is_home"))
    return corridors_df.select(
        *ROUTE_KEY,
        "from_hub",
        "to_hub",
        F.expr("from_hub_is_home AND to_hub_is_home AS is_regional"),
        *METRIC_COLUMNS.values(),
        *[_metric_tier(metric).alias(f"{metric}_band") for metric in TIER_THRESHOLDS],
        F.greatest(required_vehicles(_rounded_metric("demand")), F.lit(1)).alias(
            "recommended_fleet"
        ),
    )


def rank_corridors(corridors_df: DataFrame) -> DataFrame:
    """Add each corridor's rank by demand, occupancy and fare, using a single sort for all three."""
    metric_map = F.create_map(
        *[
            expr
            for metric in METRIC_COLUMNS
            for expr in (F.lit(metric), _rounded_metric(metric))
        ]
    )
    unpivoted_df = corridors_df.select(
        "*", F.explode(metric_map).alias("topic", "figure")
    )
    ranked_df = number_rows(
        unpivoted_df, [F.desc("figure"), *ROUTE_KEY], "place", within="topic"
    ).rows
    rank_exprs = {
        f"{metric}_rank": f"max(place) FILTER (WHERE topic = '{metric}')"
        for metric in METRIC_COLUMNS
    }
    return (
        ranked_df.groupBy(*corridors_df.columns)
        .agg(*[F.expr(f"{expr} AS {name}") for name, expr in rank_exprs.items()])
        .select(
            *corridors_df.drop("recommended_fleet").columns,
            *rank_exprs,
            "recommended_fleet",
        )
    )


def summarise_corridors(corridors_df: DataFrame) -> DataFrame:
    """Aggregate corridor metrics by scope (national or regional), per mode and overall. Empty groups get 0."""
    all_groups_df = create_literal_df(
        corridors_df.sparkSession,
        product(SCOPES, (*MODES, ALL_MODES_LABEL)),
        "scope string, transport_mode string",
    )
    metrics_df = (
        corridors_df.withColumn("scope", F.explode(F.lit(list(SCOPES))))
        .filter("scope = 'national' OR is_regional")
        .withColumn(
            "transport_mode",
            F.explode(F.array("transport_mode", F.lit(ALL_MODES_LABEL))),
        )
        .groupBy(*all_groups_df.columns)
        .agg(
            F.count("*").alias("corridors"),
            F.sum("recommended_fleet").alias("total_fleet"),
            *[F.avg(name).alias(name) for name in METRIC_COLUMNS.values()],
        )
    )
    return all_groups_df.join(metrics_df, all_groups_df.columns, "left").fillna(0)
