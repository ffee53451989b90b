"""Streaming queries over raw bus trips. Late rows are never dropped, and results don't depend on batch size or arrival order."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.etl.bus import parse_bus_columns
from tripmart.features.columns import WINDOW_FEATURES
from tripmart.features.recent import LONG_WINDOW, compute_window_features_from_array
from tripmart.functions.numeric import clamp
from tripmart.functions.parsing import parse_date
from tripmart.operators.history import get_latest_per_group
from tripmart.operators.repeats import content_digest
from tripmart.sources.store import TableStore
from tripmart.sources.tables import BUS_COLUMNS
from tripmart.streaming.arrivals import FileStreamSource, deduplicate_stream
from tripmart.streaming.upserts import UpsertTable

LANDING_TABLE = "bus_trips_streamed"
QUARANTINE_TABLE = "bus_trips_quarantined"
_TRIP_LOG_TABLE = "bus_route_history_log"


def daily_demand_table(store: TableStore) -> UpsertTable:
    return UpsertTable(store, "bus_route_daily_demand", ("route", "trip_date"))


def _history_table(store: TableStore) -> UpsertTable:
    return UpsertTable(store, "bus_route_history", ("route",), looked_up_by="route")


def _content_digest_column() -> Column:
    return content_digest(BUS_COLUMNS).alias("digest")


def _parse_dated_trips(raw_df: DataFrame, columns: Collection[str]) -> DataFrame:
    parsed_df = raw_df.select(
        _content_digest_column(),
        "row_id",
        *parse_bus_columns({"route", "trip_date", "passengers", *columns}),
    )
    return parsed_df.filter("trip_date IS NOT NULL").withColumn(
        "passengers", clamp(F.col("passengers"), low=0.0)
    )


def start_landing_stream(source: FileStreamSource, store: TableStore) -> StreamingQuery:
    """Append deduplicated trips, parsed but not cleaned. Trips with an invalid date are quarantined in raw form."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            has_valid_date = parse_date("trip_date").isNotNull()
            store.append_batch(
                LANDING_TABLE,
                batch_df.filter(has_valid_date).select(parse_bus_columns()),
                batch_id,
            )
            store.append_batch(
                QUARANTINE_TABLE,
                batch_df.filter(~has_valid_date).drop("digest"),
                batch_id,
            )
        finally:
            batch_df.unpersist()

    deduplicated_df = deduplicate_stream(
        source.read(store.spark).select("*", _content_digest_column()), "digest"
    )
    return source.start(LANDING_TABLE, deduplicated_df, store, write_batch)


def start_daily_demand_stream(
    source: FileStreamSource, store: TableStore
) -> StreamingQuery:
    """Upsert trip, passenger and revenue aggregates per route and day. A late trip updates the row for its trip date."""
    table = daily_demand_table(store)
    totals_df = (
        deduplicate_stream(
            _parse_dated_trips(source.read(store.spark), ["revenue"]), "digest"
        )
        .groupBy(*table.keys)
        .agg(
            F.count("*").alias("trips"),
            F.count("passengers").alias("counted_trips"),
            F.sum("passengers").alias("total_passengers"),
            F.max("passengers").alias("peak_passengers"),
            F.sum("revenue").alias("total_revenue"),
        )
    )
    return source.start(table.name, totals_df, store, table.upsert, "update")


def start_route_history_stream(
    source: FileStreamSource, store: TableStore
) -> StreamingQuery:
    """Maintain each route's totals and latest trips, ordered by trip date and row id rather than by arrival.

    ``current_timestamp()`` is constant within a micro-batch, so a trip is new if its min and max ``seen_at`` are equal.
    """
    trip_updates_df = (
        _parse_dated_trips(source.read(store.spark), [])
        .filter("passengers IS NOT NULL")
        .withColumn("seen_at", F.current_timestamp())
        .groupBy("digest", "route", "trip_date", "passengers")
        .agg(
            F.min("row_id").alias("row_id"),
            F.expr("min(seen_at) = max(seen_at) AS is_new"),
        )
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        logged_df = store.append_batch(
            _TRIP_LOG_TABLE,
            batch_df.sortWithinPartitions("trip_date"),
            batch_id,
            _sort_by_date,
        )
        _upsert_route_history(store, logged_df, batch_id)

    return source.start(
        _history_table(store).name, trip_updates_df, store, upsert_batch, "update"
    )


def _sort_by_date(log: DataFrame) -> DataFrame:
    """Range-partition and sort the log by trip date to enable data skipping on date filters."""
    return log.repartitionByRange("trip_date", "digest").sortWithinPartitions(
        "trip_date"
    )


def _upsert_route_history(
    store: TableStore, trip_updates_df: DataFrame, batch_id: int
) -> None:
    table = _history_table(store)
    trip_keys = ["route", "digest", "trip_date", "passengers"]
    totals_df = trip_updates_df.selectExpr(
        "route",
        "bigint(is_new) AS trips",
        "if(is_new, passengers, 0d) AS passenger_sum",
    )
    candidates_df = trip_updates_df.select(*trip_keys, "row_id")
    if table.exists(before=batch_id):
        history_df = table.read(before=batch_id, matching=trip_updates_df)
        retained_df = history_df.select("route", F.inline("latest"))
        totals_df = totals_df.unionByName(history_df.select(*totals_df.columns))
        candidates_df = candidates_df.unionByName(retained_df)
        # A duplicate with a smaller row id moves a retained trip earlier within its day, so an evicted trip from
        # that day may re-enter the window. The log is read only in that case; the calendar bounds the collected dates.
        duplicates_df = retained_df.join(
            trip_updates_df.filter("NOT is_new").selectExpr(
                "digest", "row_id AS new_row_id"
            ),
            "digest",
        )
        affected_df = duplicates_df.filter("new_row_id < row_id").select(
            "route", "trip_date"
        )
        if affected_dates := [
            row.trip_date
            for row in affected_df.select("trip_date").distinct().collect()
        ]:
            log_df = store.read(_TRIP_LOG_TABLE, before=batch_id).filter(
                F.col("trip_date").isin(affected_dates)
            )
            candidates_df = candidates_df.unionByName(
                log_df.join(affected_df, affected_df.columns, "left_semi").drop(
                    "is_new"
                )
            )

    deduplicated_df = candidates_df.groupBy(*trip_keys).agg(
        F.min("row_id").alias("row_id")
    )
    latest_df = get_latest_per_group(
        deduplicated_df,
        ["route"],
        ["trip_date", "row_id"],
        ["passengers", "digest"],
        LONG_WINDOW,
    )
    route_totals_df = totals_df.groupBy("route").agg(
        F.sum("trips").alias("trips"), F.sum("passenger_sum").alias("passenger_sum")
    )
    table.upsert(route_totals_df.join(latest_df, "route"), batch_id)


def read_route_history(store: TableStore) -> DataFrame:
    """Return each route's trip count, last trip date, window features and mean demand from the history table."""
    routes_df = (
        _history_table(store)
        .read()
        .withColumns(compute_window_features_from_array("latest", "passengers"))
    )
    return routes_df.selectExpr(
        "route",
        "trips",
        "latest[0].trip_date AS last_date",
        *WINDOW_FEATURES,
        "passenger_sum / trips AS route_mean",
    )
