"""Streaming scoring of forecast requests."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripmart.etl.requests import normalise_requests
from tripmart.forecast.scoring import RequestScorer
from tripmart.operators.buckets import (
    BUCKET_COLUMN,
    cluster_by_bucket,
    build_bucket_filter,
)
from tripmart.operators.skew import fits_broadcast
from tripmart.sources.scratch import scratch_scope, stage
from tripmart.sources.store import TableStore
from tripmart.streaming.arrivals import FileStreamSource, deduplicate_stream

RESPONSES_TABLE = "request_answers"


def start_request_scoring_stream(
    source: FileStreamSource, store: TableStore, scorer: RequestScorer
) -> StreamingQuery:
    """Append one response per request id, no matter how late the request or its retries arrive.

    Lookup table sizes are checked once, at startup. Tables too large to broadcast are bucketed, and each
    micro-batch reads only the buckets that contain its lookup keys.
    """
    prepared_scorer = scorer.with_tables(
        lambda df, key: df if fits_broadcast(df) else stage(cluster_by_bucket(df, key))
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            requests_df = stage(normalise_requests(batch_df))
            get_bucket_filter = cache(
                lambda: build_bucket_filter(
                    requests_df, "route", "service_type", "depot"
                )
            )
            pruned_scorer = prepared_scorer.with_tables(
                lambda df, _: (
                    df.filter(get_bucket_filter()).drop(BUCKET_COLUMN)
                    if BUCKET_COLUMN in df.columns
                    else df
                )
            )
            store.append_batch(
                RESPONSES_TABLE, pruned_scorer.score(requests_df), batch_id
            )

    return source.start(
        RESPONSES_TABLE,
        deduplicate_stream(source.read(store.spark), "request_id"),
        store,
        score_batch,
    )
