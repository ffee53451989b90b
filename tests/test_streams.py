"""Tests that streaming results match batch results despite out-of-order arrival and mid-batch failures."""

from __future__ import annotations

import os
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_data import make_dirty_tables
from tests.support import (
    assert_same_rows,
    to_pandas,
    run_reference_sql,
    create_df,
    write_table,
    write_tables,
)
from tripmart.forecast.metrics import evaluate_models
from tripmart.forecast.registry import ModelRegistry
from tripmart.plans import requests, streams
from tripmart.session import overridden_settings
from tripmart.sources.store import TableStore
from tripmart.streaming.bus import QUARANTINE_TABLE
from tripmart.streaming.upserts import UpsertTable


@contextmanager
def stopping_after(owner: type, method: str):
    """Fail the streaming query right after ``method`` returns, before Spark can commit the micro-batch."""
    original = getattr(owner, method)

    def call_then_fail(*args, **kwargs):
        original(*args, **kwargs)
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(owner, method, call_then_fail)
        yield


@pytest.fixture(scope="module")
def rows() -> dict[str, list[dict]]:
    return make_dirty_tables()


@pytest.fixture(scope="module")
def tables(rows, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("tables"), **rows)


@pytest.fixture
def run_interrupted(spark, rows, tables, store, tmp_path):
    """Stream a table as three files with decreasing mtimes, restarting the job per file and failing one run."""

    def run(job, table: str, stop_at=(TableStore, "append"), stopped_file: int = 1):
        inbox = tmp_path / "inbox"
        for file_index in range(3):
            write_table(
                inbox / f"{file_index}.parquet", table, rows[table][file_index::3]
            )
            os.utime(inbox / f"{file_index}.parquet", (0, 1.7e9 - file_index * 1e8))
            if file_index == stopped_file:
                with stopping_after(*stop_at):
                    job(spark, tables, store.root, inbox=str(inbox))
            else:
                result = job(spark, tables, store.root, inbox=str(inbox))
        return result

    return run


def test_landing_resumes_and_quarantines_invalid_dates(run_interrupted, tables, store):
    assert_same_rows(
        run_interrupted(streams.stream_bus_landing, "bus_trips"),
        run_reference_sql("stream_bus_landing", tables),
    )
    assert (
        store.read(QUARANTINE_TABLE).count()
        == run_reference_sql("bus_parsed", tables)["trip_date"].null_count
        > 0
    )


@pytest.mark.parametrize(
    "job", [streams.stream_route_daily_demand, streams.stream_route_history]
)
def test_upsert_streams_resume_after_failure(run_interrupted, tables, job):
    assert_same_rows(
        run_interrupted(job, "bus_trips"), run_reference_sql(job.__name__, tables)
    )


def test_late_duplicate_with_lower_row_id_restores_evicted_trip(spark, store, tmp_path):
    trips = [
        {
            "row_id": 100 + i,
            "route": "A-B",
            "trip_date": "2024-05-01",
            "passengers": str(i**2),
        }
        for i in range(20)
    ]
    duplicates = [trip | {"row_id": trip["row_id"] - 100} for trip in trips[-4:]]
    data_dir = write_tables(tmp_path / "tables", bus_trips=trips + duplicates)
    for file_index, batch in enumerate([trips, duplicates]):
        write_table(tmp_path / "inbox" / f"{file_index}.parquet", "bus_trips", batch)
        history_df = streams.stream_route_history(
            spark, data_dir, store.root, inbox=str(tmp_path / "inbox")
        )
    assert_same_rows(history_df, run_reference_sql("stream_route_history", data_dir))
    assert history_df.first().rolling_mean_14 == sum(i**2 for i in range(2, 16)) / 14


def test_streaming_scores_match_batch_scores(spark, run_interrupted, tables, store):
    expected_df = requests.request_scores(spark, tables, store.root)
    # Some lookup tables fit under this broadcast threshold; the rest are read by bucket.
    with overridden_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1500"}):
        assert_same_rows(
            run_interrupted(streams.stream_request_scores, "trip_requests"), expected_df
        )


def test_retraining_promotes_only_better_models_and_resumes(
    spark, run_interrupted, rows, tables, store, tmp_path
):
    log_df = run_interrupted(
        streams.stream_model_retraining,
        "bus_trips",
        (ModelRegistry, "promote"),
        stopped_file=0,
    )
    decisions = to_pandas(log_df).sort_values("batch_id")
    assert (
        list(decisions.batch_id) == [0, 1, 2]
        and decisions.trips.is_monotonic_increasing
    )
    assert decisions.trips.iloc[-1] == run_reference_sql("time_split", tables).num_rows

    best_model_name = None
    for decision in decisions.itertuples():
        assert decision.incumbent_name == best_model_name
        assert decision.promoted == (
            best_model_name is None or decision.candidate_mae < decision.incumbent_mae
        )
        best_model_name = (
            decision.candidate_name if decision.promoted else best_model_name
        )
    assert ModelRegistry(store.child("models")).load().name == best_model_name

    write_table(
        tmp_path / "inbox" / "trickle.parquet", "bus_trips", rows["bus_trips"][:2]
    )
    log_df = streams.stream_model_retraining(
        spark, tables, store.root, inbox=str(tmp_path / "inbox"), min_new_share=0.1
    )
    last_decision = log_df.where("batch_id = 3").first()
    assert last_decision.arrived_rows == len(rows["bus_trips"]) + 2
    assert (last_decision.unlearned_rows, last_decision.candidate_name) == (
        0,
        "candidate_3",
    )


def test_upserts_survive_compaction_and_replay_with_bounded_directory_count(
    spark, store, monkeypatch
):
    monkeypatch.setattr("tripmart.sources.store.BATCHES_PER_MERGE", 2)
    table = UpsertTable(store, "totals", ("key",), looked_up_by="key")
    for batch_id in (0, 1, 2, 2, *range(3, 17), 16):
        table.upsert(
            create_df(spark, key=[batch_id, batch_id + 1], total=[batch_id] * 2),
            batch_id,
        )
        assert len(store.folders("totals")) == batch_id.bit_count() + 1
    assert dict(table.read().collect()) == {key: min(key, 16) for key in range(18)}
    assert dict(
        table.read(before=2, matching=create_df(spark, key=[1, 1, 9])).collect()
    ) == {1: 1}
    assert store.read("totals").count() == 17 + 2


def test_single_key_lookup_scans_only_its_bucket(spark, store):
    table = UpsertTable(store, "totals", ("key",), looked_up_by="key")
    table.upsert(spark.range(400_000).selectExpr("id AS key", "-id AS total"), 0)
    with overridden_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = table.read(matching=create_df(spark, key=[77]))
        assert matched_df.collect() == [(77, -77)]
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    # A bucket spans at most two Parquet pages of 20,000 rows each.
    assert (
        0 < scan.metrics().apply("numOutputRows").value() <= 40_000
        and "parquet" in scan.nodeName()
    )
