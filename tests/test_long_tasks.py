"""Check that the history shuffles use fewer map tasks than buckets when there are many buckets."""

from __future__ import annotations

from tests.support import assert_same_rows
from tripmart.features.columns import ENCODED_FEATURES
from tripmart.features.demand import build_demand_features
from tripmart.features.timeline import build_timeline
from tripmart.operators import blocks, history
from tripmart.operators.codes import build_codes
from tripmart.session import overridden_settings


def get_task_and_bucket_counts(spark, monkeypatch) -> list[tuple[int, int]]:
    """Return (map tasks, buckets) for the service and route shuffles, using four buckets per core.

    Also asserts that the features match a single-bucket run. In each shuffle, one task writes the
    category codes and the rest write trips.
    """
    num_buckets = 4 * spark.sparkContext.defaultParallelism
    trips = spark.range(10 * num_buckets, numPartitions=1).selectExpr(
        "'Bus' AS transport_mode",
        "id AS row_id",
        "date_add(date'2024-01-01', int(id)) AS trip_date",
        *[
            f"string(id % {cardinality}) AS {column}"
            for column, cardinality in zip(ENCODED_FEATURES, (13, 23, 37))
        ],
        *[
            f"double(id) AS {name}"
            for name in ("passengers", "capacity", "distance_km", "fare_per_passenger")
        ],
    )
    holidays = spark.sql("SELECT '01-26' AS month_day, 'Republic Day' AS holiday_name")
    inputs = build_timeline(trips), build_codes(trips, list(ENCODED_FEATURES)), holidays
    single_bucket_result = build_demand_features(*inputs).toArrow()
    shuffles = []

    def spy_apply_to_buckets(df, bucket_key, bucket_count, *args):
        shuffles.append((df, bucket_count))
        return blocks.apply_to_buckets(df, bucket_key, bucket_count, *args)

    monkeypatch.setattr(blocks, "BUCKET_ROWS", 10)
    monkeypatch.setattr(history, "apply_to_buckets", spy_apply_to_buckets)
    assert_same_rows(build_demand_features(*inputs), single_bucket_result)
    return [(df.rdd.getNumPartitions(), bucket_count) for df, bucket_count in shuffles]


def test_service_buckets_share_tasks(spark, monkeypatch):
    _, (num_tasks, num_buckets) = get_task_and_bucket_counts(spark, monkeypatch)
    assert num_tasks == num_buckets // 2 + 1


def test_operator_lookup_buckets_share_tasks(spark, monkeypatch):
    with overridden_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        (num_tasks, num_buckets), _ = get_task_and_bucket_counts(spark, monkeypatch)
    assert num_tasks == num_buckets // 2 + 1
