"""Check that joining requests to large lookup tables shuffles blocks rather than individual request rows."""

from __future__ import annotations

from tests.support import assert_same_rows, get_shuffle_columns
from tripmart.features.serving import RouteHistory, with_route_history
from tripmart.operators.codes import with_codes


def test_codes_and_history_too_large_to_broadcast_are_joined_in_blocks(
    spark, as_if_large
):
    mode_expr = "'Bus' AS transport_mode"
    requests = spark.range(300).selectExpr(
        "id AS request_id", mode_expr, "string(if(id < 150, 0, id % 70)) AS route"
    )
    codes = spark.range(60).selectExpr(
        "'route' AS column_name", "string(id) AS category", "id AS code"
    )
    routes = spark.range(50).selectExpr(
        mode_expr, "string(id) AS route", "id AS trips", "id / 2 AS route_median"
    )
    actual = with_route_history(
        with_codes(requests, codes, {"route": "code"}),
        RouteHistory(routes, 99.0, 0),
        requests,
    )
    assert not any("request_id" in columns for columns in get_shuffle_columns(actual))
    expected = requests.selectExpr(
        "request_id",
        "if(route < 60, bigint(route), -1) AS code",
        "if(route < 50, bigint(route) / 2, 99) AS historical_median",
    )
    assert_same_rows(actual.select(expected.columns), expected)
