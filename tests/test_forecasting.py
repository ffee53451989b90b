"""Tests for jobs downstream of the linear baseline, with expected values computed in NumPy from the reference SQL."""

from __future__ import annotations

from decimal import Decimal, localcontext
from functools import cache

import numpy as np
import pandas as pd
import pytest

from tests.awkward_data import make_dirty_tables
from tests.support import assert_close, to_pandas, run_reference_sql, write_tables
from tripmart.features.columns import FEATURES, MEAN_FEATURES, WINDOW_FEATURES
from tripmart.forecast.registry import ModelNotFoundError
from tripmart.plans.catalogue import JOBS
from tripmart.plans.requests import forecast_trip
from tripmart.plans.workspace import Workspace
from tripmart.reports import predictions as prediction_reports

KEY_COLUMNS = ["transport_mode", "row_id"]


@pytest.fixture(scope="module", params=["sample", "awkward"])
def tables(request, data_dir, tmp_path_factory) -> str:
    return (
        data_dir
        if request.param == "sample"
        else write_tables(tmp_path_factory.mktemp("awkward"), **make_dirty_tables())
    )


@pytest.fixture(scope="module")
def run(spark, tables, tmp_path_factory):
    """Return a cached job runner. Jobs share an output directory, so the training matrix and model are built once."""
    output_dir = str(tmp_path_factory.mktemp("output"))
    return cache(
        lambda name, **options: to_pandas(
            JOBS[name](spark, tables, output_dir, **options)
        )
    )


@pytest.fixture(scope="module")
def stated(tables):
    return cache(lambda name: to_pandas(run_reference_sql(name, tables)))


@pytest.fixture(scope="module")
def weights(stated) -> pd.Series:
    """Solve ridge regression by Gauss-Jordan elimination, with enough precision for the dirty tables' extreme outliers."""
    train = stated("training_matrix").query("split == 'train'").assign(intercept=1)
    terms = [*FEATURES, "intercept"]
    with localcontext(prec=80):
        values = train[[*terms, "passengers"]].astype(float).map(Decimal).to_numpy()
        augmented = values[:, :-1].T @ values
        augmented[range(len(FEATURES)), range(len(FEATURES))] += 1
        for pivot in range(len(terms)):
            pivot_row = augmented[pivot] / augmented[pivot, pivot]
            augmented -= np.outer(augmented[:, pivot], pivot_row)
            augmented[pivot] = pivot_row
    return pd.Series(augmented[:, -1], terms, dtype=float)


def predict_linear(df: pd.DataFrame, weights: pd.Series) -> pd.Series:
    return df[list(FEATURES)] @ weights[list(FEATURES)] + weights.intercept


@pytest.fixture(scope="module")
def scored(run, stated) -> pd.DataFrame:
    """Return batch predictions joined to the training matrix."""
    matrix = stated("training_matrix").merge(stated("time_split"))
    merged = run("batch_predictions").merge(matrix, validate="1:1")
    assert len(merged) == len(matrix)
    return merged


def assert_dispatch_matches(df: pd.DataFrame, stated) -> None:
    low, high = stated("demand_thresholds").iloc[0, :2]
    demand = df.predicted_demand
    assert not df.isna().any(axis=None)
    assert (demand == np.rint(df.raw_prediction)).all()
    assert (
        df.demand_category
        == np.select([demand < low, demand > high], ["Low", "High"], "Medium")
    ).all()
    assert (df.recommended_vehicles == -(-demand // df.vehicle_capacity)).all()


def test_ridge_coefficients(run, stated, weights):
    actual = run("ridge_demand").set_index("term")
    assert_close(actual.coefficient[weights.index], weights)
    assert set(actual.train_rows) == {(stated("time_split").split == "train").sum()}


def test_batch_predictions(scored, stated, weights):
    # In the dirty tables, terms near 1e14 cancel out, so summation order alone affects the result.
    rounding_error = np.finfo(float).eps * predict_linear(
        scored[list(FEATURES)].abs(), weights.abs()
    )
    expected = predict_linear(scored, weights).clip(0)
    assert (
        (scored.raw_prediction - expected).abs()
        <= 1e-6 * (1 + expected) + rounding_error
    ).all()
    assert_dispatch_matches(scored, stated)
    assert (scored.prediction_id == scored.trip_no).all()
    assert (
        scored.prediction_error
        == scored.passengers.astype(int) - scored.predicted_demand
    ).all()


def test_forecast_metrics(run, scored):
    groups = pd.concat([scored, scored.assign(transport_mode="All")]).groupby(
        ["split", "transport_mode"]
    )
    actual = run("forecast_metrics").set_index(["split", "transport_mode"])
    assert len(actual) == len(groups)
    for key, trips in groups:
        error = trips.passengers - trips.raw_prediction
        has_passengers = trips.passengers != 0
        expected = [
            len(trips),
            error.abs().mean(),
            np.sqrt((error**2).mean()),
            100 * (error.abs() / trips.passengers)[has_passengers].mean(),
            (
                1 - (error**2).mean() / trips.passengers.var(ddof=0)
                if trips.passengers.nunique() > 1
                else np.nan
            ),
        ]
        assert_close(actual.loc[key, ["trips", "mae", "rmse", "mape", "r2"]], expected)


def test_residual_histogram(run, scored):
    test = scored.query("split == 'test'")
    actual = run("residual_histogram").sort_values("bin_no")
    counts, edges = np.histogram(test.passengers - test.raw_prediction, 30)
    assert list(actual.trips) == list(counts)
    assert_close(actual.bin_end, edges[1:])
    assert_close((actual.mean_actual * actual.trips).sum(), test.passengers.sum())


def test_monthly_trends_with_gap_filling(run, scored):
    groups = scored.assign(year_month=scored.trip_date.astype(str).str[:7]).groupby(
        ["year_month", "transport_mode"]
    )
    actual = (
        run("monthly_trends_filled")
        .set_index(["year_month", "transport_mode"])
        .sort_index()
    )
    observed = actual[~actual.is_filled]
    assert_close(
        observed[["mean_actual", "mean_predicted"]],
        groups[["actual_demand", "predicted_demand"]].mean(),
    )
    assert (
        list(observed.trips) == list(groups.size())
        and not actual[actual.is_filled].trips.any()
    )
    assert len(actual) == 3 * len(observed.index.unique("year_month"))


def test_fills_trend_gaps_from_seasonal_templates(spark):
    trends_df = spark.sql(
        "VALUES ('2021-05', 'Air', 2, 1d, 1d), ('2025-02', 'Bus', 3, 1d, 1d) "
        "AS trends(year_month, transport_mode, trips, mean_actual, mean_predicted)"
    )
    filled = (
        to_pandas(prediction_reports.fill_trend_gaps(trends_df))
        .query("is_filled")
        .sort_values(trends_df.columns[:2])
    )
    expected = [
        [46.592, 46.46016],
        [218.68, 213.6196],
        [105.27, 104.2173],
        [229.424, 222.54128],
    ]
    assert_close(filled[["mean_actual", "mean_predicted"]], expected)


@pytest.mark.parametrize("top_k_limit", [10_000, 0])
def test_search_pagination(run, scored, monkeypatch, top_k_limit):
    monkeypatch.setattr(prediction_reports, "_SHALLOW_MATCHES", top_k_limit)
    matches = scored[
        (scored.transport_mode == "Rail") & (scored.demand_category == "High")
    ]
    matches = matches[matches.route.str.lower().str.contains("r")]
    ordered = matches.sort_values(
        ["trip_date", "prediction_id"], ascending=[False, True]
    )
    page = run.__wrapped__(
        "prediction_search_page", route_text=" R ", page=2, page_size=5
    ).sort_values("match_no")
    assert list(page.prediction_id) == list(ordered.prediction_id[5:10]) and list(
        page.match_no
    ) == [6, 7, 8, 9, 10]
    assert set(page.total_matches) == {len(matches)}
    assert_close(page.load_factor, (page.predicted_demand / 200).clip(0.4, 0.98))


def test_out_of_range_and_invalid_pagination(run):
    assert run("prediction_search_page", page=150).empty
    for options in ({"page": 0}, {"page_size": 1001}):
        with pytest.raises(ValueError, match="page"):
            run("prediction_search_page", **options)


def test_prediction_export(run, scored):
    expected = scored[
        scored.trip_date.astype(str).str.contains("2024")
        | scored.route.str.contains("2024")
    ]
    actual = run("prediction_export").sort_values("prediction_id")
    demand = actual.predicted_demand
    assert list(actual.route) == list(expected.sort_values("prediction_id").route)
    assert list(actual.load_factor) == [
        f"{min(max(value / 2, 40), 98):.1f}%" for value in demand
    ]
    assert (actual.fleet_units == np.ceil(demand / 50).clip(1)).all()
    assert (
        actual.surge_multiplier
        == np.select([demand > 80, demand < 25], [1.35, 0.85], 1)
    ).all()


def test_linear_contributions_and_importance(run, stated, weights):
    test = (
        stated("training_matrix")
        .query("split == 'test'")
        .set_index(KEY_COLUMNS)
        .sort_index()[list(FEATURES)]
    )
    expected = (test - test.mean()) * weights[list(FEATURES)]
    actual = run("linear_contributions")
    assert_close(
        actual.pivot(index=KEY_COLUMNS, columns="feature", values="contribution")[
            list(FEATURES)
        ],
        expected,
    )
    assert_close(actual.base_value.unique(), [predict_linear(test, weights).mean()])

    ranked = run("feature_importance").sort_values("importance_rank")
    top_features = ranked[:15]
    assert_close(ranked.importance, expected.abs().mean()[ranked.feature])
    assert (
        ranked.importance.is_monotonic_decreasing
        and ranked[15:].category_share_pct.isna().all()
    )
    assert_close(
        top_features.share_pct,
        100 * top_features.importance / top_features.importance.sum(),
    )
    assert_close(
        top_features.category_share_pct,
        top_features.groupby("category").share_pct.transform("sum"),
    )


def test_sampled_waterfalls_sum_to_prediction(run, stated, weights):
    test = stated("training_matrix").query("split == 'test'")
    sample = run("explain_sample")
    assert sorted(sample.sample_no) == list(range(1, min(200, len(test)) + 1))
    assert abs(
        sample.passengers.mean() - test.passengers.mean()
    ) < 4 * test.passengers.std() / np.sqrt(len(sample))
    final_steps = (
        run("sample_waterfalls")
        .query("step_no == 11")
        .merge(sample[KEY_COLUMNS])
        .merge(test)
    )
    assert len(final_steps) == len(sample)
    assert_close(final_steps.running_output, predict_linear(final_steps, weights))


def test_request_scores(run, stated, weights):
    actual = run("request_scores").merge(stated("request_features"), validate="1:1")
    assert len(actual) == len(stated("request_intake"))
    assert_close(
        actual.raw_prediction,
        np.minimum(predict_linear(actual, weights), 1.1 * actual.capacity).clip(0),
    )
    assert_dispatch_matches(actual, stated)


def test_what_if_predictions(run, stated, weights):
    requests = (
        stated("request_intake")
        .merge(stated("route_history"), how="left")
        .set_index("request_id")
        .sort_index()
    )
    median = requests.route_median.fillna(stated("timeline").passengers.median())
    features = stated("request_features").set_index("request_id").sort_index()
    overrides = {
        name: requests[name].fillna(5 if name == "rolling_std_7" else median)
        for name in WINDOW_FEATURES
    }
    features = features.assign(**overrides, **dict.fromkeys(MEAN_FEATURES, median))

    actual = run("request_what_if").set_index("request_id").sort_index()
    assert_close(actual.raw_prediction, predict_linear(features, weights).clip(1))
    assert_close(
        actual[["historical_median", "sample_trips"]],
        np.transpose([median, requests.trips.fillna(0)]),
    )
    assert_close(
        actual.estimated_revenue, actual.predicted_demand * requests.fare_per_passenger
    )
    assert_dispatch_matches(actual.join(requests.vehicle_capacity), stated)


def test_what_if_answers_join_predictions_and_impacts(run, stated):
    answers, predictions = (
        run(job).set_index("request_id").sort_index()
        for job in ("what_if_answers", "request_what_if")
    )
    pd.testing.assert_frame_equal(answers[predictions.columns], predictions)
    assert set(answers.model_name) == {"ridge"} and not answers.isna().any(axis=None)
    impacts = stated("request_impacts").pivot(
        index="request_id", columns="factor", values="impact"
    )
    factors = ["trend", "fare", "baseline", "distance", "capacity", "weekend_holiday"]
    assert_close(answers[[f"{name}_impact" for name in factors]], impacts)
    history = (
        stated("request_intake")
        .merge(stated("route_history"), how="left")
        .set_index("request_id")
        .sort_index()
    )
    assert_close(
        answers.recent_mean, history.rolling_mean_7.fillna(answers.historical_median)
    )
    assert_close(answers.recent_std, history.rolling_std_7.fillna(5))


def test_rule_based_trip_forecast_matches_hand_computed_values(spark, tmp_path):
    trips = [
        {
            "row_id": day,
            "route": "A-B",
            "trip_date": f"2024-05-0{day}",
            "passengers": str(10 * day),
        }
        for day in (1, 2, 6)
    ]
    workspace = Workspace(spark, write_tables(tmp_path, bus_trips=trips))
    fields = {
        "route": " a-B ",
        "trip_date": "2025-06-14",
        "capacity": 80,
        "fare_per_passenger": 300,
        "distance_km": 50,
    }
    forecast = (
        forecast_trip(workspace, **fields).drop("request_id", "trip_date").first()
    )
    assert forecast[:11] == (
        "Bus",
        "A-B",
        50,
        "rule",
        66,
        66,
        "High",
        2,
        "Buses",
        82.5,
        19_800,
    )
    assert_close(forecast[11:], [20, 30, 700**0.5, 3, 8, 20, 3, -3, 8.5, 1])


def test_what_if_falls_back_to_rule_and_scoring_fails_without_saved_model(run, stated):
    rule_estimates = (
        stated("request_rule_estimates")
        .drop(columns="transport_mode")
        .set_index("request_id")
        .sort_index()
    )
    actual = run("request_what_if", model="best").set_index("request_id").sort_index()
    pd.testing.assert_frame_equal(actual[rule_estimates.columns], rule_estimates)
    for job in ("request_scores", "batch_predictions", "explain_model"):
        with pytest.raises(ModelNotFoundError, match="no model 'best'"):
            run(job, model="best")
