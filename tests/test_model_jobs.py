"""Test the registered model jobs with fewer rounds and trees, and saved models after their input data changes."""

from __future__ import annotations

import shutil
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, to_pandas, run_reference_sql, write_table
from tripmart.forecast import training
from tripmart.plans.catalogue import JOBS
from tripmart.plans.workspace import Workspace
from tripmart.sources.tables import SCHEMAS

ROUNDS = 20


@pytest.fixture(scope="module")
def workspace(spark, data_dir, tmp_path_factory) -> Workspace:
    return Workspace(spark, data_dir, str(tmp_path_factory.mktemp("output")))


def run(workspace: Workspace, name: str, **options):
    return to_pandas(
        JOBS[name](workspace.spark, workspace.data_dir, workspace.store.root, **options)
    )


def test_tuning_uses_ridge_baseline_and_supports_forest(workspace):
    trials = run(workspace, "tune_models", families="boost_c, forest")
    (best,) = trials[trials.is_best].itertuples()
    assert (
        trials.family.value_counts().to_dict() == {"boost_c": 5, "forest": 5}
        and best.family == "forest"
    )
    assert best.promoted == (best.cv_mae < workspace.registry.validation_error("ridge"))
    assert workspace.registry.best_name() == (
        "forest_tuned" if best.promoted else "ridge"
    )
    with pytest.raises(ValueError, match="unknown families"):
        run(workspace, "tune_models", families="hedge")


def test_forest_predicts_within_training_range(workspace):
    predictions = run(workspace, "forest_demand")
    train_target = to_pandas(workspace.matrix.split("train")).passengers
    assert len(predictions) == sum(workspace.matrix.sizes[1:])
    assert predictions.prediction.between(train_target.min(), train_target.max()).all()
    assert (
        (predictions.passengers - predictions.prediction) ** 2
    ).mean() < 0.5 * predictions.passengers.var()


def test_saved_model_keeps_encoding_and_outputs_refresh_on_new_data(
    spark, data_dir, tmp_path
):
    for table in SCHEMAS:
        shutil.copyfile(
            Path(data_dir, f"{table}.parquet"), tmp_path / f"{table}.parquet"
        )
    workspace_args = spark, str(tmp_path), str(tmp_path / "output")
    old_workspace = Workspace(*workspace_args)
    ridge = training.train_ridge(old_workspace.matrix)
    old_workspace.registry.save(
        ridge,
        training.evaluate_models([ridge], old_workspace.matrix.split("val", "test"))[
            "ridge"
        ],
    )
    old_workspace.registry.promote("ridge")
    before = run(old_workspace, "batch_predictions")

    # The new categories sort first and their trips have the latest date, so existing trips' history is unchanged.
    trips = pq.read_table(tmp_path / "bus_trips.parquet").to_pylist()
    trip_template = {
        "route": "!-!",
        "bus_type": "!",
        "depot": "!",
        "trip_date": "2026-01-01",
        "passengers": "0",
    }
    new_trips = [
        trip_template | {"row_id": -i, "capacity": str(9000 + i)} for i in range(1, 21)
    ]
    write_table(tmp_path / "bus_trips.parquet", "bus_trips", trips + new_trips)
    new_workspace = Workspace(*workspace_args)
    old_codes, new_codes = (
        matrix.codes.table.drop("trips")
        for matrix in (old_workspace.matrix, new_workspace.matrix)
    )
    assert old_codes.intersect(new_codes).isEmpty()
    expected = run_reference_sql("training_matrix", str(tmp_path))
    assert_same_rows(new_workspace.matrix.rows.select(expected.column_names), expected)

    non_imputed_df = new_workspace.matrix.rows.where("filled_cells = 0")
    after = to_pandas(
        new_workspace.predictions().join(
            non_imputed_df, ["transport_mode", "row_id"], "semi"
        )
    )
    merged = before.merge(after, on=["transport_mode", "row_id"])
    assert new_workspace.predictions().count() == len(before) + 20 and len(merged) > 500
    np.testing.assert_allclose(
        merged.raw_prediction_x, merged.raw_prediction_y, rtol=1e-9
    )
    (stale_model,) = run(new_workspace, "model_leaderboard").itertuples()
    assert stale_model.mae > 1.5 * stale_model.mae_when_saved
