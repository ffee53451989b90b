"""End-to-end tests for the CLI and a full pipeline run with all models at their production settings."""

from __future__ import annotations

import json

import numpy as np
import pytest
from tests.support import to_pandas, write_table
from tripmart.cli import main
from tripmart.features.columns import FEATURES
from tripmart.forecast.metrics import predict_with_models
from tripmart.plans.catalogue import JOBS
from tripmart.plans.workspace import Workspace

KEY_COLUMNS = ["transport_mode", "row_id"]


@pytest.fixture(scope="module")
def output(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("output"))


def run(workspace: Workspace, name: str, **options):
    return to_pandas(
        JOBS[name](workspace.spark, workspace.data_dir, workspace.store.root, **options)
    )


@pytest.mark.parametrize(
    "arguments",
    [["run", "--steps", "etl,fly"], ["job", "bus_kpis", "year=1"], ["job", "nothing"]],
)
def test_cli_rejects_invalid_arguments_before_writing_output(
    data_dir, tmp_path, arguments
):
    with pytest.raises(SystemExit) as exc_info:
        main([*arguments, "--data", data_dir, "--output", str(tmp_path)])
    assert exc_info.value.code and not list(tmp_path.iterdir())
