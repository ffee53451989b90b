"""Guard the shared steps against inefficient query plans, even on small inputs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from tripmart.etl.bus import parse_bus
from tripmart.operators import numbering
from tripmart.plans import features
from tripmart.sources.scratch import stage
from tripmart.sources.tables import read_table


def test_deduplication_and_parsing_use_whole_stage_codegen(spark, data_dir):
    parsed_df = parse_bus(read_table(spark, data_dir, "bus_trips"))
    parsed_df.collect()
    final_plan = (
        parsed_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    plan_nodes = re.findall(r"(\*\(\d+\) )?(HashAggregate|Project)", final_plan)
    assert len(plan_nodes) >= 3 and all(
        codegen_marker for codegen_marker, _ in plan_nodes
    )


@pytest.mark.parametrize("job", [features.demand_thresholds, features.expanding_folds])
def test_job_avoids_global_sort_of_all_trips(spark, data_dir, monkeypatch, job):
    sorted_row_counts = []

    def spy_stage(df: DataFrame) -> DataFrame:
        sorted_row_counts.append((staged_df := stage(df)).count())
        return staged_df

    monkeypatch.setattr(numbering, "stage", spy_stage)
    job(spark, data_dir).collect()
    assert max(sorted_row_counts) < read_table(spark, data_dir, "bus_trips").count() / 5
