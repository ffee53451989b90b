"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tripmart.operators.skew import MIN_HOT_ROWS_SETTING
from tripmart.plans.sql import statement
from tripmart.sources.tables import SCHEMAS

# Force large-table code paths on small inputs: no broadcast joins, multiple shuffle partitions, low hot-key threshold.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    MIN_HOT_ROWS_SETTING: "4",
}


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows of a raw table to a single Parquet file, filling missing columns with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    for table_name, rows in tables.items():
        write_table(folder / f"{table_name}.parquet", table_name, rows)
    return str(folder)


def run_reference_sql(job_name: str, data_dir: str) -> pa.Table:
    """Run a job's reference SQL in DuckDB against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            if (path := Path(data_dir, f"{table_name}.parquet")).exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return connection.sql(statement(job_name)).to_arrow_table()


def create_df(spark: SparkSession, **columns) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def to_pandas(data: DataFrame | pa.Table) -> pd.DataFrame:
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats within ``tolerance``."""
    tables = [
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in table.schema] for table in tables
    )
    assert actual_schema == expected_schema
    float_cols = [
        name for name, data_type in expected_schema if pa.types.is_floating(data_type)
    ]
    sort_cols = [
        name for name, _ in expected_schema if name not in float_cols
    ] + float_cols
    left, right = (
        table.sort_by([(name, "ascending") for name in sort_cols]).to_pandas(
            integer_object_nulls=True
        )
        for table in tables
    )
    pd.testing.assert_frame_equal(
        left.drop(columns=float_cols), right.drop(columns=float_cols), check_exact=True
    )
    pd.testing.assert_frame_equal(
        left[float_cols], right[float_cols], rtol=tolerance, atol=tolerance
    )


def get_shuffle_columns(df: DataFrame) -> list[list[str]]:
    """Return the column names of each shuffle exchange in the physical plan of ``df``."""
    shuffle_columns = []
    stack = [df._jdf.queryExecution().executedPlan().initialPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            shuffle_columns.append(list(node.schema().fieldNames()))
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return shuffle_columns


def assert_close(actual, expected) -> None:
    np.testing.assert_allclose(
        np.asarray(actual, dtype=float),
        np.asarray(expected, dtype=float),
        rtol=1e-6,
        atol=1e-6,
    )
