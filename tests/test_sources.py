"""Tests for table storage, scratch space, schema validation and CSV I/O. Malformed CSV lines are synthetic."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from tests.support import assert_same_rows, to_pandas, create_df
from tripmart.session import run_concurrently
from tripmart.sources.scratch import scratch_scope, get_checkpoint_dir, stage
from tripmart.sources.store import ArtifactNotFoundError
from tripmart.sources.tables import SchemaError, conform_to_schema


def ids(df) -> list[int]:
    return sorted(to_pandas(df).id)


def test_interrupted_write_preserves_previous_table(spark, store):
    with pytest.raises(ArtifactNotFoundError):
        store.read("numbers")
    store.replace("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        store.replace(
            "numbers",
            spark.range(0, 9, 1, 3).where(
                "id < 8 OR raise_error('interrupted') IS NULL"
            ),
        )
    assert ids(store.read("numbers")) == [0, 1, 2]

    store.replace("numbers", store.read("numbers").selectExpr("id + 10 AS id"))
    assert ids(store.read("numbers")) == [10, 11, 12]
    assert len(store.superseded("numbers")) == 2 and all(
        map(Path.exists, map(Path, store.superseded("numbers")))
    )


def test_replayed_append_overwrites_same_version(spark, store):
    for version, start_id in [(0, 0), (1, 10), (1, 20)]:
        store.append("numbers", spark.range(start_id, start_id + 2), version=version)
    assert ids(store.read("numbers")) == [0, 1, 20, 21]
    assert ids(store.read("numbers", before=1)) == [0, 1]


def test_compaction_preserves_rows_and_allows_replay(spark, store):
    for version in range(4):
        store.append("numbers", spark.range(version, version + 1), version=version)
    store.compact("numbers")
    store.append("numbers", spark.range(30, 31), version=3)
    assert (
        ids(store.read("numbers")) == [0, 1, 2, 30]
        and len(store.folders("numbers")) == 2
    )


def test_empty_partitioned_table_preserves_schema(spark, store):
    df = spark.range(0).selectExpr("string(id) AS part", "id")
    store.replace("nothing", df, partition_by=["part"])
    assert store.read("nothing").dtypes == df.dtypes


def test_csv_round_trip_preserves_special_characters(spark, store):
    names = [
        "a,b",
        'say "hi"',
        '"',
        "Évry → 𐐀",
        " padded ",
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf\r",
        "#1",
        "",
        None,
    ]
    df = create_df(spark, name=names, id=range(len(names)))
    assert_same_rows(store.replace("export", df, file_format="csv"), df)


def test_scratch_scope_deletes_only_files_staged_in_scope(spark):
    def get_input_path(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_path = get_input_path(stage(spark.range(1)))
    with scratch_scope():
        scoped_paths = run_concurrently(
            spark, *[lambda: get_input_path(stage(spark.range(1)))] * 2
        )
    assert unscoped_path.exists() and not any(map(Path.exists, scoped_paths))
    assert unscoped_path.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_schema_errors_report_invalid_column(spark):
    df = spark.range(1).selectExpr("int(id) AS key", "'x' AS name", "1 AS surplus")
    assert conform_to_schema(df, "name string, key bigint", "things").dtypes == [
        ("name", "string"),
        ("key", "bigint"),
    ]
    with pytest.raises(SchemaError, match="things lacks required columns: colour"):
        conform_to_schema(df, "key bigint, colour string", "things")
    with pytest.raises(SchemaError, match="things.name is string"):
        conform_to_schema(df, "name bigint", "things")
