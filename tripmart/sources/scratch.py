"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A staged table outlives any executor, cuts the lineage of what follows, and is Parquet, so every
later pass reads only the columns it needs and the optimiser knows its true size.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tripmart.sources.filesystem import OwnedDirectory

SCRATCH_DIR_ENV_VAR = "TRIPMART_SCRATCH_DIR"
# Write options for tables with many small rows: Parquet v2 delta-encodes increasing ids.
DELTA_ENCODING_OPTIONS = {"parquet.writer.version": "v2"}

_scoped_directories: ContextVar[list[OwnedDirectory] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    The setting is optional only in local mode, which falls back to the ``TRIPMART_SCRATCH_DIR``
    environment variable and then to the warehouse directory.
    """
    sc = spark.sparkContext
    directory = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not directory and not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return (
        directory
        or os.environ.get(SCRATCH_DIR_ENV_VAR)
        or spark.conf.get("spark.sql.warehouse.dir")
    ).rstrip("/")


def create_scratch_dir(spark: SparkSession, label: str) -> OwnedDirectory:
    """Create a directory that is deleted when the enclosing ``scratch_scope`` exits, or else on application exit."""
    directory = OwnedDirectory(
        spark, f"{get_checkpoint_dir(spark)}/tripmart-{label}-{uuid.uuid4().hex}"
    )
    directory.remove_on_exit()
    if (created_dirs := _scoped_directories.get()) is not None:
        created_dirs.append(directory)
    return directory


def stage(
    df: DataFrame,
    directory: OwnedDirectory | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Materialise ``df`` as Parquet and return a DataFrame that reads the written files."""
    spark = df.sparkSession
    path = f"{(directory or create_scratch_dir(spark, 'stage')).path}/rows"
    df.write.option("compression", "zstd").options(**(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in the block on exit, so long-running jobs don't accumulate them."""
    created_dirs: list[OwnedDirectory] = []
    token = _scoped_directories.set(created_dirs)
    try:
        yield
    finally:
        _scoped_directories.reset(token)
        for directory in created_dirs:
            directory.remove()
