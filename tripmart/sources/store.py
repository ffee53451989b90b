"""Versioned storage for named tables and JSON documents under one output directory.

Each write goes to its own directory, ``<name>/<version>-<attempt>-<kind>``, and is committed only once
its manifest exists. A table consists of its latest ``full`` commit plus the ``added`` commits after it;
a ``since`` commit is a compacted range of those. As a result, an interrupted write leaves the previous
version intact and a job can overwrite a table that it is reading. Nothing is ever deleted;
``superseded`` lists the directories that a retention job may remove.

The store assumes a single writer per table at a time.
"""

from __future__ import annotations

import dataclasses
import json
import math
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmart.sources import filesystem

BATCHES_PER_MERGE = 8

_MANIFEST_FILE = "_manifest.json"
_COMMIT_DIR_PATTERN = re.compile(
    r"(?P<version>\d{10})-\d{3}-(?P<kind>full|added|since(?P<since>\d+))(?:-(?P<group>\w+))?"
)

# Standard CSV: a header, quotes doubled inside quoted fields, and no trimming.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {"parquet": {"compression": "zstd"}, "csv": _CSV_OPTIONS}
# A non-default nullValue keeps a quoted empty string distinct from an empty (null) field.
_READ_OPTIONS = {
    "parquet": {},
    "csv": _CSV_OPTIONS | {"multiLine": "true", "nullValue": "\0"},
}


class ArtifactNotFoundError(LookupError):
    """Raised when a required table or document has not been written by an upstream job."""


class _Commit(NamedTuple):
    """A directory holding versions ``since`` to ``version``. Visible to readers once the ``marker`` file exists."""

    version: int
    since: int
    folder: str
    marker: str


@dataclasses.dataclass
class TableStore:
    """A versioned table store. ``inputs`` holds the upstream versions recorded as lineage with each write."""

    spark: SparkSession
    root: str
    inputs: Mapping[str, str] = dataclasses.field(default_factory=dict)
    group: str | None = None

    def __post_init__(self) -> None:
        self.root = self.root.rstrip("/")

    def child(self, name: str) -> TableStore:
        return TableStore(self.spark, f"{self.root}/{name}", self.inputs)

    def made_from(self, inputs: Mapping[str, str]) -> TableStore:
        return dataclasses.replace(self, inputs=inputs)

    @contextmanager
    def together(self) -> Iterator[TableStore]:
        """Yield a transactional view whose writes commit atomically on exit, or not at all if the block raises."""
        group_id = uuid.uuid4().hex
        yield dataclasses.replace(self, group=group_id)
        filesystem.write_text_atomic(self.spark, self._group_marker(group_id), "")

    def names(self) -> list[str]:
        return [
            name
            for name in filesystem.list_directory(self.spark, self.root)
            if self.exists(name)
        ]

    def exists(self, name: str, before: int | None = None) -> bool:
        return any(self._live_writes(name, before))

    def recorded_inputs(self, name: str) -> dict[str, str]:
        return self._manifest(name).get("inputs", {}) if self.exists(name) else {}

    def is_current(self, name: str) -> bool:
        """Return whether a table exists and was built from this view's input versions."""
        return (
            self.exists(name)
            and self.inputs.items() <= self.recorded_inputs(name).items()
        )

    def folders(self, name: str, before: int | None = None) -> list[str]:
        """Return a table's active commit directories, newest first, optionally as it was ``before`` a version."""
        return [commit.folder for commit in self._live_writes(name, before)]

    def newest_folder(self, name: str, before: int | None = None) -> str:
        for commit in self._live_writes(name, before):
            return commit.folder
        raise ArtifactNotFoundError(
            f"'{name}' is not stored in {self.root}; run the job that writes it first"
        )

    def version(self, name: str) -> str:
        """Return an identifier that changes with every write, or an empty string if the table doesn't exist."""
        return self.newest_folder(name).rpartition("/")[2] if self.exists(name) else ""

    def superseded(self, name: str) -> list[str]:
        """Return the directories of replaced or aborted writes, which are not visible to new readers."""
        active_dirs = self.folders(name)
        older_dirs = [
            commit.folder
            for commit in self._writes(name)
            if active_dirs and commit.folder < active_dirs[0]
        ]
        return [
            commit_dir for commit_dir in older_dirs if commit_dir not in active_dirs
        ]

    def read(self, name: str, before: int | None = None) -> DataFrame:
        manifest = self._manifest(name, before)
        return self._scan(
            self.folders(name, before),
            StructType.fromJson(manifest["schema"]),
            manifest["format"],
        )

    def create_if_missing(self, name: str, schema: StructType) -> None:
        if not self.exists(name):
            self._complete(
                self._new_folder(name, "full", None),
                format="parquet",
                schema=schema.jsonValue(),
            )

    def replace(
        self,
        name: str,
        rows: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        version: int | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return a DataFrame that reads the written files."""
        return self._write(
            self._new_folder(name, "full", version), rows, file_format, partition_by
        )

    def append(
        self, name: str, rows: DataFrame, *, version: int | None = None
    ) -> DataFrame:
        """Append ``rows`` to an unpartitioned table and return a DataFrame that reads the written files.

        Rewriting a ``version`` supersedes its earlier attempt, so replaying a batch is idempotent.
        """
        return self._write(
            self._new_folder(name, "added", version), rows, "parquet", ()
        )

    def append_batch(
        self,
        name: str,
        rows: DataFrame,
        batch_id: int,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Append a micro-batch, first compacting each full range of 8, 64, 512, ... earlier batches with ``merge_fn``.

        Both the number of active directories and the write amplification grow logarithmically with the batch count.
        """
        span = 1
        while batch_id and batch_id % (span * BATCHES_PER_MERGE) == 0:
            span *= BATCHES_PER_MERGE
        commits = [
            commit
            for commit in self._live_writes(name, batch_id)
            if commit.version >= batch_id - span
        ]
        if len(commits) > 1:
            merged_df = merge_fn(
                self._scan(
                    [commit.folder for commit in commits], rows.schema, "parquet"
                )
            )
            self._write(
                self._new_folder(name, f"since{commits[-1].since}", commits[0].version),
                merged_df,
                "parquet",
                (),
            )
        return self.append(name, rows, version=batch_id)

    def compact(self, name: str) -> None:
        """Compact an appended table's commits into one, excluding the latest because a stream may still replay it."""
        versions = [commit.version for commit in self._live_writes(name)]
        if len(versions) > 2:
            self.replace(name, self.read(name, before=versions[0]), version=versions[1])

    def read_document(self, name: str) -> dict[str, Any]:
        return json.loads(
            filesystem.read_text(
                self.spark, f"{self.newest_folder(name)}/document.json"
            )
        )

    def write_document(self, name: str, document: dict[str, Any]) -> None:
        commit_dir = self._new_folder(name, "full", None)
        filesystem.write_text_atomic(
            self.spark, f"{commit_dir}/document.json", json.dumps(document, indent=2)
        )
        self._complete(commit_dir, format="json")

    def _group_marker(self, group_id: str) -> str:
        return f"{self.root}/_groups/{group_id}"

    def _writes(self, name: str) -> list[_Commit]:
        table_dir, commits = f"{self.root}/{name}", []
        for match in filter(
            None,
            map(
                _COMMIT_DIR_PATTERN.fullmatch,
                filesystem.list_directory(self.spark, table_dir),
            ),
        ):
            start_version = (
                match["version"] if match["kind"] == "added" else match["since"] or 0
            )
            marker = (
                self._group_marker(match["group"])
                if match["group"]
                else f"{table_dir}/{match[0]}/{_MANIFEST_FILE}"
            )
            commits.append(
                _Commit(
                    int(match["version"]),
                    int(start_version),
                    f"{table_dir}/{match[0]}",
                    marker,
                )
            )
        return commits

    def _live_writes(self, name: str, before: int | None = None) -> Iterator[_Commit]:
        upper_bound = math.inf if before is None else before
        for commit in reversed(self._writes(name)):
            if commit.version < upper_bound and filesystem.exists(
                self.spark, commit.marker
            ):
                upper_bound = commit.since
                yield commit

    def _manifest(self, name: str, before: int | None = None) -> dict[str, Any]:
        return json.loads(
            filesystem.read_text(
                self.spark, f"{self.newest_folder(name, before)}/{_MANIFEST_FILE}"
            )
        )

    def _new_folder(self, name: str, kind: str, version: int | None) -> str:
        existing_versions = [commit.version for commit in self._writes(name)]
        if version is None:
            version = max(existing_versions, default=-1) + 1
        suffix = f"-{self.group}" if self.group else ""
        return f"{self.root}/{name}/{version:010d}-{existing_versions.count(version):03d}-{kind}{suffix}"

    def _complete(self, path: str, **manifest: Any) -> None:
        filesystem.write_text_atomic(
            self.spark,
            f"{path}/{_MANIFEST_FILE}",
            json.dumps(manifest | {"inputs": self.inputs}),
        )

    def _write(
        self, path: str, rows: DataFrame, file_format: str, partition_by: Sequence[str]
    ) -> DataFrame:
        rows.write.format(file_format).options(
            **_WRITE_OPTIONS[file_format]
        ).partitionBy(*partition_by).save(path)
        self._complete(path, format=file_format, schema=rows.schema.jsonValue())
        return self._scan([path], rows.schema, file_format)

    def _scan(
        self, paths: list[str], schema: StructType, file_format: str
    ) -> DataFrame:
        reader = (
            self.spark.read.format(file_format)
            .options(**_READ_OPTIONS[file_format])
            .schema(schema)
        )
        df = reader.load(paths)
        return df if df.columns == schema.names else df.select(*schema.names)
