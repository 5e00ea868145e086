"""Tables stored as a sequence of numbered folders, one per commit.

Each folder is written and verified in a hidden staging location, then renamed to the next available version number.
Readers therefore never see partial commits, failed writes need no clean-up, and published folders are immutable.
"""

import logging
import time
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StructField, StructType

from tierflow.errors import (
    CommitConflictError,
    ConfigurationError,
    SchemaMismatchError,
    UnknownVersionError,
)
from tierflow.sources.folders import Folder
from tierflow.sources.layouts import MANIFEST_FILE, DEFAULT_LAYOUT, Manifest, Layout

log = logging.getLogger(__name__)

# Folders are named like partitions of this column. The double underscore avoids collisions with snake-case names.
FOLDER_NUMBER_COLUMN = "folder__no"

# A session sets this to declare that no other job writes to its tables concurrently.
SINGLE_WRITER_SETTING = "spark.tierflow.singleWriter"

_STAGING_DIR = "_drafts"
# Object stores that implement a folder rename as a file-by-file copy.
_NON_ATOMIC_RENAME_SCHEMES = ("cos", "gs", "oss", "s3", "s3a", "s3n", "wasb", "wasbs")


@dataclass(frozen=True, kw_only=True)
class Commit(Manifest):
    """The manifest of a numbered folder."""

    operation: str
    number: int = 0
    committed_micros: int = 0
    draft: str = ""

    @property
    def committed_at(self) -> datetime:
        """The commit timestamp, which strictly increases with the version number."""
        return datetime.fromtimestamp(0, UTC) + timedelta(
            microseconds=self.committed_micros
        )


class CommitLog[Kind: Commit]:
    """A log of folders numbered consecutively from 0, each with a manifest of the Commit type `kind`."""

    def __init__(self, spark: SparkSession, path: str, kind: type[Kind]):
        self._spark = spark
        self._root = Folder(spark, path)
        self._kind = kind

    def __contains__(self, number: int) -> bool:
        return self._root.exists(f"{FOLDER_NUMBER_COLUMN}={number}/{MANIFEST_FILE}")

    def __len__(self) -> int:
        """Find the first unused version number by exponential search.

        Streaming adds one folder per batch, so there are too many to list on every call.
        """
        limit = 1
        while limit - 1 in self:
            limit *= 2
        return bisect_left(
            range(limit - 1), True, lo=limit // 2, key=lambda number: number not in self
        )

    def __getitem__(self, number: int) -> Kind:
        if number not in self:
            raise UnknownVersionError(
                f"{self._root.path} has no version {number if number >= 0 else 'yet'}"
            )
        return self._kind.load(self._root / f"{FOLDER_NUMBER_COLUMN}={number}")

    def latest(self) -> Kind | None:
        """Return the latest commit, or None if the log is empty."""
        return self[count - 1] if (count := len(self)) else None

    def scan(
        self, manifest: Manifest, numbers: Iterable[int], *extra_fields: StructField
    ) -> DataFrame:
        """Read the rows of the given folders, including FOLDER_NUMBER_COLUMN."""
        paths = [
            f"{self._root.path}/{FOLDER_NUMBER_COLUMN}={number}" for number in numbers
        ]
        return manifest.scan(
            self._spark,
            paths,
            *extra_fields,
            StructField(FOLDER_NUMBER_COLUMN, IntegerType()),
            basePath=self._root.path,
        )

    def descriptions(self, schema_ddl: str) -> DataFrame:
        """Return one row per commit, with the manifest fields named in `schema_ddl`."""
        schema = StructType.fromDDL(schema_ddl)
        commits = (self[number] for number in range(len(self)))
        rows = [
            {name: getattr(commit, name) for name in schema.names} for commit in commits
        ]
        return self._spark.createDataFrame(
            pa.Table.from_pylist(rows, to_arrow_schema(schema))
        )

    def draft(
        self,
        commit: Kind,
        df: DataFrame,
        arrange_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Kind:
        """Write and verify `df` in a staging folder that is hidden from readers."""
        draft_id = uuid.uuid4().hex
        return replace(commit, draft=draft_id).write(
            df, f"{self._root.path}/{_STAGING_DIR}/{draft_id}", arrange_fn
        )

    def read_draft(self, commit: Kind) -> DataFrame:
        """Read the rows of a staged commit."""
        return commit.read(
            self._spark, f"{self._root.path}/{_STAGING_DIR}/{commit.draft}"
        )

    def publish(
        self, commit: Kind, rebase: Callable[[Kind | None], Kind] | None = None
    ) -> Kind:
        """Publish a staged commit as the next version, or an empty folder if no data was staged.

        `rebase` takes the previous commit and returns the manifest to publish, or raises if the commits conflict.
        It is called again if a concurrent writer claims the version number first.
        """
        draft_id = commit.draft or uuid.uuid4().hex
        source = f"{_STAGING_DIR}/_{draft_id}"
        if commit.draft:
            self._root.move(f"{_STAGING_DIR}/{draft_id}", source)
        while True:
            previous = self.latest()
            number, min_micros = (
                (previous.number + 1, previous.committed_micros + 1)
                if previous
                else (0, 0)
            )
            now = max(time.time_ns() // 1000, min_micros)
            new_commit = replace(
                rebase(previous) if rebase else commit,
                number=number,
                committed_micros=now,
                draft=draft_id,
            )
            self._move_into_place(source, new_commit)
            if self[number].draft == draft_id:
                log.info(
                    "%s: %s of %d rows is number %d",
                    self._root.path,
                    commit.operation,
                    commit.row_count,
                    number,
                )
                return new_commit
            # If the target exists, some file systems move the staged folder inside it, where it remains hidden.
            if not self._root.exists(source):
                source = f"{FOLDER_NUMBER_COLUMN}={number}/_{draft_id}"

    def start(self, commit: Kind) -> None:
        """Publish an empty version 0 unless one already exists."""

        def require_empty_log(previous: Kind | None) -> Kind:
            if previous:
                raise CommitConflictError(f"{self._root.path} exists already")
            return commit

        if 0 not in self:
            with suppress(CommitConflictError):
                self.publish(commit, require_empty_log)

    def _move_into_place(self, source: str, commit: Kind) -> None:
        """Move a staged folder to its version path and save its manifest.

        Without atomic renames, concurrent writers cannot be distinguished and the manifest must be written last.
        """
        target = f"{FOLDER_NUMBER_COLUMN}={commit.number}"
        if self._root.uri().partition(":")[0] not in _NON_ATOMIC_RENAME_SCHEMES:
            commit.save(self._root / source)
            self._root.rename(source, target)
            return
        if self._spark.conf.get(SINGLE_WRITER_SETTING, "false") != "true":
            raise ConfigurationError(
                f"{self._root.path} cannot be renamed atomically; see {SINGLE_WRITER_SETTING}"
            )
        (self._root / source).create()
        if self._root.exists(target):
            self._root.move(target, f"{source}-unfinished")
        self._root.move(source, target)
        commit.save(self._root / target)


class AppendOnlyTable:
    """A table with one folder per batch. Any reader of its file format sees exactly the appended rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self.folders = CommitLog(spark, self.path, Commit)
        self._root = Folder(spark, self.path)

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return 0 in self.folders

    def create_if_absent(
        self, schema: StructType, layout: Layout = DEFAULT_LAYOUT
    ) -> None:
        """Create the table with the given initial schema and layout if it does not exist."""
        if not self.exists() and self._root.find("[^_.]*"):
            raise ConfigurationError(
                f"{self.path} holds something other than an append-only table"
            )
        self.folders.start(Commit(operation="create", schema=schema, layout=layout))

    def append(
        self,
        df: DataFrame,
        notes: Mapping[str, Any] | None = None,
        operation: str = "append",
    ) -> Commit:
        """Append a batch and merge `notes` into the table's notes.

        New columns read as null in earlier rows, and columns missing from `df` read as null in the appended rows.
        """

        def rebase(previous: Commit) -> Commit:
            existing_types = {
                column.name: column.dataType.simpleString()
                for column in previous.schema
            }
            if mismatched_columns := [
                name
                for name, dtype in df.dtypes
                if existing_types.get(name, dtype) != dtype
            ]:
                raise SchemaMismatchError(
                    f"{self.path} has other types for the columns {mismatched_columns}"
                )
            schema = StructType(
                [
                    *previous.schema,
                    *(
                        column
                        for column in df.schema
                        if column.name not in existing_types
                    ),
                ]
            )
            return replace(
                staged_commit, schema=schema, notes={**previous.notes, **(notes or {})}
            )

        staged_commit = self.folders.draft(
            Commit(
                operation=operation, schema=df.schema, layout=self.folders[0].layout
            ),
            df,
        )
        return self.folders.publish(staged_commit, rebase)

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later appends do not affect the returned DataFrame."""
        count = len(self.folders)
        latest = self.folders[count - 1]
        return self.folders.scan(latest, range(count)).select(*latest.schema.names)
