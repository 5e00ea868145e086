"""Versioned merge-on-read tables, stored as full snapshots and delta commits that contain only changed rows.

Delta commits never rewrite existing data, so their cost scales with the number of changed rows. Readers merge the
last snapshot with subsequent deltas and keep the latest row per key. This module never deletes files.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Any, Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, ifnull, isnull, lit, zeroifnull
from pyspark.sql.types import BooleanType, StructField, StructType

from tierflow.errors import CommitConflictError, ConfigurationError, UnknownVersionError
from tierflow.operators.dedup import (
    KeyCounts,
    first_per_key,
    split_unique_and_deduplicated,
)
from tierflow.operators.joins import (
    broadcast_if_small,
    join_on_keys,
    build_key_filter,
    key_filter_false_positive_rate,
)
from tierflow.session import session_settings
from tierflow.sources.layouts import DEFAULT_LAYOUT, Layout, to_partition_label
from tierflow.sources.numbered import FOLDER_NUMBER_COLUMN, Commit, CommitLog
from tierflow.sources.workspace import MaterializedTable, measure, estimate_row_bytes

# Hidden so that reading the table path directly fails instead of returning the union of all versions.
VERSIONS_FOLDER = "_versions"

# Flags a row as the tombstone for a deleted key.
TOMBSTONE_COLUMN = "_removed"

# Operation name for a snapshot that contains the same rows as the previous version.
COMPACTION = "compact"

# Without a shuffle, each read task also sorts and writes its split.
# Limit splits to one row group or a few small files instead of the default 128 MB.
_SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.files.openCostInBytes": "512k",
}


@dataclass(frozen=True, kw_only=True)
class Version(Commit):
    """A table version, made up of a snapshot and `depth` delta commits. `row_count` covers only this commit.

    For each `key`, the row with the highest `order` is current, with ties going to the earliest commit. A snapshot is
    read without deduplication; `is_unique` indicates that it has no duplicate keys. `replacements` lists the commits
    that supersede all earlier rows for their keys. `changed_rows` and `changed_key_bytes` are cumulative totals since
    the snapshot.
    """

    key: Sequence[str] = ()
    order: Sequence[str] = ()
    is_unique: bool = False
    snapshot_rows: int = 0
    depth: int = 0
    replacements: Sequence[int] = ()
    changed_rows: int = 0
    changed_key_bytes: int = 0

    @property
    def snapshot(self) -> int:
        """The version number of the base snapshot."""
        return self.number - self.depth

    def as_snapshot(self, is_unique: bool) -> Self:
        """Return a copy of this manifest that describes a full snapshot."""
        reset_fields = {
            "depth": 0,
            "replacements": (),
            "changed_rows": 0,
            "changed_key_bytes": 0,
        }
        return replace(
            self, is_unique=is_unique, snapshot_rows=self.row_count, **reset_fields
        )

    def has_form_of(self, other: Self) -> bool:
        """Return whether deltas written for `other` are compatible with this version."""
        return all(
            getattr(self, name) == getattr(other, name)
            for name in ("schema", "layout", "key", "order")
        )


class VersionedTable:
    """A file-based versioned table that supports concurrent readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.folders = CommitLog(spark, f"{self.path}/{VERSIONS_FOLDER}", Version)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return 0 in self.folders

    def version(self, number: int | None = None) -> Version:
        """Return the version with the given number, defaulting to the latest."""
        return self.folders[len(self.folders) - 1 if number is None else number]

    def version_at(self, timestamp: datetime) -> Version:
        """Return the version that was current as of a timezone-aware timestamp."""
        commit_count = bisect_right(
            self.folders, timestamp, key=lambda version: version.committed_at
        )
        if not commit_count:
            raise UnknownVersionError(
                f"{self.path} had no version at {timestamp.isoformat()}"
            )
        return self.version(commit_count - 1)

    def read(self, number: int | None = None) -> DataFrame:
        """Read a version, defaulting to the latest. Later commits do not affect the returned DataFrame."""
        return self.scan(self.version(number))

    def scan(self, version: Version, spare_sole_rows: bool = True) -> DataFrame:
        """Read the rows of a version.

        For a version with many changes, `spare_sole_rows` scans keys eagerly so rows with unique keys skip the shuffle.
        """
        return self._current_rows(version, spare_sole_rows).select(
            *version.schema.names
        )

    def read_partition(self, value: str) -> DataFrame:
        """Read the current rows whose first partition column equals `value`. Snapshot reads prune other partitions."""
        version = self.version()
        label, column = next(iter(version.layout.labels.items()))
        predicate = (col(column) == value) & (
            ifnull(label, lit("")) == to_partition_label(lit(value))
        )
        return (
            self._current_rows(version).filter(predicate).select(*version.schema.names)
        )

    def stored_rows(
        self, version: Version, numbers: Iterable[int] | None = None
    ) -> DataFrame:
        """Read the raw rows from all of a version's commits, or only from those in `numbers`.

        The result includes superseded rows, along with FOLDER_NUMBER_COLUMN and TOMBSTONE_COLUMN.
        """
        numbers = (
            range(version.snapshot, version.number + 1) if numbers is None else numbers
        )
        return self.folders.scan(
            version, numbers, StructField(TOMBSTONE_COLUMN, BooleanType())
        )

    def changes(
        self,
        old: Version,
        new: Version,
        columns: Sequence[str] = (),
        by: Sequence[str] = (),
    ) -> tuple[DataFrame, DataFrame]:
        """Return `columns` from the old and new versions, excluding rows known to be unchanged.

        If only delta commits separate the versions, a single scan fetches the rows that match a changed row on the
        key, or on the key columns in `by`. Otherwise both versions are returned in full.
        """
        columns = columns or new.schema.names
        if (
            old.number + 1 == new.snapshot
            and (snapshot := self.version(new.snapshot)).operation == COMPACTION
        ):
            old = snapshot
        if not (
            new.snapshot <= old.number <= new.number and (old.depth or old.is_unique)
        ):
            return self.scan(old).select(*columns), self.scan(new).select(*columns)

        projection = dict.fromkeys(
            [*columns, *new.key, *new.order, FOLDER_NUMBER_COLUMN, TOMBSTONE_COLUMN]
        )
        changed_keys_df = broadcast_if_small(
            self._keys_in(new, range(old.number + 1, new.number + 1), by or new.key)
        )
        affected = measure(
            join_on_keys(
                self.stored_rows(new).select(*projection),
                changed_keys_df,
                by or new.key,
                "left_semi",
            )
        )
        old_df = self._resolve(
            affected.rows.filter(col(FOLDER_NUMBER_COLUMN) <= old.number),
            old,
            affected.row_count,
        )
        return old_df.select(*columns), self._resolve(
            affected.rows, new, affected.row_count
        ).select(*columns)

    def create_if_absent(
        self,
        schema: StructType,
        layout: Layout,
        key: Sequence[str],
        order: Sequence[str],
    ) -> None:
        """Commit an empty version 0 if no writer has done so yet."""
        initial = Version(
            operation="create",
            schema=schema,
            layout=layout,
            key=key,
            order=order,
            is_unique=True,
        )
        self.folders.start(initial)

    def overwrite(
        self,
        df: DataFrame,
        layout: Layout = DEFAULT_LAYOUT,
        key: Sequence[str] = (),
        order: Sequence[str] = (),
        is_unique: bool = False,
        notes: Mapping[str, Any] | None = None,
        is_arranged: bool = False,
    ) -> Version:
        """Overwrite the table with `df`. Uniqueness of `key` is determined from the data unless `is_unique` is set.

        Set `is_arranged` to skip the shuffle when `df` is read from files that already have this layout.
        """
        version = Version(
            operation="overwrite", schema=df.schema, layout=layout, key=key, order=order
        )
        staged = (
            self._draft_arranged(version, df)
            if is_arranged
            else self.folders.draft(version, df)
        )
        if key and not is_unique:
            staged_keys_df = self.folders.read_draft(staged).select(*key)
            is_unique = (
                first_per_key(staged_keys_df, key, [col(key[0])]).count()
                == staged.row_count
            )
        return self.folders.publish(
            replace(staged.as_snapshot(is_unique), notes=notes or {})
        )

    def restore(self, number: int) -> Version:
        """Restore an earlier version by committing its rows as a new snapshot."""
        return self.folders.publish(
            self.draft_snapshot(self.version(number), f"restore {number}")
        )

    def draft_snapshot(
        self,
        version: Version,
        operation: str,
        distribute: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Version:
        """Stage a version's rows as a snapshot for the caller to publish.

        A version with no deltas keeps its existing data distribution unless `distribute` is provided.
        """
        # Skipping the shuffle for unique keys would change the row order in the new files, and therefore their sizes.
        manifest = replace(version, operation=operation)
        df = self.scan(version, spare_sole_rows=False)
        skip_shuffle = not (distribute or version.depth)
        staged = (
            self._draft_arranged(manifest, df)
            if skip_shuffle
            else self.folders.draft(manifest, df, distribute)
        )
        return staged.as_snapshot(version.is_unique or version.depth > 0)

    def merge(self, df: DataFrame) -> Version:
        """Upsert rows without reading or rewriting existing data. The latest row per key is selected on read.

        Merges are order-independent, so if a concurrent merge commits first, this one takes the next version number.
        """
        base = self.version()
        base.require_schema(df)
        unique_df, deduped_df = split_unique_and_deduplicated(
            df, self._key(base), [desc(name) for name in base.order]
        )
        return self._commit_changes(
            base, unique_df.unionByName(deduped_df), "merge", replaces=False
        )

    def replace_keys(
        self, base: Version, keys_df: DataFrame, df: DataFrame, operation: str
    ) -> Version:
        """Replace all rows for the keys in `keys_df` or `df` with the rows in `df`, even if the existing rows are newer.

        Raises CommitConflictError if `base` is no longer the latest version.
        """
        base.require_schema(df)
        tombstones_df = keys_df.select(
            *self._key(base), lit(True).alias(TOMBSTONE_COLUMN)
        )
        changes_df = df.unionByName(tombstones_df, allowMissingColumns=True)
        return self._commit_changes(base, changes_df, operation, replaces=True)

    def _key(self, version: Version) -> Sequence[str]:
        if not (version.key and version.order):
            raise ConfigurationError(
                f"{self.path} was stored without a key and an order, and can only be overwritten"
            )
        return version.key

    def _draft_arranged(self, version: Version, df: DataFrame) -> Version:
        """Stage rows directly from the read tasks, without a shuffle."""
        with session_settings(df.sparkSession, _SMALL_SPLIT_SETTINGS):
            return self.folders.draft(version, df, lambda x: x)

    def _commit_changes(
        self, base: Version, df: DataFrame, operation: str, replaces: bool
    ) -> Version:
        observation = Observation()
        key_bytes = F.sum(estimate_row_bytes(df.select(*base.key).schema)).alias(
            "key_bytes"
        )

        def rebalance_and_observe(changes_df: DataFrame) -> DataFrame:
            return base.layout.arrange(changes_df).observe(observation, key_bytes)

        def rebase(previous: Version) -> Version:
            if not previous.has_form_of(base) or (
                replaces and previous.number != base.number
            ):
                raise CommitConflictError(
                    f"{self.path}: another writer has committed version {previous.number}"
                )
            return replace(
                previous,
                operation=operation,
                row_count=staged.row_count,
                depth=previous.depth + 1,
                replacements=(
                    [*previous.replacements, previous.number + 1]
                    if replaces
                    else previous.replacements
                ),
                changed_rows=previous.changed_rows + staged.row_count,
                changed_key_bytes=previous.changed_key_bytes
                + (observation.get["key_bytes"] or 0),
            )

        staged = self.folders.draft(
            replace(base, operation=operation), df, rebalance_and_observe
        )
        return self.folders.publish(staged, rebase)

    def _current_rows(
        self, version: Version, spare_sole_rows: bool = True
    ) -> DataFrame:
        """Merge a version's snapshot with its deltas.

        When a key filter can isolate the changed keys, the remaining rows skip the deduplication shuffle.
        """
        df = self.stored_rows(version)
        if not version.depth:
            return df
        changed_keys = self._keys_in(
            version, range(version.snapshot + 1, version.number + 1), version.key
        )
        if not (
            version.is_unique
            and key_filter_false_positive_rate(changed_keys) < 1
            and version.changed_rows < version.snapshot_rows
        ):
            # With replacement commits, each key filter pass would repeat the join against the replaced keys.
            row_count = version.snapshot_rows + version.changed_rows
            return self._resolve(
                df, version, row_count, spare_sole_rows and not version.replacements
            )
        key_filter = build_key_filter(changed_keys, version.key)
        unchanged_df = key_filter(
            self.stored_rows(version, [version.snapshot]), "left_anti"
        )
        candidate_count = 2 * version.changed_rows + round(
            key_filter_false_positive_rate(changed_keys) * version.snapshot_rows
        )
        return unchanged_df.unionByName(
            self._resolve(key_filter(df, "left_semi"), version, candidate_count)
        )

    def _resolve(
        self,
        df: DataFrame,
        version: Version,
        row_count: int,
        spare_sole_rows: bool = False,
    ) -> DataFrame:
        """Apply a version's replacements and tombstones, then deduplicate to the latest row per key.

        `row_count` is an upper bound on the input size. Only a snapshot can contain a hot key.
        """
        if version.replacements:
            replaced_keys = self._keys_in(
                version, version.replacements, [*version.key, FOLDER_NUMBER_COLUMN]
            )
            last_replaced_df = replaced_keys.rows.groupBy(*version.key).agg(
                F.max(FOLDER_NUMBER_COLUMN).alias("_replaced_in")
            )
            df = join_on_keys(
                df,
                broadcast_if_small(replace(replaced_keys, rows=last_replaced_df)),
                version.key,
                "left",
            )
            is_live = (
                col(FOLDER_NUMBER_COLUMN) >= zeroifnull("_replaced_in")
            ) & isnull(TOMBSTONE_COLUMN)
            df = df.filter(is_live).drop("_replaced_in")
        order = [*(desc(name) for name in version.order), asc(FOLDER_NUMBER_COLUMN)]
        key_counts = KeyCounts(row_count) if version.is_unique else None
        if not spare_sole_rows:
            return first_per_key(df, version.key, order, key_counts)
        unique_df, deduped_df = split_unique_and_deduplicated(
            df, version.key, order, key_counts
        )
        return unique_df.unionByName(deduped_df)

    def _keys_in(
        self, version: Version, numbers: Iterable[int], columns: Sequence[str]
    ) -> MaterializedTable:
        """Return key columns from the given delta commits, with upper bounds on their row count and byte size."""
        keys_df = self.stored_rows(version, numbers).select(*columns)
        return MaterializedTable(
            keys_df, version.changed_rows, version.changed_key_bytes, {}
        )
