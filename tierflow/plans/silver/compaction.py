"""Compact the changes written by merges into a new snapshot with fewer, larger files."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    pmod,
    try_divide,
    xxhash64,
)

from tierflow.errors import CommitConflictError, VerificationError
from tierflow.functions.measures import sum_or_zero, total_revenue, unique_orders
from tierflow.operators.joins import join_on_keys, join_lookup
from tierflow.operators.running import running_totals
from tierflow.sources.history import list_expired_files
from tierflow.sources.tables import publish
from tierflow.sources.versions import COMPACTION, Version, VersionedTable
from tierflow.sources.workspace import MaterializedTable, measure

log = logging.getLogger(__name__)

SMALL_FILE_BYTES = 16 * 2**20

# Cap the target file size at this multiple of the small-file threshold, since one task sorts all rows of a file.
_FILE_SIZE_FACTOR = 1.25

# A stream compacts once it reaches both this many change folders and this ratio of changed rows to snapshot rows.
_MIN_CHANGE_FOLDERS = 16
_MIN_CHANGED_RATIO = 0.25


def compact_table(
    table: VersionedTable, small_file_bytes: int = SMALL_FILE_BYTES
) -> Version:
    """Commit the current rows as a new snapshot, choosing each partition's file count from its size.

    Raises CommitConflictError if another writer commits concurrently, since the snapshot would miss its rows.
    """
    base_version = table.version()
    partition_cols = base_version.layout.partition_by

    def target_file_count(size_bytes: Column) -> Column:
        return greatest(
            least("files", ceil(size_bytes / (_FILE_SIZE_FACTOR * small_file_bytes))),
            lit(1),
        )

    def prepare_commit(latest_version: Version) -> Version:
        if latest_version.number != base_version.number:
            raise CommitConflictError(
                f"{table.path}: another writer has committed version {latest_version.number}"
            )
        return draft

    current_counts_df = (
        table.scan(base_version)
        .groupBy(*partition_cols)
        .agg(count("*").alias("_current"))
    )
    stored_counts_df = (
        table.stored_rows(base_version)
        .groupBy(*partition_cols)
        .agg(count("*").alias("_stored"))
    )
    stats_df = get_partition_file_stats(table, base_version)
    for counts_df in (current_counts_df, stored_counts_df):
        stats_df = stats_df.unionByName(counts_df, allowMissingColumns=True)
    sum_exprs = [
        sum_or_zero(name).alias(name)
        for name in ("files", "bytes", "_current", "_stored")
    ]
    n_files = target_file_count(col("bytes") * try_divide("_current", "_stored"))
    stats_df = (
        stats_df.groupBy(*partition_cols).agg(*sum_exprs).withColumn("_files", n_files)
    )
    plan = measure(stats_df, files=F.sum("_files"), rows=sum_or_zero("_current"))
    expected_rows = plan.figures["rows"]

    # If the size estimate was far too high, the output still has small files. Replan from the actual size and rewrite.
    while True:
        draft = table.draft_snapshot(
            base_version,
            COMPACTION,
            partial(_repartition_by_target_file, version=base_version, plan=plan),
        )
        if draft.row_count != expected_rows:
            raise VerificationError(
                f"{table.path}: compacting {expected_rows} rows gave {draft.row_count}"
            )
        draft_stats_df = _count_files(table.folders.read_draft(draft), partition_cols)
        n_fragmented = count_if(col("files") > 1 + col("bytes") / small_file_bytes)
        plan = measure(
            draft_stats_df.withColumn("_files", target_file_count(col("bytes"))),
            files=F.sum("_files"),
            redo=n_fragmented,
        )
        if not plan.figures["redo"]:
            return table.folders.publish(draft, prepare_commit)


def compact_if_needed(table: VersionedTable) -> None:
    """Compact once changes reach a fixed fraction of the table, keeping the amortized cost per changed row constant."""
    version = table.version()
    if (
        version.depth >= _MIN_CHANGE_FOLDERS
        and version.changed_rows >= _MIN_CHANGED_RATIO * version.snapshot_rows
    ):
        try:
            compact_table(table)
        except CommitConflictError as conflict:
            log.warning("%s; compacting after a later batch instead", conflict)


def get_partition_file_stats(table: VersionedTable, version: Version) -> DataFrame:
    """Return the file count (`files`) and total size (`bytes`) of each partition in a version."""
    return _count_files(table.stored_rows(version), version.layout.partition_by)


def compact_and_report(
    silver: VersionedTable,
    old_files_path: str,
    small_file_bytes: int = SMALL_FILE_BYTES,
) -> DataFrame:
    """Compact Silver, write the list of files only earlier versions reference, and return per-partition statistics."""
    before_df = (
        get_partition_file_stats(silver, silver.version())
        .drop("bytes")
        .withColumnRenamed("files", "files_before")
    )
    version = compact_table(silver, small_file_bytes)
    after_df = get_partition_file_stats(silver, version).withColumnsRenamed(
        {"files": "files_after", "bytes": "bytes_after"}
    )
    old_file_count = publish(list_expired_files(silver), old_files_path).count()

    partition_cols = version.layout.partition_by
    row_count = count("*").alias("row_count")
    totals_df = (
        silver.scan(version)
        .groupBy(*partition_cols)
        .agg(row_count, unique_orders(), total_revenue())
    )
    report_df = join_on_keys(
        join_on_keys(totals_df, before_df, partition_cols), after_df, partition_cols
    )
    return report_df.withColumn("old_files", lit(old_file_count).cast("bigint"))


def _count_files(stored_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    files_df = stored_df.select(
        *partition_cols, "_metadata.file_path", "_metadata.file_size"
    ).distinct()
    return files_df.groupBy(*partition_cols).agg(
        count("*").alias("files"), F.sum("file_size").alias("bytes")
    )


def _repartition_by_target_file(
    rows: DataFrame, version: Version, plan: MaterializedTable
) -> DataFrame:
    """Distribute each partition's rows over its planned `_files`, using explicit task IDs to avoid hash collisions."""
    partition_cols = version.layout.partition_by
    total_files = plan.figures["files"] or 1
    row_hash = xxhash64(*version.key or rows.columns)
    if not partition_cols:
        return rows.repartition(total_files, row_hash)
    offsets_df = running_totals(
        plan.rows.select(*partition_cols, "_files"),
        [col(name) for name in partition_cols],
        ["_files"],
    )
    planned_df = join_lookup(rows, measure(offsets_df), partition_cols)
    task_id = col("running__files") - 1 - pmod(row_hash, col("_files"))
    return planned_df.repartitionById(total_files, task_id.cast("int")).select(
        *rows.columns
    )
