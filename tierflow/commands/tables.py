"""Commands for table inspection and maintenance."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tierflow.plans.silver.compaction import SMALL_FILE_BYTES, compact_table
from tierflow.plans.silver.versions import diff_versions
from tierflow.sources.history import list_expired_files, get_version_history
from tierflow.sources.tables import publish, read_table
from tierflow.sources.versions import VersionedTable

log = logging.getLogger(__name__)


def show(
    spark: SparkSession,
    table: str,
    version: int | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """Show a table's current rows, or time travel to a version number or ISO timestamp (UTC if no zone is given)."""
    if at is None and version is None:
        return read_table(spark, table)
    versioned_table = VersionedTable(spark, table)
    if version is not None:
        return versioned_table.read(version)
    return versioned_table.scan(
        versioned_table.version_at(at.replace(tzinfo=at.tzinfo or UTC))
    )


def history(spark: SparkSession, table: str) -> DataFrame:
    """Show a table's version history."""
    return get_version_history(VersionedTable(spark, table))


def diff(spark: SparkSession, silver: str, old: int, new: int) -> DataFrame:
    """List the order lines that differ between two versions of Silver."""
    return diff_versions(VersionedTable(spark, silver), old, new)


def restore(spark: SparkSession, table: str, version: int) -> None:
    """Restore a table to an earlier version."""
    VersionedTable(spark, table).restore(version)


def compact(
    spark: SparkSession, table: str, small_file_bytes: int = SMALL_FILE_BYTES
) -> None:
    """Compact a versioned table's changes into a new snapshot of large files."""
    compact_table(VersionedTable(spark, table), small_file_bytes)


def expired(
    spark: SparkSession, table: str, keep_versions: int, output: str | None = None
) -> DataFrame:
    """List the files referenced only by expired table versions, optionally writing the list to an output table."""
    expired_files_df = list_expired_files(VersionedTable(spark, table), keep_versions)
    return publish(expired_files_df, output) if output else expired_files_df


def check_storage(spark: SparkSession, root: str) -> None:
    """Check a storage root and its credentials by writing a test table from multiple tasks and reading it back."""
    publish(spark.range(spark.sparkContext.defaultParallelism), f"{root}/storage_check")
    log.info("%s can be written and read with Spark %s", root, spark.version)


COMMANDS = (show, history, diff, restore, compact, expired, check_storage)
