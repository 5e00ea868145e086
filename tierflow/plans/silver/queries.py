"""Silver jobs that run on a data directory. Tables are written to the session's shared directory."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from tierflow.plans.silver import (
    compaction,
    concurrency,
    enrichment,
    merging,
    quarantine,
    rebuild,
    versions,
)
from tierflow.schema import LINE_KEY
from tierflow.sources.datasets import (
    bronze_lines,
    dataset_path,
    order_report,
    silver_lines,
    silver_updates,
)
from tierflow.sources.history import get_version_history
from tierflow.sources.tables import read_table
from tierflow.sources.versions import VersionedTable
from tierflow.sources.workspace import new_temp_path

log = logging.getLogger(__name__)

# Updates ingested before this time go into version 1, and the rest into version 2.
VERSION_CUTOFF = datetime(2024, 2, 29, tzinfo=UTC)

# Start times of the second, third and fourth batches merged before compaction.
DAILY_CUTOFFS = (
    datetime(2024, 2, 28, tzinfo=UTC),
    datetime(2024, 2, 29, tzinfo=UTC),
    datetime(2024, 3, 1, tzinfo=UTC),
)


def silver_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver from Bronze and read the result back."""
    silver_path = new_temp_path(spark, "silver")
    rebuild.rebuild_silver(spark, dataset_path(data_dir, "bronze_lines"), silver_path)
    return read_table(spark, silver_path)


def silver_category_read(
    spark: SparkSession, data_dir: str, category: str = "Scarf/Wrap"
) -> DataFrame:
    """Write Silver partitioned by category and read one partition back."""
    return _create_silver_table(spark, data_dir).read_partition(category)


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending updates into Silver and read the full table back."""
    silver = _create_silver_table(spark, data_dir)
    return silver.scan(merging.merge_lines(silver, silver_updates(spark, data_dir)))


def silver_version_as_of(
    spark: SparkSession, data_dir: str, cutoff: datetime = VERSION_CUTOFF
) -> DataFrame:
    """Merge the updates in two batches split at `cutoff`, log the history, and return category totals per version."""
    silver = _create_silver_with_merges(spark, data_dir, [cutoff])
    history = get_version_history(silver).collect()
    for entry in history:
        log.info(
            "version %d of %s has %d rows",
            entry.version,
            entry.committed_at,
            entry.row_count,
        )
    return versions.category_totals_by_version(
        silver, [entry.version for entry in history]
    )


def silver_history(
    spark: SparkSession, data_dir: str, cutoff: datetime = VERSION_CUTOFF
) -> DataFrame:
    """Merge the updates in two batches split at `cutoff` and return the version history with row counts."""
    return get_version_history(_create_silver_with_merges(spark, data_dir, [cutoff]))


def silver_version_at_time(
    spark: SparkSession, data_dir: str, cutoff: datetime = VERSION_CUTOFF
) -> DataFrame:
    """Commit three versions, then run time travel queries at, just before and after their commit timestamps."""
    silver = _create_silver_with_merges(spark, data_dir, [cutoff])
    v0_ts, v1_ts, v2_ts = (silver.version(number).committed_at for number in range(3))
    timestamps = {
        "commit_0": v0_ts,
        "commit_1": v1_ts,
        "before_commit_2": v2_ts - timedelta(microseconds=1),
    }
    return versions.category_totals_as_of(
        silver, timestamps | {"now": datetime.now(UTC)}
    )


def silver_compaction(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = DAILY_CUTOFFS
) -> DataFrame:
    """Merge the updates in daily batches, compact Silver, and compare each category's file count before and after."""
    return compaction.compact_and_report(
        _create_silver_with_merges(spark, data_dir, cutoffs),
        new_temp_path(spark, "old-files"),
    )


def silver_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the updates, purge lines with a null key column, and return the diff against the initial version."""
    silver = _create_silver_table(spark, data_dir)
    merging.merge_and_purge(
        silver, silver_updates(spark, data_dir), isnull("order_id") | isnull("sku")
    )
    return versions.diff_versions(silver, 0, 1)


def silver_concurrent_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge three feeds concurrently while reports read Silver, checking for inconsistent reads and lost updates."""
    feeds = concurrency.split_feeds_by_event(silver_updates(spark, data_dir))
    return concurrency.merge_concurrently(
        _create_silver_table(spark, data_dir), feeds, new_temp_path(spark, "reports")
    )


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed Bronze rows and read back their invalid values and rejection reasons."""
    output_dir = new_temp_path(spark, "screened")
    quarantine.quarantine_rows(
        bronze_lines(spark, data_dir),
        f"{output_dir}/accepted",
        f"{output_dir}/quarantine",
    )
    quarantined_df = read_table(spark, f"{output_dir}/quarantine")
    return quarantined_df.select(
        "index", "source_file", *LINE_KEY, "date", "qty", "amount", "reasons"
    )


def source_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed values per source file to identify the sources that need fixing."""
    return quarantine.quality_by_file(bronze_lines(spark, data_dir))


def silver_derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the date parts and flags that dashboards filter on."""
    lines_df = silver_lines(spark, data_dir).select(
        "index", *LINE_KEY, "status", "date", "promotion_ids"
    )
    return enrichment.with_derived_columns(lines_df).drop("date", "promotion_ids")


def amount_rule_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing amounts with zero on cancelled lines and leave other missing amounts null."""
    lines_df = order_report(spark, data_dir).select(
        "index", *LINE_KEY, "status", "amount"
    )
    return enrichment.zero_fill_cancelled(lines_df)


def address_policy(
    spark: SparkSession, data_dir: str, policy: str = "label"
) -> DataFrame:
    """Label or drop lines with incomplete shipping addresses, and log how many are affected."""
    lines_df = silver_lines(spark, data_dir).select(
        "index", *LINE_KEY, *enrichment.ADDRESS_COLUMNS
    )
    log.info(
        "the 'drop' address policy removes %d lines",
        enrichment.count_incomplete_addresses(lines_df),
    )
    return enrichment.apply_address_policy(lines_df, policy)


def _create_silver_table(spark: SparkSession, data_dir: str) -> VersionedTable:
    """Create a Silver table with the cleaned lines from `data_dir` as version 0."""
    return rebuild.write_silver(
        silver_lines(spark, data_dir), new_temp_path(spark, "silver")
    )


def _create_silver_with_merges(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime]
) -> VersionedTable:
    """Create a Silver table and merge the updates in batches, starting a new batch at each cutoff."""
    silver = _create_silver_table(spark, data_dir)
    updates_df = silver_updates(spark, data_dir)
    for cutoff in cutoffs:
        merging.merge_lines(silver, updates_df.filter(col("ingest_timestamp") < cutoff))
        updates_df = updates_df.filter(col("ingest_timestamp") >= cutoff)
    merging.merge_lines(silver, updates_df)
    return silver
