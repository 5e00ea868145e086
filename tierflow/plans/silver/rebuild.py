"""Rebuild the Silver table from scratch, excluding withdrawn source files."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, xxhash64

from tierflow.errors import VerificationError
from tierflow.operators.dedup import KeyCounts, count_keys, first_per_key
from tierflow.operators.joins import broadcast_if_small, join_on_keys
from tierflow.plans.silver.cleaning import normalize_for_storage, clean_rows
from tierflow.schema import ARRIVAL_ORDER, LINE_KEY
from tierflow.sources.layouts import Layout
from tierflow.sources.tables import read_table
from tierflow.sources.versions import VersionedTable
from tierflow.sources.workspace import measure

log = logging.getLogger(__name__)

# Clustering by date lets a refresh of a few days skip most files.
SILVER_LAYOUT = Layout(partition_by=["category"], cluster_by=["date"])


@dataclass(frozen=True)
class RebuildReport:
    """Input and output row counts of a rebuild."""

    bronze_rows: int
    silver_rows: int

    @property
    def rows_removed(self) -> int:
        """Number of duplicate and superseded rows removed."""
        return self.bronze_rows - self.silver_rows


def current_lines(
    bronze_df: DataFrame,
    order_by: Sequence[str] = ARRIVAL_ORDER,
    key_counts: KeyCounts | None = None,
) -> DataFrame:
    """Deduplicate to the latest row per order line by `order_by`, then clean only the remaining rows.

    Rows can tie when record numbers are missing. A content hash breaks ties so that reruns are deterministic.
    Pass precomputed `key_counts` to avoid an extra scan.
    """
    content_cols = [name for name in bronze_df.columns if name not in ARRIVAL_ORDER]
    hashed_df = bronze_df.withColumn("_content", xxhash64(*content_cols))
    latest_df = first_per_key(
        hashed_df,
        LINE_KEY,
        [desc(name) for name in (*order_by, "_content")],
        key_counts,
    )
    return clean_rows(latest_df.drop("_content"))


def rebuild_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    order_by: Sequence[str] = ARRIVAL_ORDER,
    layout: Layout = SILVER_LAYOUT,
) -> RebuildReport:
    """Overwrite Silver with the deduplicated, cleaned Bronze rows, excluding withdrawn source files."""
    silver = VersionedTable(spark, silver_path)
    bronze_df = exclude_withdrawn_rows(read_table(spark, bronze_path), silver)
    key_counts = count_keys(bronze_df, LINE_KEY)
    version = silver.overwrite(
        current_lines(bronze_df, order_by, key_counts),
        layout,
        LINE_KEY,
        order_by,
        is_unique=True,
    )
    report = RebuildReport(
        key_counts.ordinary_rows + key_counts.hot_rows, version.row_count
    )
    if report.rows_removed < 0 or (report.bronze_rows and not report.silver_rows):
        raise VerificationError(
            f"{report.bronze_rows} Bronze rows cannot give {report.silver_rows} Silver rows"
        )
    log.info(
        "Bronze %d rows, Silver %d, removed %d",
        report.bronze_rows,
        report.silver_rows,
        report.rows_removed,
    )
    return report


def write_silver(
    lines_df: DataFrame,
    path: str,
    layout: Layout = SILVER_LAYOUT,
    is_unique: bool = False,
    is_arranged: bool = False,
) -> VersionedTable:
    """Overwrite Silver with already cleaned lines. Duplicate keys remain until the first change is committed.

    `is_unique` and `is_arranged` each avoid a shuffle. Both hold for the output of `apply_upserts` with this layout.
    """
    silver = VersionedTable(lines_df.sparkSession, path)
    silver.overwrite(
        normalize_for_storage(lines_df),
        layout,
        LINE_KEY,
        ARRIVAL_ORDER,
        is_unique,
        is_arranged=is_arranged,
    )
    return silver


def get_withdrawn_files_table(silver: VersionedTable) -> VersionedTable:
    """Return the table that tracks each `source_file` withdrawn from Silver."""
    return VersionedTable(silver.spark, f"{silver.path}/_withdrawn")


def exclude_withdrawn_rows(bronze_df: DataFrame, silver: VersionedTable) -> DataFrame:
    """Filter out Bronze rows from withdrawn source files."""
    withdrawn_table = get_withdrawn_files_table(silver)
    if not withdrawn_table.exists():
        return bronze_df
    return join_on_keys(
        bronze_df,
        broadcast_if_small(measure(withdrawn_table.read())),
        ["source_file"],
        "left_anti",
    )
