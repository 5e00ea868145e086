"""Commands that update a table from a stream. Pass --every with a trigger interval, e.g. "1 minute", to keep running."""

from pyspark.sql import DataFrame, SparkSession

from tierflow.plans.lakehouse import Lakehouse
from tierflow.sources.numbered import AppendOnlyTable
from tierflow.sources.tables import read_table
from tierflow.sources.versions import VersionedTable
from tierflow.streaming.dedup import append_new_lines
from tierflow.streaming.monitoring import alert_unshipped, monitor_ingestion
from tierflow.streaming.replay import stream_appended_rows, replay_by_day
from tierflow.streaming.tiers import (
    maintain_daily_revenue,
    maintain_silver,
    maintain_status_fulfillment,
)


def replay(spark: SparkSession, archive: str, root: str) -> DataFrame:
    """Backfill Bronze under a storage root from a table of archived raw lines, one landing day per batch."""
    return replay_by_day(
        read_table(spark, archive),
        Lakehouse(spark, root).bronze,
        f"{root}/checkpoints/replay",
    )


def stream_silver(
    spark: SparkSession,
    bronze: str,
    silver: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Clean the rows appended to Bronze and merge them into Silver."""
    maintain_silver(
        stream_appended_rows(spark, bronze),
        VersionedTable(spark, silver),
        checkpoint,
        every,
    )


def stream_new_lines(
    spark: SparkSession,
    bronze: str,
    table: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Deduplicate the Bronze stream, appending the first occurrence of each order line to a table."""
    append_new_lines(
        stream_appended_rows(spark, bronze),
        AppendOnlyTable(spark, table),
        checkpoint,
        every,
    )


def stream_quality(
    spark: SparkSession,
    bronze: str,
    table: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Track Bronze's volume, missing values and cancellations in sliding windows."""
    monitor_ingestion(stream_appended_rows(spark, bronze), table, checkpoint, every)


def stream_alerts(
    spark: SparkSession,
    bronze: str,
    folder: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Maintain two tables in a directory: `waiting` for unshipped order lines and `alerts` for overdue ones."""
    unshipped_table = VersionedTable(spark, f"{folder}/waiting")
    alerts_path = f"{folder}/alerts"
    alert_unshipped(
        stream_appended_rows(spark, bronze),
        unshipped_table,
        alerts_path,
        checkpoint,
        every,
    )


def stream_revenue(
    spark: SparkSession,
    lines: str,
    table: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Aggregate new, cleaned order lines from a Parquet directory into a daily revenue table."""
    maintain_daily_revenue(
        stream_appended_rows(spark, lines),
        VersionedTable(spark, table),
        checkpoint,
        every,
    )


def stream_corrections(
    spark: SparkSession,
    updates: str,
    silver: str,
    table: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Merge updates streamed from a Parquet directory into Silver and update a status and fulfillment table."""
    maintain_status_fulfillment(
        stream_appended_rows(spark, updates),
        VersionedTable(spark, silver),
        table,
        checkpoint,
        every,
    )


COMMANDS = (
    replay,
    stream_silver,
    stream_new_lines,
    stream_quality,
    stream_alerts,
    stream_revenue,
    stream_corrections,
)
