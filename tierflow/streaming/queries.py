"""Streaming queries over a data directory. Each processes all available input and returns its output table."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.operators.joins import join_group_stats
from tierflow.plans.silver.rebuild import write_silver
from tierflow.schema import ARRIVAL_ORDER, EXPORT_COLUMNS, LINE_KEY
from tierflow.sources.datasets import dataset_path, landing_lines, silver_lines
from tierflow.sources.numbered import AppendOnlyTable
from tierflow.sources.tables import read_table
from tierflow.sources.versions import VersionedTable
from tierflow.sources.workspace import new_temp_path
from tierflow.streaming import dedup, ingest, monitoring, replay, running, tiers

# Files that land at or after this timestamp are ingested in a second run.
SECOND_RUN_TIMESTAMP = datetime(2024, 2, 10, tzinfo=UTC)


def stream_daily_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill Bronze one landing day per batch, oldest first, and return the progress log."""
    return replay.replay_by_day(
        landing_lines(spark, data_dir),
        new_temp_path(spark, "bronze"),
        _new_checkpoint_path(spark),
    )


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the Bronze stream, emitting each order line exactly once."""
    columns = (*LINE_KEY, "index", "status", "ingest_timestamp", "source_file")
    bronze_df, num_partitions = _stream_dataset_with_state_partitions(
        spark, data_dir, "bronze_lines", columns
    )
    output_table = AppendOnlyTable(spark, new_temp_path(spark, "new-lines"))
    dedup.append_new_lines(
        bronze_df,
        output_table,
        _new_checkpoint_path(spark),
        state_partitions=num_partitions,
    )
    return output_table.read()


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver incrementally by upserting each micro-batch of the Bronze stream."""
    silver = _new_temp_table(spark, "silver")
    tiers.maintain_silver(
        _stream_dataset(spark, data_dir, "bronze_lines"),
        silver,
        _new_checkpoint_path(spark),
    )
    return silver.read()


def stream_gold_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily revenue incrementally from the stream of Silver order lines."""
    silver_df, num_partitions = _stream_dataset_with_state_partitions(
        spark, data_dir, "silver_lines", ("date", "order_id", "qty", "amount")
    )
    revenue_table = _new_temp_table(spark, "daily-revenue")
    tiers.maintain_daily_revenue(
        silver_df,
        revenue_table,
        _new_checkpoint_path(spark),
        state_partitions=num_partitions,
    )
    return revenue_table.read().drop("unrounded_revenue")


def stream_gold_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the Gold status and fulfilment table as streaming updates are merged into Silver."""
    silver = write_silver(silver_lines(spark, data_dir), new_temp_path(spark, "silver"))
    gold_path = new_temp_path(spark, "status")
    tiers.maintain_status_fulfillment(
        _stream_dataset(spark, data_dir, "silver_updates"),
        silver,
        gold_path,
        _new_checkpoint_path(spark),
    )
    return read_table(spark, gold_path).drop("unrounded_revenue")


def stream_ingest_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the Bronze stream's volume and data quality per category in sliding three-day windows."""
    columns = (*LINE_KEY, "ingest_timestamp", "category", "status", "amount")
    metrics_path = new_temp_path(spark, "ingest-monitor")
    monitoring.monitor_ingestion(
        _stream_dataset(spark, data_dir, "bronze_lines", columns),
        metrics_path,
        _new_checkpoint_path(spark),
    )
    return read_table(spark, metrics_path)


def stream_unshipped_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines that are still unshipped more than three days after they were first seen."""
    columns = (*LINE_KEY, *ARRIVAL_ORDER, "status", "courier_status", "fulfilment")
    bronze_df, num_partitions = _stream_dataset_with_state_partitions(
        spark, data_dir, "bronze_lines", columns
    )
    unshipped_table = _new_temp_table(spark, "waiting-lines")
    alerts_path = new_temp_path(spark, "alerts")
    monitoring.alert_unshipped(
        bronze_df,
        unshipped_table,
        alerts_path,
        _new_checkpoint_path(spark),
        state_partitions=num_partitions,
    )
    return read_table(spark, alerts_path)


def _stream_dataset(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    return replay.stream_table(spark, dataset_path(data_dir, name), columns)


def _stream_dataset_with_state_partitions(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the `_stream_dataset` stream and a state partition count sized for at most one key per row."""
    row_count = read_table(spark, dataset_path(data_dir, name)).count()
    return _stream_dataset(
        spark, data_dir, name, columns
    ), running.estimate_state_partitions(spark, row_count)


def _new_temp_table(spark: SparkSession, label: str) -> VersionedTable:
    return VersionedTable(spark, new_temp_path(spark, label))


def _new_checkpoint_path(spark: SparkSession) -> str:
    return new_temp_path(spark, "checkpoint")
