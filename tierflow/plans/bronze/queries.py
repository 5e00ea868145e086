"""Report queries for the Bronze table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tierflow.plans.bronze import history, inspection, lineage
from tierflow.sources.datasets import bronze_lines, dataset_path
from tierflow.sources.tables import publish
from tierflow.sources.workspace import new_temp_path


def bronze_inspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the Bronze row count and schema, and return the five most recently ingested rows."""
    return inspection.inspect_bronze(spark, dataset_path(data_dir, "bronze_lines"))


def type_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw postal codes, quantities and amounts by inferred value type, before casting."""
    return inspection.count_value_types(bronze_lines(spark, data_dir))


def approx_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all Bronze columns in a single scan, with approximate distinct counts."""
    return inspection.approx_profile_columns(bronze_lines(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys among order IDs, SKUs and cities in a single scan."""
    return inspection.frequent_values(bronze_lines(spark, data_dir))


def source_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source file's new order lines, lines that survive deduplication, and redelivered rows."""
    return lineage.file_contributions(bronze_lines(spark, data_dir))


def stage_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and revenue across Bronze, Silver and Gold."""
    return lineage.reconcile_stages(bronze_lines(spark, data_dir))


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of order line lag from order date to first ingestion."""
    return lineage.arrival_lags(bronze_lines(spark, data_dir))


def line_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the status history of every order line and return the table read back from storage."""
    return publish(
        history.status_history(bronze_lines(spark, data_dir)),
        new_temp_path(spark, "status-history"),
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transition counts and durations between pending, shipped, cancelled and other statuses."""
    return history.status_transitions(bronze_lines(spark, data_dir))


def open_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the number of pending order lines at the end of each day."""
    return history.open_backlog(bronze_lines(spark, data_dir))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving and corrected rows changed each order date's revenue over time."""
    return history.revenue_restatements(bronze_lines(spark, data_dir))
