"""Audit queries for the export in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tierflow.plans.audit import (
    breakdowns,
    columns,
    dates,
    distributions,
    duplicates,
    publishing,
)
from tierflow.plans.audit.tallies import Aggregator, build_lazy_aggregator
from tierflow.sources.datasets import order_report
from tierflow.sources.workspace import new_temp_path


def report_audit_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the data quality and distribution reports to the shared directory and return summary metrics."""
    return publishing.publish_audit(
        order_report(spark, data_dir), new_temp_path(spark, "audit")
    )


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type and its non-null, null and distinct counts."""
    return columns.profile_columns(order_report(spark, data_dir))


def missing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns with missing values, highest null count first."""
    return columns.missing_values(order_report(spark, data_dir))


def missing_by_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each column's missing values per fulfilment channel."""
    return columns.count_nulls_by_group(order_report(spark, data_dir), ["fulfilment"])


def null_amount_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing amounts per order status."""
    return columns.missing_amounts_by_status(order_report(spark, data_dir))


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates by entire row and by each candidate key."""
    return duplicates.count_duplicates(order_report(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all rows with a duplicate order line key."""
    return duplicates.list_duplicates(order_report(spark, data_dir))


def date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the order date range, missing days and parse failures."""
    return dates.audit_dates(_load_aggregator(spark, data_dir))


def distinct_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct date string with its row count, to identify formats that fail to parse."""
    return dates.parse_distinct_dates(_load_aggregator(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for quantity and amount, including exact quartiles."""
    return distributions.describe_numbers(_load_aggregator(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per status, per category and per size."""
    return distributions.value_counts(_load_aggregator(spark, data_dir))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of amounts with 40 equal-width bins."""
    return distributions.histogram(_load_aggregator(spark, data_dir))


def amount_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kernel density estimate that accompanies the amount histogram."""
    return distributions.density_curve(order_report(spark, data_dir))


def status_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines, revenue and average amount per order status."""
    return breakdowns.revenue_by_status(_load_aggregator(spark, data_dir))


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines, units, revenue and average amount per category."""
    return breakdowns.revenue_by_category(_load_aggregator(spark, data_dir))


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 15 shipping states with the highest revenue."""
    return breakdowns.top_states(_load_aggregator(spark, data_dir))


def courier_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return courier status percentages per fulfilment channel in long format, one row per cell."""
    return breakdowns.crosstab(_load_aggregator(spark, data_dir))


def courier_crosstab_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return courier status percentages with one row per fulfilment channel and one column per status."""
    return breakdowns.wide_crosstab(_load_aggregator(spark, data_dir))


def _load_aggregator(spark: SparkSession, data_dir: str) -> Aggregator:
    return build_lazy_aggregator(order_report(spark, data_dir))
