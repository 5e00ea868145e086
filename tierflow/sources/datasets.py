"""Readers for a data directory with one named table per input, in plain Parquet or any tierflow table format."""

from pyspark.sql import DataFrame, SparkSession

from tierflow.sources.tables import read_table


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in the data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing CSV data, one row per text line: file_name, line_no, landed_at, line_text."""
    return read_table(spark, dataset_path(data_dir, "landing_lines"))


def bronze_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw export records with their lineage. The result may contain duplicate lines."""
    return read_table(spark, dataset_path(data_dir, "bronze_lines"))


def silver_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cleaned, typed order lines."""
    return read_table(spark, dataset_path(data_dir, "silver_lines"))


def silver_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cleaned, typed updates to be merged into Silver."""
    return read_table(spark, dataset_path(data_dir, "silver_updates"))


def order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one full, uncleaned export with typed numeric and boolean columns."""
    return read_table(spark, dataset_path(data_dir, "order_report"))
