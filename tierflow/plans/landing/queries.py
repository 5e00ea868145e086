"""Landing jobs that read from a data directory. Output files are written to the session's shared directory."""

from pyspark.sql import DataFrame, SparkSession

from tierflow.plans.landing import checks, splitting
from tierflow.sources.datasets import landing_lines, order_report
from tierflow.sources.workspace import new_temp_path


def landing_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized column name for each header field, flagging duplicate or empty names."""
    return checks.normalize_header_names(landing_lines(spark, data_dir))


def landing_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each file based on its header and the field counts of its records."""
    return checks.validate_files(landing_lines(spark, data_dir))


def landing_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types to show where an inferred schema would drift between files."""
    return checks.infer_column_types(landing_lines(spark, data_dir))


def report_split_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the export into daily CSV partitions and return row counts read back from the output, oldest first."""
    return splitting.split_by_day(
        order_report(spark, data_dir), new_temp_path(spark, "daily-files")
    )
