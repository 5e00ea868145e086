"""Commands for CSV exports that have not been ingested yet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tierflow.errors import VerificationError
from tierflow.plans.audit.publishing import publish_audit
from tierflow.plans.landing.checks import validate_files
from tierflow.plans.landing.loading import load_export, load_export_text
from tierflow.plans.landing.splitting import split_by_day
from tierflow.sources.landing import read_lines
from tierflow.sources.tables import publish
from tierflow.sources.workspace import measure


def audit(spark: SparkSession, export: str, reports: str) -> DataFrame:
    """Write data quality and distribution reports for a CSV export and show their summary metrics."""
    # Convert the export to Parquet once so that each report reads only the columns it needs.
    export_df = publish(
        load_export(spark, export).drop("source_file"), f"{reports}/export"
    )
    return publish_audit(export_df, reports)


def split(spark: SparkSession, export: str, output: str) -> DataFrame:
    """Split a CSV export into daily file sets in a directory ready for ingestion."""
    return split_by_day(load_export_text(spark, export), output)


def validate(spark: SparkSession, landing: str) -> DataFrame:
    """Validate the headers and field counts of landing files; fail if any file is unsafe to ingest."""
    is_rejected = ~col("accepted")
    validation = measure(
        validate_files(read_lines(spark, landing)), rejected=count_if(is_rejected)
    )
    if validation.figures["rejected"]:
        validation.rows.filter(is_rejected).show(truncate=False)
        raise VerificationError(
            f"{validation.figures['rejected']} files in {landing} do not have the export's layout"
        )
    return validation.rows


COMMANDS = (audit, split, validate)
