"""Data quality checks on an export's raw order dates. Each distinct date string is parsed once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, isnull

from tierflow.functions.measures import sum_where
from tierflow.functions.parsing import parse_date
from tierflow.plans.audit.tallies import Aggregator


def parse_distinct_dates(tally: Aggregator) -> DataFrame:
    """Return each distinct date string, including null, with its row count and parsed `day` (null if invalid)."""
    return tally("date").select(
        "date", parse_date(col("date")).alias("day"), "row_count"
    )


def audit_dates(tally: Aggregator) -> DataFrame:
    """Return a single-row summary of the date range, missing days and parse failures."""
    # Each date has exactly one valid string representation, so counting valid strings counts distinct days.
    first_date = F.min("day")
    last_date = F.max("day")
    distinct_days = count("day")
    return parse_distinct_dates(tally).agg(
        first_date.alias("first_date"),
        last_date.alias("last_date"),
        distinct_days.alias("distinct_days"),
        (datediff(last_date, first_date) + 1 - distinct_days).alias("missing_days"),
        count("date").alias("distinct_texts"),
        sum_where(isnull("day"), "row_count").alias("failed_rows"),
        sum_where(isnull("date"), "row_count").alias("null_rows"),
    )
