"""Split a large export into daily batches for a backfill."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, count, lit, translate

from tierflow.functions.names import with_safe_names
from tierflow.functions.parsing import empty_to_null, parse_date
from tierflow.schema import EXPORT_COLUMNS, EXPORT_HEADER
from tierflow.sources.landing import CSV_OPTIONS
from tierflow.sources.layouts import Layout, to_partition_label
from tierflow.sources.tables import publish

# Sentinel date that sorts rows with a missing or invalid date before all real order dates.
UNDATED_SORT_DAY = date(2022, 1, 1)

_DAILY_CSV_LAYOUT = Layout(
    ["file_name"],
    file_format="csv",
    options={**CSV_OPTIONS, "multiLine": "true"},
    labelled=False,
)


def daily_file_name(raw_date: Column) -> Column:
    """Build the file name for a date string: 'sales_02_03_24.csv' for '02-03-24', or 'sales_nan.csv' if missing."""
    date_suffix = coalesce(translate(empty_to_null(raw_date), "- /", "___"), lit("nan"))
    return concat(lit("sales_"), date_suffix, lit(".csv"))


def split_by_day(
    export: DataFrame, output_path: str, default_sort_date: date = UNDATED_SORT_DAY
) -> DataFrame:
    """Write the export as CSV partitioned by its raw date string and return the row count per date.

    Rows with invalid or missing dates are included. The files keep the export's header and overwrite any previous
    run, so `output_path` can be used as a landing directory. Overlong partition directory names are shortened.
    """
    file_name = daily_file_name(col("date"))
    records = export.select(*EXPORT_COLUMNS, to_partition_label(file_name)).toDF(
        *EXPORT_HEADER, "file_name"
    )
    counts = (
        with_safe_names(publish(records, output_path, _DAILY_CSV_LAYOUT))
        .groupBy("date")
        .agg(count("*").alias("row_count"))
    )
    sort_date = coalesce(parse_date(col("date")), lit(default_sort_date)).alias(
        "sort_date"
    )
    return counts.select(
        "date", file_name.alias("file_name"), sort_date, "row_count"
    ).orderBy("sort_date", "date")
