"""Run the full audit of an export as a single job and publish its reports."""

from collections.abc import Mapping
from functools import partial, reduce
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tierflow.functions.measures import rounded_sum, sum_where
from tierflow.plans.audit import breakdowns, columns, dates, distributions, duplicates
from tierflow.plans.audit.tallies import build_precomputed_aggregator
from tierflow.session import run_concurrently
from tierflow.sources.tables import publish

AGGREGATE_REPORTS = {
    "numeric_summary": distributions.describe_numbers,
    "amount_histogram": distributions.histogram,
    "courier_crosstab": breakdowns.crosstab,
    "dates": dates.audit_dates,
    "value_counts": distributions.value_counts,
    "status_revenue": breakdowns.revenue_by_status,
    "category_revenue": breakdowns.revenue_by_category,
    "state_revenue": breakdowns.revenue_by_state,
}

# Grouping sets required by AGGREGATE_REPORTS.
_GROUPINGS = (
    *(
        (name,)
        for name in (
            "date",
            "status",
            "category",
            "size",
            "ship_state",
            "qty",
            "amount",
        )
    ),
    ("fulfilment", "courier_status"),
)


def publish_audit(export_df: DataFrame, reports_path: str) -> DataFrame:
    """Publish all audit reports under `reports_path` and return the summary from `build_audit_summary`.

    Runs three concurrent scans of the export: one for the column profile (reused for missing values), one for
    duplicates, and one for the aggregates shared by all AGGREGATE_REPORTS.
    """
    spark = export_df.sparkSession
    published_reports = {}

    def publish_report(name: str, report_df: DataFrame) -> None:
        published_reports[name] = publish(report_df, f"{reports_path}/{name}")

    def publish_profile() -> None:
        publish_report("schema_profile", columns.profile_columns(export_df))
        publish_report(
            "missing_values",
            columns.missing_values_in_profile(published_reports["schema_profile"]),
        )

    def publish_duplicates() -> None:
        publish_report("duplicates", duplicates.count_duplicates(export_df))

    def publish_aggregates() -> None:
        aggregator = build_precomputed_aggregator(export_df, _GROUPINGS)
        run_concurrently(
            spark,
            lambda name: publish_report(name, AGGREGATE_REPORTS[name](aggregator)),
            AGGREGATE_REPORTS,
        )

    run_concurrently(
        spark, call, [publish_aggregates, publish_profile, publish_duplicates]
    )
    return build_audit_summary(published_reports)


def build_audit_summary(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return a single row of key metrics, derived only from the published reports to stay consistent with them."""
    report_dfs = [
        reports[name]
        for name in ("schema_profile", "duplicates", "dates", "state_revenue")
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), report_dfs
    ).agg(
        F.max(col("non_null_count") + col("null_count")).alias("row_count"),
        F.max("position").alias("column_count"),
        F.sum("null_count").alias("null_cells"),
        count_if(col("null_count") > 0).cast("int").alias("columns_with_nulls"),
        sum_where(col("check_name") == "order_sku", "duplicate_count").alias(
            "duplicate_keys"
        ),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("failed_rows").alias("bad_dates"),
        sum_where(col("column_name") == "amount", "null_count").alias(
            "missing_amounts"
        ),
        rounded_sum("revenue").alias("revenue"),
    )
