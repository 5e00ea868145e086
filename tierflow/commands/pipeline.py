"""Commands that move data from one tier to the next."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from tierflow.catalog import QUERIES
from tierflow.plans.bronze.inspection import inspect_bronze
from tierflow.plans.gold.publishing import (
    CORE_TABLES,
    GOLD_TABLES,
    publish_gold,
    publish_open_tables,
)
from tierflow.plans.gold.refresh import (
    refresh_daily_revenue,
    refresh_status_fulfillment,
)
from tierflow.plans.gold.reports import REPORTS, publish_reports
from tierflow.plans.lakehouse import STAGES, Lakehouse, roll_back_delivery
from tierflow.plans.silver.merging import delete_lines, merge_lines
from tierflow.plans.silver.quarantine import quarantine_rows
from tierflow.plans.silver.rebuild import SILVER_LAYOUT, rebuild_silver
from tierflow.schema import ARRIVAL_ORDER, EXPORT_HEADER, EXPORT_ORDER
from tierflow.sources.layouts import Layout
from tierflow.sources.tables import publish, read_table
from tierflow.sources.versions import VersionedTable
from tierflow.streaming.ingest import SOURCE_SYSTEM, Ingestion
from tierflow.streaming.running import BATCH_BYTES

LINE_ORDERS = {"last-ingested": ARRIVAL_ORDER, "last-exported": EXPORT_ORDER}


def run(
    spark: SparkSession,
    root: str,
    landing: str | None = None,
    stages: Sequence[Literal[*STAGES]] = STAGES,
    keep: Literal[*LINE_ORDERS] = "last-ingested",
    file_format: str = "parquet",
    by_header: bool = False,
) -> None:
    """Run all or selected pipeline stages, from landing to Gold, under one storage root."""
    Lakehouse(spark, root, landing, LINE_ORDERS[keep], file_format, by_header).run(
        stages
    )


def ingest(
    spark: SparkSession,
    landing: str,
    bronze: str,
    checkpoint: str,
    source_system: str = SOURCE_SYSTEM,
    batch_bytes: int = BATCH_BYTES,
    file_format: str = "parquet",
    header: Sequence[str] = EXPORT_HEADER,
    check_headers: bool = False,
    by_header: bool = False,
    every: str | None = None,
) -> None:
    """Append new CSV files from a landing directory to Bronze, mapping columns by position or by each file's header."""
    ingestion = Ingestion(
        spark,
        landing,
        bronze,
        checkpoint,
        source_system,
        batch_bytes,
        file_format,
        every,
    )
    if by_header:
        ingestion.by_header()
    else:
        ingestion.by_position(header, check_headers)


def inspect(spark: SparkSession, bronze: str) -> DataFrame:
    """Show Bronze's size, schema and latest rows."""
    return inspect_bronze(spark, bronze)


def screen(spark: SparkSession, bronze: str, accepted: str, quarantine: str) -> None:
    """Write valid Bronze rows to the accepted table and malformed rows to the quarantine table."""
    quarantine_rows(read_table(spark, bronze), accepted, quarantine)


def rebuild(
    spark: SparkSession,
    bronze: str,
    silver: str,
    partition_by: Sequence[str] = SILVER_LAYOUT.partition_by,
    keep: Literal[*LINE_ORDERS] = "last-ingested",
    file_format: str = "parquet",
) -> None:
    """Overwrite Silver with the latest cleaned record for each order line in Bronze."""
    layout = Layout(partition_by, SILVER_LAYOUT.cluster_by, file_format)
    rebuild_silver(spark, bronze, silver, LINE_ORDERS[keep], layout)


def merge(spark: SparkSession, silver: str, updates: str) -> None:
    """Merge a table of cleaned updates into Silver."""
    merge_lines(VersionedTable(spark, silver), read_table(spark, updates))


def delete(spark: SparkSession, silver: str, where: str) -> None:
    """Delete the order lines matching a SQL predicate from Silver, committing a new version."""
    delete_lines(VersionedTable(spark, silver), expr(where))


def withdraw(
    spark: SparkSession, bronze: str, silver: str, gold: str, files: Sequence[str]
) -> DataFrame:
    """Roll back bad source files from Silver and Gold, and show the reverted or deleted order lines."""
    source_files_df = spark.range(1).select(
        explode(lit(list(files))).alias("source_file")
    )
    return roll_back_delivery(source_files_df, bronze, silver, gold)


def aggregate(
    spark: SparkSession,
    silver: str,
    gold: str,
    tables: Sequence[Literal[*GOLD_TABLES]] = CORE_TABLES,
    file_format: str = "parquet",
) -> None:
    """Overwrite Gold tables from Silver, verify them and log their first rows."""
    publish_gold(spark, silver, gold, tables, file_format)


def report(
    spark: SparkSession,
    silver: str,
    output: str,
    names: Sequence[Literal[*REPORTS]],
    file_format: str = "parquet",
) -> None:
    """Run the selected reports on Silver's current rows and write each to a table named after the report."""
    publish_reports(spark, silver, output, names, file_format)


def share(
    spark: SparkSession, silver: str, output: str, file_format: str = "parquet"
) -> DataFrame:
    """Publish Silver's current rows and the core Gold tables as plain tables for external tools."""
    return publish_open_tables(read_table(spark, silver), output, file_format)


def refresh(spark: SparkSession, silver: str, gold: str) -> None:
    """Incrementally refresh the daily_revenue and status_fulfillment tables from changes in Silver."""
    silver_table = VersionedTable(spark, silver)
    refresh_daily_revenue(silver_table, f"{gold}/daily_revenue")
    refresh_status_fulfillment(silver_table, f"{gold}/status_fulfillment")


def query(
    spark: SparkSession,
    name: Literal[*QUERIES],
    data_dir: str,
    output: str | None = None,
) -> DataFrame:
    """Run a predefined query on a data directory, optionally writing the result to an output table."""
    result_df = QUERIES[name](spark, data_dir)
    return publish(result_df, output) if output else result_df


COMMANDS = (
    run,
    ingest,
    inspect,
    screen,
    rebuild,
    merge,
    delete,
    withdraw,
    aggregate,
    report,
    share,
    refresh,
    query,
)
